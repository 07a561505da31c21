"""Reports over valid file records: volumes, sizes, timing and rule coverage.

Valid records are the distinct log positions of ``record_log`` with a key and
a value that decodes strictly (see :mod:`dropwatch.operators.validate`).  No
grace rule applies here unless a report says so: late records count.
Aggregations run with partial aggregation before their shuffle, so a hot
directory is combined on the map side; ordered computations (gaps, bursts,
clock checks) run on time or offset buckets (see
:mod:`dropwatch.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rules import BUILTIN_RULES, NO_MATCH, classify, near_match
from ..functions.text import file_extension, parse_iso_local_datetime
from ..functions.timing import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    diff_millis,
    epoch_micros,
    from_epoch_micros,
    window_start,
)
from ..operators import patterns, validate
from ..operators.classify import classify_keys, rule_matches
from ..operators.ordered import previous_value, running_max
from ..operators.windows import DEFAULT_GRACE, DEFAULT_WIDTH, with_late_flag, with_window
from ..sources.tables import read_path_rules, read_record_log
from ..workspace import stage_table

# Quiet spell: a gap between consecutive arrivals of a directory longer than this.
QUIET_GAP_HOURS = 6
# Burst: arrivals of a directory at most this many seconds apart.
BURST_GAP_SECONDS = 30
# Share of all arrivals from which a directory is a heavy hitter.
HEAVY_HITTER_SHARE = 0.01
# Ranked report lengths.
TOP_DIRECTORIES = 20
LARGEST_EVENTS = 50
# Upper bounds of the file-count buckets of the event size histogram; the
# last bucket is open.
HISTOGRAM_BOUNDS = (1, 2, 4, 8, 16, 32, 64, 128, 256)
# Time buckets for ordered per-directory computations: one minute of one
# directory is the most one task sorts, however busy the directory is.
ORDER_BUCKET_MICROS = MICROS_PER_MINUTE


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return validate.valid_records(read_record_log(spark, folder))


def _staged_valid(spark: SparkSession, folder: str, *columns: str | Column) -> DataFrame:
    """Some columns of the valid records written once, for reports that read them in several branches."""
    return stage_table(spark, _valid(spark, folder).select(*columns), "valid_records")


def _size() -> Column:
    return F.col("file.size")


def _bytes() -> Column:
    """Sum of non-null sizes, 0 when there are none."""
    return F.coalesce(F.sum(_size()), F.lit(0)).cast("bigint")


def arrivals_per_directory_day(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and distinct names per directory key and day."""
    return (
        _valid(spark, folder)
        .groupBy("key_text", F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            _bytes().alias("bytes"),
            F.count_distinct(F.col("file.filename")).alias("distinct_names"),
        )
    )


def hourly_arrival_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per hour over all directories, active directories and the busiest one."""
    per_key = (
        _valid(spark, folder)
        .groupBy(window_start(F.col("timestamp"), "1 hour").alias("hour_start"), "key_text")
        .agg(F.count(F.lit(1)).alias("files"), _bytes().alias("bytes"))
    )
    return per_key.groupBy("hour_start").agg(
        F.sum("files").cast("bigint").alias("files"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count(F.lit(1)).alias("active_directories"),
        F.max("files").alias("max_per_directory"),
    )


def top_directories_by_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The directories with the most files; ties broken by key text."""
    per_key = (
        _valid(spark, folder)
        .groupBy("key_text")
        .agg(F.count(F.lit(1)).alias("files"), F.sum(_size()).cast("bigint").alias("bytes"))
    )
    order = [F.col("files").desc(), F.col("key_text").asc()]
    top = per_key.orderBy(*order).limit(TOP_DIRECTORIES)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "key_text", "files", "bytes"
    )


def _groups(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records per key and one-minute window, no grace rule."""
    return (
        with_window(_valid(spark, folder), DEFAULT_WIDTH)
        .groupBy(F.col("key_text").alias("name"), "window_start")
        .agg(
            F.count(F.lit(1)).cast("int").alias("file_count"),
            F.sum(_size()).cast("bigint").alias("total_size"),
        )
    )


def largest_events(spark: SparkSession, folder: str) -> DataFrame:
    """The key-window groups with the most files."""
    order = [F.col("file_count").desc(), F.col("name").asc(), F.col("window_start").asc()]
    top = _groups(spark, folder).orderBy(*order).limit(LARGEST_EVENTS)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "name",
        "window_start",
        "file_count",
        "total_size",
    )


def _histogram_bucket(count: Column) -> Column:
    expr = None
    low = 1
    for high in HISTOGRAM_BOUNDS:
        label = str(high) if low == high else f"{low}-{high}"
        cond = count <= high
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        low = high + 1
    return expr.otherwise(F.lit(f"{low}+"))


def event_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many files key-window groups hold, over power-of-two buckets."""
    return (
        _groups(spark, folder)
        .groupBy(_histogram_bucket(F.col("file_count")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("groups"), F.sum("file_count").cast("bigint").alias("files"))
    )


def late_rate_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Share of valid records each log partition loses to the grace rule."""
    flagged = with_late_flag(_staged_valid(spark, folder, "partition", "offset", "timestamp"), DEFAULT_WIDTH, DEFAULT_GRACE)
    return (
        flagged.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("late")).alias("late"),
            F.max("lateness_ms").alias("max_lateness_ms"),
        )
        .select(
            "partition",
            "records",
            "late",
            (F.col("late") / F.col("records")).alias("late_rate"),
            "max_lateness_ms",
        )
    )


def duplicate_file_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Files reported at several log positions for the same directory and name."""
    windowed = with_window(_valid(spark, folder), DEFAULT_WIDTH)
    return (
        windowed.where(F.col("file.filename").isNotNull())
        .groupBy("key_text", F.col("file.filename").alias("filename"))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            (F.min("window_start") == F.max("window_start")).alias("same_window"),
        )
        .where(F.col("reports") >= 2)
    )


def file_extension_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes by lower-cased file-name extension."""
    named = _valid(spark, folder).where(F.col("file.filename").isNotNull())
    return named.groupBy(file_extension(F.col("file.filename")).alias("extension")).agg(
        F.count(F.lit(1)).alias("files"), _bytes().alias("bytes")
    )


def empty_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Directories receiving zero-byte files, per day."""
    return (
        _valid(spark, folder)
        .groupBy("key_text", F.to_date("timestamp").alias("day"))
        .agg(F.count_if(_size() == 0).alias("empty_files"), F.count(F.lit(1)).alias("files"))
        .where(F.col("empty_files") > 0)
        .withColumn("empty_share", F.col("empty_files") / F.col("files"))
    )


def key_directory_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records whose payload directory differs from the record key."""
    directory = F.col("file.directory")
    return (
        _valid(spark, folder)
        .where(directory.isNull() | (directory != F.col("key_text")))
        .select(
            "partition",
            "offset",
            "key_text",
            directory.alias("directory"),
            classify(F.col("key_text")).alias("type_by_key"),
            F.when(directory.isNotNull(), classify(directory)).alias("type_by_directory"),
        )
    )


def _instants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (key, timestamp) instants with epoch micros and an hour bucket."""
    return (
        stage_table(spark, _valid(spark, folder).select("key_text", "timestamp").distinct(), "instants")
        .withColumn("_us", epoch_micros(F.col("timestamp")))
    )


def quiet_directories(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than six hours between consecutive arrivals of a directory."""
    instants = _instants(spark, folder)
    with_prev = previous_value(
        instants,
        by=["key_text"],
        order="_us",
        value="timestamp",
        bucket=F.floor(F.col("_us") / F.lit(ORDER_BUCKET_MICROS)),
        out="gap_start",
    )
    gap_us = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("timestamp"))
    return with_prev.where(gap_us > F.lit(QUIET_GAP_HOURS * MICROS_PER_HOUR)).select(
        "key_text",
        "gap_start",
        F.col("timestamp").alias("gap_end"),
        F.floor(gap_us / F.lit(MICROS_PER_MINUTE)).cast("bigint").alias("gap_minutes"),
    )


def arrival_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals of a directory grouped into bursts: gaps of at most 30 seconds."""
    records = _staged_valid(spark, folder, "key_text", epoch_micros(F.col("timestamp")).alias("_us"), _size().alias("size"))
    bucket = F.floor(F.col("_us") / F.lit(ORDER_BUCKET_MICROS))
    with_prev = running_max(records, by=["key_text"], order=["_us"], value="_us", bucket=bucket, out="_prev_us")
    begins = F.col("_prev_us").isNull() | (F.col("_us") - F.col("_prev_us") > F.lit(BURST_GAP_SECONDS * 1_000_000))
    # Staged again: the second running maximum reads its input twice.
    starts = stage_table(spark, with_prev.select("key_text", "_us", "size", F.when(begins, F.col("_us")).alias("_start_us")), "burst_starts")
    grouped = running_max(starts, by=["key_text"], order=["_us"], value="_start_us", bucket=bucket, out="_burst", inclusive=True)
    minute = lambda us: F.floor(us / F.lit(MICROS_PER_MINUTE))
    return (
        grouped.groupBy("key_text", "_burst")
        .agg(F.max("_us").alias("_end"), F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"))
        .select(
            "key_text",
            from_epoch_micros(F.col("_burst")).alias("burst_start"),
            from_epoch_micros(F.col("_end")).alias("burst_end"),
            "files",
            "bytes",
            # Gaps are shorter than a window, so every window between the first and the last has an arrival.
            (minute(F.col("_end")) - minute(F.col("_burst")) + 1).cast("int").alias("windows"),
        )
    )


def detection_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Delay between payload detection time and log time, per directory."""
    detected = parse_iso_local_datetime(F.col("file.lastModifiedTime"))
    lag = F.timestamp_diff("MICROSECOND", detected, F.col("timestamp"))
    return (
        _valid(spark, folder)
        .withColumn("lag_us", lag)
        .where(F.col("lag_us").isNotNull())
        .groupBy("key_text")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("lag_us").alias("min_lag_us"),
            F.max("lag_us").alias("max_lag_us"),
            F.count_if(F.col("lag_us") < 0).alias("negative"),
        )
    )


def _prefixes(key: Column) -> Column:
    """Distinct prefixes of a path: the text before each '/' after the first character, and the key."""
    positions = F.filter(
        F.sequence(F.lit(2), F.greatest(F.length(key), F.lit(2))),
        lambda p: (p <= F.length(key)) & (F.substring(key, p, 1) == F.lit("/")),
    )
    before_slashes = F.transform(positions, lambda p: F.substring(key, 1, p - 1))
    return F.array_distinct(F.concat(before_slashes, F.array(key)))


def directory_tree_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Files and directory keys under every folder of the watched tree."""
    per_key = _valid(spark, folder).groupBy("key_text").agg(F.count(F.lit(1)).alias("files"))
    return (
        per_key.select("files", F.explode(_prefixes(F.col("key_text"))).alias("prefix"))
        .groupBy("prefix")
        .agg(F.sum("files").cast("bigint").alias("files"), F.count(F.lit(1)).alias("keys"))
    )


def _all_keys(spark: SparkSession, folder: str) -> DataFrame:
    log = read_record_log(spark, folder)
    return log.where(F.col("key").isNotNull()).select(F.col("key").cast("string").alias("key_text")).distinct()


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule: keys it matches, keys it labels, and the files of those keys."""
    rules = read_path_rules(spark, folder)
    keys = _all_keys(spark, folder)
    matched = rule_matches(keys, rules).groupBy("priority").agg(F.count(F.lit(1)).alias("matched_keys"))
    files_per_key = _valid(spark, folder).groupBy("key_text").agg(F.count(F.lit(1)).alias("_files"))
    won = (
        classify_keys(keys, rules)
        .where(F.col("rule_priority").isNotNull())
        .join(files_per_key, "key_text", "left")
        .groupBy(F.col("rule_priority").alias("priority"))
        .agg(
            F.count(F.lit(1)).alias("won_keys"),
            F.coalesce(F.sum("_files"), F.lit(0)).cast("bigint").alias("won_files"),
        )
    )
    return (
        rules.join(matched, "priority", "left")
        .join(won, "priority", "left")
        .select(
            "priority",
            "pattern",
            "code",
            F.coalesce("matched_keys", F.lit(0)).alias("matched_keys"),
            F.coalesce("won_keys", F.lit(0)).alias("won_keys"),
            F.coalesce("won_files", F.lit(0)).cast("bigint").alias("won_files"),
        )
    )


def shadowed_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that label no key: null pattern, no match, or shadowed by smaller priorities."""
    rules = read_path_rules(spark, folder)
    keys = _all_keys(spark, folder)
    winners = classify_keys(keys, rules).where(F.col("rule_priority").isNotNull())
    matches = rule_matches(keys, rules)
    won = winners.select(F.col("rule_priority").alias("priority")).distinct()
    shadowing = (
        matches.join(winners.select("key_text", "rule_priority"), "key_text")
        .groupBy("priority")
        .agg(F.count(F.lit(1)).alias("_matched"), F.min("rule_priority").alias("_smallest_winner"))
    )
    reason = (
        F.when(F.col("pattern").isNull(), F.lit("null_pattern"))
        .when(F.coalesce("_matched", F.lit(0)) == 0, F.lit("no_match"))
        .otherwise(F.lit("shadowed"))
    )
    return (
        rules.join(won, "priority", "left_anti")
        .join(shadowing, "priority", "left")
        .withColumn("reason", reason)
        .select(
            "priority",
            "pattern",
            "code",
            "reason",
            F.when(F.col("reason") == "shadowed", F.col("_smallest_winner")).alias("shadowed_by"),
        )
    )


def unclassified_directories(spark: SparkSession, folder: str) -> DataFrame:
    """Directories the built-in rules label 'none', with traffic and near matches."""
    per_key = _valid(spark, folder).groupBy("key_text").agg(F.count(F.lit(1)).alias("files"))
    return per_key.where(classify(F.col("key_text")) == F.lit(NO_MATCH)).select(
        "key_text", "files", near_match(F.col("key_text"), BUILTIN_RULES).alias("near_match")
    )


def partition_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """How far each log partition's time lags the whole log, and its disorder."""
    valid = _staged_valid(spark, folder, "partition", "offset", "timestamp")
    with_prev = previous_value(
        valid,
        by=["partition"],
        order="offset",
        value="timestamp",
        bucket=F.floor(F.col("offset") / F.lit(1 << 20)),
        out="_prev_ts",
    )
    latest = valid.agg(F.max("timestamp")).scalar()
    return (
        with_prev.groupBy("partition")
        .agg(
            F.max("timestamp").alias("max_time"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("timestamp") < F.col("_prev_ts")).alias("out_of_order"),
        )
        .select(
            "partition",
            "max_time",
            diff_millis(latest, F.col("max_time")).alias("lag_ms"),
            "records",
            "out_of_order",
        )
    )


def heavy_hitter_directories(spark: SparkSession, folder: str) -> DataFrame:
    """Directories carrying at least one percent of all arrivals, with their share.

    Counts per key are combined on the map side before the shuffle, so the
    exact share costs one small aggregation and no sketch error.
    """
    counts = stage_table(spark, _valid(spark, folder).groupBy("key_text").agg(F.count(F.lit(1)).alias("_n")), "counts")
    total = counts.agg(F.sum("_n")).scalar()
    return (
        counts
        .select("key_text", (F.col("_n") / total).alias("est_share"))
        .where(F.col("est_share") >= F.lit(HEAVY_HITTER_SHARE))
    )


def distinct_names_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct file names per directory, from theta sketches.

    A theta sketch keeps exact hashes up to its nominal size (16384 entries
    here), so small directories are counted exactly; beyond that the
    relative error is below one percent.  Sketches merge on the map side, so
    a hot directory costs one sketch per task, not one row per file.  Sketches
    skip empty strings, so every name gets a character in front.
    """
    named = _valid(spark, folder).where(F.col("file.filename").isNotNull())
    return named.groupBy("key_text").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), F.col("file.filename")), 14)).cast("double").alias("est_distinct")
    )


def file_size_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of file size per directory."""
    sized = _valid(spark, folder).where(_size().isNotNull())
    q = F.percentile_approx(_size(), [0.5, 0.9, 0.99], 10000)
    return sized.groupBy("key_text").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "key_text",
        "records",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def _hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per directory-hour counts, written once: the models read them several times."""
    return stage_table(spark, patterns.hourly_counts(_valid(spark, folder)), "hourly_counts")


def arrival_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Files each directory is expected to receive per hour of the next day."""
    return patterns.forecast_next_day(_hourly_counts(spark, folder))


def arrival_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Directory-hours departing from the directory's learned hour-of-day pattern."""
    return patterns.anomalous_hours(_hourly_counts(spark, folder))


def directory_rule_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Directory keys whose rule-table label differs from the built-in label.

    Shows what switching from the built-in rules to the rule table would
    change, with each key's traffic.  Columns: ``key_text, builtin_type,
    table_code, rule_priority, files``.
    """
    labels = classify_keys(_all_keys(spark, folder), read_path_rules(spark, folder))
    per_key = _valid(spark, folder).groupBy("key_text").agg(F.count(F.lit(1)).alias("files"))
    return (
        labels.withColumn("builtin_type", classify(F.col("key_text")))
        .where(F.col("builtin_type") != F.col("code"))
        .join(per_key, "key_text", "left")
        .select(
            "key_text",
            "builtin_type",
            F.col("code").alias("table_code"),
            "rule_priority",
            F.coalesce(F.col("files"), F.lit(0)).alias("files"),
        )
    )
