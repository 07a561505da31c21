"""Jobs over the input log: decoding, events, lateness and window closing.

Each job takes the session and the folder holding the tables and returns a
DataFrame; nothing is collected.  Records are the distinct log positions of
``record_log``; valid records have a key and a value that decodes strictly.
Windows are one minute with one minute of grace unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.codec import encode_file
from ..functions.rules import classify
from ..functions.text import key_text
from ..operators import aggregate, validate
from ..operators.classify import classify_keys
from ..functions.timing import MICROS_PER_MINUTE, add_duration, epoch_micros
from ..operators.windows import (
    DEFAULT_GRACE,
    DEFAULT_WIDTH,
    as_of,
    closed_condition,
    with_late_flag,
    with_stream_time,
    with_window,
)
from ..sources.tables import read_path_rules, read_record_log
from ..workspace import new_work_folder, stage_table


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return validate.valid_records(read_record_log(spark, folder))


def decode_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed file records of every position whose value decodes strictly."""
    return validate.decoded_files(read_record_log(spark, folder))


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Positions whose value is present but undecodable, with the raw bytes."""
    return validate.decode_rejects(read_record_log(spark, folder))


def validate_record_log(spark: SparkSession, folder: str, quarantine: bool = True) -> DataFrame:
    """Split the log into a clean table and a quarantine; return both, each position once.

    With ``quarantine=False`` the job stops with an error at the first
    undecodable value instead.
    """
    root = new_work_folder(spark, "validate_record_log")
    checked = validate.validated_records(read_record_log(spark, folder))
    validate.write_split(checked, f"{root}/clean", f"{root}/quarantine" if quarantine else None)
    clean = spark.read.parquet(f"{root}/clean")
    parts = [clean]
    if quarantine:
        parts.append(spark.read.parquet(f"{root}/quarantine").drop("raw"))
    report = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return report.select(
        "partition",
        "offset",
        "key_text",
        "valid",
        "reason",
        "directory",
        "filename",
        "last_modified_time",
        "creation_time",
        "size",
    )


def encode_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records re-encoded as JSON with null fields written."""
    decoded = decode_files(spark, folder)
    record = F.struct(
        F.col("directory").alias("directory"),
        F.col("filename").alias("filename"),
        F.col("last_modified_time").alias("lastModifiedTime"),
        F.col("creation_time").alias("creationTime"),
        F.col("size").alias("size"),
    )
    return decoded.select("partition", "offset", encode_file(record).alias("json"))


def file_events(spark: SparkSession, folder: str) -> DataFrame:
    """Batch events of every key and one-minute window, no lateness rule."""
    records = validate.valid_records(read_record_log(spark, folder))
    return aggregate.file_events(records, DEFAULT_WIDTH)


def tumbling_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid record with its epoch-aligned one-minute window."""
    return with_window(_valid(spark, folder), DEFAULT_WIDTH).select(
        "partition", "offset", "key_text", "timestamp", "window_start", "window_end"
    )


def group_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records per exact key text, with payload directories and time span."""
    return (
        _valid(spark, folder)
        .groupBy("key_text")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.col("file.directory")).alias("distinct_directories"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def ordered_file_lists(spark: SparkSession, folder: str) -> DataFrame:
    """File names of each key and window in log order, repeats and nulls kept."""
    records = validate.valid_records(read_record_log(spark, folder))
    return aggregate.ordered_files(records, DEFAULT_WIDTH).select(
        "name", "window_start", F.transform("files", lambda f: f["filename"]).alias("filenames")
    )


def file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes, empty and unsized files per key and window."""
    return aggregate.file_counts(_valid(spark, folder), DEFAULT_WIDTH)


def _distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    log = read_record_log(spark, folder)
    return (
        log.where(F.col("key").isNotNull())
        .select(key_text(F.col("key")).alias("key_text"))
        .distinct()
    )


def classify_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct key labelled by the built-in rules."""
    return _distinct_keys(spark, folder).select(
        "key_text", classify(F.col("key_text")).alias("event_type")
    )


def classify_by_rule_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct key labelled by the rule table: smallest matching priority wins."""
    return classify_keys(_distinct_keys(spark, folder), read_path_rules(spark, folder))


#: What the late rule and the grouping need of a record; events need its ``topic`` and ``file`` as well.
TIMED_COLUMNS = ("partition", "offset", "timestamp", "key_text")
EVENT_COLUMNS = ("topic", *TIMED_COLUMNS, "file")


def _staged_valid(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    """Some columns of the valid records written once, for jobs that read them in several branches."""
    return stage_table(spark, _valid(spark, folder).select(*columns), "valid_records")


def _flagged(spark: SparkSession, folder: str, columns: tuple[str, ...] = TIMED_COLUMNS) -> DataFrame:
    return with_late_flag(_staged_valid(spark, folder, columns), DEFAULT_WIDTH, DEFAULT_GRACE)


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records the grace rule drops, with their partition's stream time."""
    return (
        _flagged(spark, folder)
        .where(F.col("late"))
        .select(
            "partition",
            "offset",
            "key_text",
            "timestamp",
            "window_start",
            "stream_time",
            "lateness_ms",
        )
    )


def late_record_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Correction events: each window that lost records as late, with all its files.

    A correction replaces the event already published for the directory and
    window (``published_count`` files, 0 if there was none).  The corrections
    are written to a log of their own, keyed by directory, and returned.
    """
    columns = ["topic", "partition", "offset", "timestamp", "key_text", "file", "window_start", "late"]
    flagged = stage_table(spark, _flagged(spark, folder, EVENT_COLUMNS).select(*columns), "flagged")
    dropped = F.array_sort(F.collect_list(F.struct("partition", "offset", F.col("file.filename").alias("filename"))))
    late = (
        flagged.where("late")
        .groupBy("key_text", "window_start")
        .agg(F.count("*").cast("int").alias("late_count"), dropped.alias("_dropped"))
        .select("key_text", "window_start", "late_count", F.col("_dropped.filename").alias("late_files"))
    )
    group = ["key_text", "window_start"]
    revised = aggregate.file_events(flagged.join(flagged.where("late").select(*group).distinct(), group, "left_semi"))
    corrections = revised.join(late.withColumnRenamed("key_text", "name"), ["name", "window_start"]).select(
        "name", "window_start", "window_end", "event_type",
        (F.col("file_count") - F.col("late_count")).alias("published_count"),
        "late_count", "file_count", "late_files", "payload",
    )
    path = new_work_folder(spark, "late_record_recovery")
    corrections.select(
        "*",
        F.col("name").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        F.lit("file_event_corrections").alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.col("window_end").alias("timestamp"),
    ).write.parquet(path)
    return spark.read.parquet(path).select(*corrections.columns)


def _kept_groups(spark: SparkSession, folder: str, columns: tuple[str, ...] = TIMED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(kept records, valid records): valid records minus late ones."""
    valid = _staged_valid(spark, folder, columns)
    kept = with_late_flag(valid, DEFAULT_WIDTH, DEFAULT_GRACE).where(~F.col("late"))
    return kept, valid


def closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Key-window groups closed by the largest record time: final results only."""
    kept, valid = _kept_groups(spark, folder)
    return (
        kept.where(closed_condition(as_of(valid), DEFAULT_GRACE))
        .groupBy(F.col("key_text").alias("name"), "window_start", "window_end")
        .agg(F.count(F.lit(1)).cast("int").alias("file_count"))
    )


def open_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Key-window groups still open when input ends, with the time that closes them."""
    kept, valid = _kept_groups(spark, folder)
    return (
        kept.where(~closed_condition(as_of(valid), DEFAULT_GRACE))
        .groupBy(F.col("key_text").alias("name"), "window_start", "window_end")
        .agg(F.count(F.lit(1)).cast("int").alias("file_count"))
        .select(
            "name",
            "window_start",
            add_duration(F.col("window_end"), DEFAULT_GRACE).alias("closes_at"),
            "file_count",
        )
    )


def _closed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of final events: late ones dropped, only windows closed by the largest record time."""
    kept, valid = _kept_groups(spark, folder, EVENT_COLUMNS)
    return kept.where(closed_condition(as_of(valid), DEFAULT_GRACE)).select(*EVENT_COLUMNS)


def closed_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered file lists of final events."""
    return aggregate.ordered_files(_closed_records(spark, folder), DEFAULT_WIDTH)


def closed_file_events(spark: SparkSession, folder: str) -> DataFrame:
    """Final events of the batch job."""
    return aggregate.file_events(_closed_records(spark, folder), DEFAULT_WIDTH)


def compare_window_settings(spark: SparkSession, folder: str, minutes: tuple[int, ...] = (1, 2, 5, 15, 60)) -> DataFrame:
    """What each window length, with as much grace, would give: events, their files, losses and waiting time.

    The log is decoded and its partitions' clocks are run once for all settings.
    """
    timed = with_stream_time(_staged_valid(spark, folder, TIMED_COLUMNS)).select(
        "key_text", epoch_micros(F.col("timestamp")).alias("at"), epoch_micros(F.col("stream_time")).alias("clock")
    )
    timed = stage_table(spark, timed, "timed_records")
    last = timed.agg(F.max("at")).scalar()
    width = F.col("window_minutes").cast("long") * MICROS_PER_MINUTE
    closes_at = F.col("start") + 2 * width
    settings = spark.createDataFrame([(m,) for m in minutes], "window_minutes int")
    per_group = (
        timed.select("*", F.explode(F.array(*map(F.lit, minutes))).alias("window_minutes"))
        .withColumn("start", F.col("at") - F.pmod(F.col("at"), width))
        .withColumn("fate", F.when(closes_at <= F.col("clock"), "late").when(closes_at <= last, "files").otherwise("open"))
        .groupBy("window_minutes", "fate", "key_text", "start")
        .agg(F.count("*").alias("n"), F.sum((closes_at - F.col("at")) / 1_000_000).alias("waited"))
    )
    files = F.col("fate") == "files"
    total = lambda fate: F.coalesce(F.sum(F.when(F.col("fate") == fate, F.col("n"))), F.lit(0)).alias(fate)
    found = per_group.groupBy("window_minutes").agg(
        F.count_if(files).alias("events"), total("files"), total("late"), total("open"),
        F.coalesce(F.max(F.when(files, F.col("n"))), F.lit(0)).alias("largest"),
        F.sum(F.when(files, F.col("waited"))).alias("waited"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "files", "late", "open", "largest")]
    return settings.join(found, "window_minutes", "left").select("window_minutes", *counts, (F.col("waited") / F.col("files")).alias("mean_wait_s"))


def audit_counts(spark: SparkSession, folder: str, metrics: Observation | None = None) -> DataFrame:
    """Where every record went: null key or value, rejected, late, emitted or open.

    ``metrics`` receives the same counts once the result has been read.
    """
    checked = stage_table(
        spark,
        validate.validated_records(read_record_log(spark, folder)).select(
            *TIMED_COLUMNS, "reason", "valid"
        ),
        "checked_records",
    )
    valid = checked.where(F.col("valid")).select(*TIMED_COLUMNS)
    flagged = with_late_flag(valid, DEFAULT_WIDTH, DEFAULT_GRACE)
    closed = closed_condition(as_of(valid), DEFAULT_GRACE)
    valid_counts = flagged.agg(
        F.count_if(F.col("late")).alias("late"),
        F.count_if(~F.col("late") & closed).alias("emitted"),
        F.count_if(~F.col("late") & ~closed).alias("open"),
    )
    class_counts = checked.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("reason") == validate.REASON_NULL_KEY).alias("null_key"),
        F.count_if(F.col("reason") == validate.REASON_NULL_VALUE).alias("null_value"),
        F.count_if(F.col("reason") == validate.REASON_BAD_VALUE).alias("rejected"),
    )
    fates = valid_counts.select(F.struct("late", "emitted", "open")).scalar()
    counts = class_counts.select(
        "received",
        "null_key",
        "null_value",
        "rejected",
        fates["late"].alias("late"),
        fates["emitted"].alias("emitted"),
        fates["open"].alias("open"),
    )
    return counts.observe(metrics, *(F.max(c).alias(c) for c in counts.columns)) if metrics else counts
