"""Learned arrival patterns: hourly forecasts and anomalous directory-hours.

A directory's pattern is its hour-of-day profile: how many files it receives
in each hour of the day, over the days since it first appeared (days without
files count as zero).  Everything is computed from per-(directory, hour)
counts, which are tiny next to the log, with partial aggregation before every
shuffle; zero hours are generated per directory with ``sequence``, bounded by
the directory's own span.

* Forecast: for each hour of the next day, a recency-weighted mean of the
  directory's counts at that hour of the day (weight ``decay ** age_in_days``).
* Anomalies: an hour is flagged when its count departs from the directory's
  median for that hour of the day by more than ``z`` robust deviations (a
  flood, or a missing drop where files were expected), or when the mean size
  of its files departs that much from the directory's usual log-size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timing import MICROS_PER_HOUR, epoch_micros, from_epoch_micros

DEFAULT_DECAY = 0.9
DEFAULT_Z = 3.0
# Smallest absolute departure, in files, that counts as a flood or a gap.
MIN_FILES_DEPARTURE = 5
# Scale from a median absolute deviation to a standard deviation (normal data).
MAD_TO_SD = 1.4826


def hourly_counts(valid: DataFrame) -> DataFrame:
    """``key_text, hour_us, day, hour, files, mean_log_size`` per directory-hour with files."""
    hour_us = epoch_micros(F.col("timestamp")) - F.pmod(epoch_micros(F.col("timestamp")), F.lit(MICROS_PER_HOUR))
    return (
        valid.withColumn("hour_us", hour_us)
        .groupBy("key_text", "hour_us")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.avg(F.log1p(F.greatest(F.col("file.size"), F.lit(0)))).alias("mean_log_size"),
        )
        .withColumn("day", F.floor(F.col("hour_us") / F.lit(24 * MICROS_PER_HOUR)))
        .withColumn("hour", F.pmod(F.floor(F.col("hour_us") / F.lit(MICROS_PER_HOUR)), F.lit(24)))
    )


def forecast_next_day(counts: DataFrame, decay: float = DEFAULT_DECAY, target_day: int | None = None) -> DataFrame:
    """Forecast files per directory and hour for the day after the data (or ``target_day``).

    ``target_day`` counts days since 1970-01-01; records on or after it are
    ignored, which makes held-out evaluation a matter of choosing the day.
    ``counts`` is the output of :func:`hourly_counts`.  Columns:
    ``key_text, hour_start, forecast_files``.
    """
    if target_day is not None:
        counts = counts.where(F.col("day") < F.lit(target_day))
    last_day = counts.agg(F.max("day")).scalar()
    target = F.lit(target_day) if target_day is not None else last_day + 1
    age = target - 1 - F.col("day")
    weighted = counts.withColumn("w", F.pow(F.lit(decay), age))
    per_key = counts.groupBy("key_text").agg(F.min("day").alias("first_day"))
    # Sum of weights over the days from the directory's first day to the last
    # day before the target: a geometric series.
    days_seen = target - F.col("first_day")
    weight_total = (F.lit(1.0) - F.pow(F.lit(decay), days_seen)) / F.lit(1.0 - decay)
    numerators = weighted.groupBy("key_text", "hour").agg(F.sum(F.col("w") * F.col("files")).alias("num"))
    hours = per_key.select(
        "key_text", "first_day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    return (
        hours.join(numerators, ["key_text", "hour"], "left")
        .select(
            "key_text",
            from_epoch_micros((target * 24 + F.col("hour")) * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
            (F.coalesce(F.col("num"), F.lit(0.0)) / weight_total).alias("forecast_files"),
        )
    )


def anomalous_hours(counts: DataFrame, z: float = DEFAULT_Z) -> DataFrame:
    """Directory-hours that depart from the directory's hour-of-day pattern.

    ``counts`` is the output of :func:`hourly_counts`.  Columns: ``key_text,
    hour_start, files, expected_files, kind, score`` with ``kind`` one of
    ``flood``, ``missing`` or ``unusual_size``.
    """
    spans = counts.groupBy("key_text").agg(F.min("hour_us").alias("lo"), F.max("hour_us").alias("hi"))
    grid = spans.select(
        "key_text",
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(MICROS_PER_HOUR))).alias("hour_us"),
    )
    filled = (
        grid.join(counts.drop("day", "hour"), ["key_text", "hour_us"], "left")
        .withColumn("files", F.coalesce(F.col("files"), F.lit(0)))
        .withColumn("hour", F.pmod(F.floor(F.col("hour_us") / F.lit(MICROS_PER_HOUR)), F.lit(24)))
    )
    # Median and median absolute deviation: one flood or gap must not hide
    # another in the same hour of the day, as it would inflate a mean and a
    # standard deviation.
    by_hour = Window.partitionBy("key_text", "hour")
    by_key = Window.partitionBy("key_text")
    centred = (
        filled.withColumn("expected_files", F.median("files").over(by_hour))
        .withColumn("size_mid", F.median("mean_log_size").over(by_key))
    )
    scored = centred.withColumn(
        "sd", MAD_TO_SD * F.median(F.abs(F.col("files") - F.col("expected_files"))).over(by_hour)
    ).withColumn(
        "size_sd", MAD_TO_SD * F.median(F.abs(F.col("mean_log_size") - F.col("size_mid"))).over(by_key)
    )
    count_score = (F.col("files") - F.col("expected_files")) / F.greatest(F.col("sd"), F.lit(1.0))
    size_score = (F.col("mean_log_size") - F.col("size_mid")) / F.greatest(F.col("size_sd"), F.lit(0.25))
    departure = F.abs(F.col("files") - F.col("expected_files"))
    kind = (
        F.when((count_score > z) & (departure >= MIN_FILES_DEPARTURE), F.lit("flood"))
        .when((F.col("files") == 0) & (count_score < -z) & (departure >= MIN_FILES_DEPARTURE), F.lit("missing"))
        .when(F.col("mean_log_size").isNotNull() & (F.abs(size_score) > z), F.lit("unusual_size"))
    )
    score = F.when(kind == "unusual_size", size_score).otherwise(count_score)
    return (
        scored.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select(
            "key_text",
            from_epoch_micros(F.col("hour_us")).alias("hour_start"),
            "files",
            "expected_files",
            "kind",
            score.alias("score"),
        )
    )
