"""Tumbling windows, the grace rule for late records, and window closing.

Semantics, for a window width ``W`` and a grace period ``G``:

* a record falls in the epoch-aligned window ``[start, start + W)`` of its log
  timestamp;
* the *stream time* of a record is the largest timestamp among valid records
  of the same log partition with a smaller offset (a partition's clock only
  moves forward with its own records);
* a record is *late*, and dropped, when ``window_end + G <= stream time``;
* a window is *closed*, and its event final, when ``window_end + G <= as_of``,
  ``as_of`` being the largest timestamp of any valid record.

The per-partition running maximum is the only ordered computation; it runs on
fixed-size offset ranges (see :mod:`.ordered`), so one large log partition is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timing import add_duration, diff_millis, window_start
from .ordered import running_max

DEFAULT_WIDTH = "1 minute"
DEFAULT_GRACE = "1 minute"
# Offsets per ordered bucket of a log partition.  A bucket stays whole, so small
# ones spread evenly over tasks; each costs one row of the summary.
DEFAULT_BUCKET_OFFSETS = 1 << 16


def with_window(df: DataFrame, width: str = DEFAULT_WIDTH, ts: str = "timestamp") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of ``ts``."""
    start = window_start(F.col(ts), width)
    return df.withColumn("window_start", start).withColumn(
        "window_end", add_duration(F.col("window_start"), width)
    )


def with_stream_time(
    valid: DataFrame, bucket_offsets: int = DEFAULT_BUCKET_OFFSETS
) -> DataFrame:
    """Add ``stream_time``: the largest timestamp of the partition's earlier offsets.

    ``valid`` must hold one row per log position (copies removed).
    """
    return running_max(
        valid,
        by=["partition"],
        order=["offset"],
        value="timestamp",
        bucket=F.floor(F.col("offset") / F.lit(bucket_offsets)),
        out="stream_time",
        parts=int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def late_condition(grace: str = DEFAULT_GRACE) -> Column:
    """A record whose window had closed by its stream time."""
    closes_at = add_duration(F.col("window_end"), grace)
    return F.col("stream_time").isNotNull() & (closes_at <= F.col("stream_time"))


def with_late_flag(
    valid: DataFrame,
    width: str = DEFAULT_WIDTH,
    grace: str = DEFAULT_GRACE,
    bucket_offsets: int = DEFAULT_BUCKET_OFFSETS,
) -> DataFrame:
    """Add window bounds, ``stream_time``, ``late`` and ``lateness_ms``."""
    df = with_stream_time(with_window(valid, width), bucket_offsets)
    closes_at = add_duration(F.col("window_end"), grace)
    return df.withColumn("late", F.coalesce(late_condition(grace), F.lit(False))).withColumn(
        "lateness_ms", F.when(F.col("late"), diff_millis(F.col("stream_time"), closes_at))
    )


def as_of(valid: DataFrame) -> Column:
    """The largest timestamp of any valid record, as a scalar subquery."""
    return valid.agg(F.max("timestamp")).scalar()


def closed_condition(as_of_time: Column, grace: str = DEFAULT_GRACE) -> Column:
    """A window whose end plus grace is at or before ``as_of_time``."""
    return add_duration(F.col("window_end"), grace) <= as_of_time
