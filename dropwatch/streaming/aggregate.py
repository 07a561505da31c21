"""Events of windows that have closed, from the records of open windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timing import duration_micros, from_epoch_micros
from ..operators.aggregate import file_events

EVENT_TOPIC = "file_events"
EVENTS_DDL = (
    "name string, window_start timestamp_ntz, window_end timestamp_ntz, event_type string, file_count int, payload string, "
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz"
)
#: Events that one task of one run may number.
ROWS_OF_TASK = 1 << 33


def closed_events(timed: DataFrame, after: int | None, until: int, width: str, grace: str, run: int) -> DataFrame:
    """Events of the windows whose end plus grace is later than ``after`` and not later than ``until`` (epoch microseconds).

    ``after`` is None at first.  Late records are left out.  The window end
    itself is compared, so the scan of ``timed`` skips what does not close.
    The rows carry an output-log envelope: the task is the partition, and
    offsets rise with ``run``, so every position is used once.
    """
    waited = duration_micros(grace)
    closing = F.col("window_end") <= from_epoch_micros(F.lit(until - waited))
    if after is not None:
        closing &= F.col("window_end") > from_epoch_micros(F.lit(after - waited))
    return file_events(timed.where(~F.col("late") & closing), width).select(
        "*",
        F.col("name").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        F.lit(EVENT_TOPIC).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.lit(run * ROWS_OF_TASK) + F.monotonically_increasing_id() % F.lit(ROWS_OF_TASK)).alias("offset"),
        F.col("window_end").alias("timestamp"),
    )
