"""What the pipeline does with one micro-batch of the input log.

A log position that was read before is a copy; Spark's streaming
de-duplication drops it before the batch gets here, in whatever order the log
arrives.  A record's stream time is the largest timestamp of the valid records
of its log partition that came before it: those of earlier batches, kept as one
clock per partition, and those with smaller offsets in its own batch.  All of
it runs as joins and windows over offset ranges, so no task holds a whole log
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..functions.codec import FILE_DDL
from ..functions.timing import add_duration, diff_millis, from_epoch_micros
from ..operators.ordered import running_max
from ..operators.validate import POSITION, fail_on_bad_values, with_decoded
from ..operators.windows import DEFAULT_BUCKET_OFFSETS, with_window

VALIDATED_DDL = (
    "batch bigint, topic string, partition int, offset bigint, timestamp timestamp_ntz, key_text string, "
    f"reason string, valid boolean, raw binary, file {FILE_DDL}, status string"
)
TIMED_DDL = (
    "topic string, partition int, offset bigint, timestamp timestamp_ntz, key_text string, "
    f"file {FILE_DDL}, window_start timestamp_ntz, window_end timestamp_ntz, "
    "stream_time timestamp_ntz, late boolean, lateness_ms bigint"
)
LATE_COLUMNS = ["partition", "offset", "key_text", "timestamp", "window_start", "stream_time", "lateness_ms", "file"]
LATE_DDL = (
    "partition int, offset bigint, key_text string, timestamp timestamp_ntz, window_start timestamp_ntz, "
    f"stream_time timestamp_ntz, lateness_ms bigint, file {FILE_DDL}"
)


def first_reads(log: DataFrame, remember: str) -> DataFrame:
    """A log stream in which each position occurs once, as long as its copies arrive within ``remember``.

    The time counts from a position's arrival, not from its timestamp, so no
    record is too old to be read.  Positions seen are streaming state, which
    expires; keep it in RocksDB where it may outgrow the executors' memory
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    return (
        log.withColumn("received_at", F.current_timestamp())
        .withWatermark("received_at", remember)
        .dropDuplicatesWithinWatermark(list(POSITION))
        .drop("received_at")
    )


def start_on_arrivals(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query over :func:`first_reads` that runs a micro-batch only when rows have arrived.

    By default Spark follows each with an empty one, which goes through all
    remembered positions just to forget old ones; the next rows do that too.
    """
    name = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")  # the query keeps the settings it is started with
    try:
        return writer.start()
    finally:
        spark.conf.set(name, before)


def validated_batch(batch: DataFrame, number: int, quarantine: bool = True) -> DataFrame:
    """Every record of a batch with its class; rejected ones keep their raw bytes.

    With ``quarantine=False`` an undecodable value stops the job.
    """
    checked = with_decoded(batch)
    if not quarantine:
        checked = fail_on_bad_values(checked)
    return checked.select(
        F.lit(number).cast("bigint").alias("batch"),
        "topic", "partition", "offset", "timestamp", "key_text", "reason", "valid",
        F.when(~F.col("valid"), F.col("value")).alias("raw"),
        "file",
        F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine")).alias("status"),
    )


def timed_records(validated: DataFrame, clocks: dict[int, int], closed_until: int | None, width: str, grace: str) -> DataFrame:
    """The valid records of one batch with their window, stream time and whether they are late.

    ``clocks`` has the largest earlier timestamp of each partition, in epoch
    microseconds.  Windows whose end plus grace is at or before ``closed_until``
    have been published; a record that still falls into one is late, whatever
    its partition's clock says.
    """
    timed = running_max(
        with_window(validated.where("valid"), width),
        by=["partition"],
        order=["offset"],
        value="timestamp",
        bucket=F.floor(F.col("offset") / F.lit(DEFAULT_BUCKET_OFFSETS)),
        out="within",
    )
    rows = [(p, c) for p, c in clocks.items()]
    known = validated.sparkSession.createDataFrame(rows, "partition int, clock bigint")
    closes_at = add_duration(F.col("window_end"), grace)
    closed = from_epoch_micros(F.lit(closed_until).cast("bigint"))
    stream_time = F.greatest("within", from_epoch_micros(F.col("clock")), F.when(closes_at <= closed, closed))
    return (
        timed.join(known, "partition", "left")
        .withColumn("stream_time", stream_time)
        .withColumn("late", F.coalesce(closes_at <= F.col("stream_time"), F.lit(False)))
        .select(
            "topic", "partition", "offset", "timestamp", "key_text", "file", "window_start", "window_end", "stream_time", "late",
            F.when(F.col("late"), diff_millis(F.col("stream_time"), closes_at)).alias("lateness_ms"),
        )
    )
