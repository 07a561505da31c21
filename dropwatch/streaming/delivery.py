"""Streaming delivery: post each event of the output log once, resumably.

The output log is read as a stream; every micro-batch decodes its events,
posts them once, and stores one outcome per event in a folder of its own.  The
checkpoint keeps the read position and the positions posted lately, so a
repeated event is not posted again and a stopped job resumes after the last
batch it finished.  A batch that was interrupted is posted again and its
outcomes replaced, so an event never has two.  A failed post is stored as an
outcome and never stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.codec import encode_event, with_decoded_event
from ..functions.text import key_text
from ..operators import delivery as dl
from ..workspace import path_exists, staged
from .ingest import first_reads, start_on_arrivals

#: How long a posted event is remembered, to leave out copies of it that arrive later.
REMEMBER = "7 days"


def start_delivery(
    spark: SparkSession,
    event_log_stream: DataFrame,
    outcomes_path: str,
    checkpoint: str,
    root_url: str,
    transport=None,
    quarantine_path: str | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
    remember: str = REMEMBER,
) -> StreamingQuery:
    """Start posting events from a streaming output log.

    The events of a directory are posted in log order.  Events whose value
    cannot be decoded go to ``quarantine_path`` with their raw bytes; without a
    quarantine the job stops with an error on the first micro-batch that holds
    one.
    """
    if not path_exists(spark, outcomes_path):
        spark.createDataFrame([], dl.OUTCOME_DDL).write.parquet(f"{outcomes_path}/start")

    def deliver(batch: DataFrame, number: int) -> None:
        target = f"{outcomes_path}/{number}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            return  # posted before the query stopped
        decoded = with_decoded_event(batch.where(F.col("key").isNotNull()), "value", "_e").where(F.col("_e").isNotNull())
        read = decoded.select(
            "topic", "partition", "offset", "timestamp",
            key_text(F.col("key")).alias("key"),
            F.when(F.col("_e.ok"), encode_event(F.col("_e.event"))).alias("body"),
            F.when(~F.col("_e.ok"), F.col("value")).alias("raw"),
        )
        with staged(spark, read, "delivery") as events:
            bad = events.where(F.col("raw").isNotNull()).select("topic", "partition", "offset", "timestamp", F.col("key").alias("key_text"), "raw")
            if quarantine_path is not None:
                bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={number}")
            elif not bad.isEmpty():
                raise ValueError(f"undecodable event in micro-batch {number}; enable a quarantine to skip it")
            outcomes = dl.post_events(events.where(F.col("raw").isNull()), root_url, transport, keep_key_order=True)
            outcomes.write.mode("overwrite").parquet(target)

    writer = first_reads(event_log_stream, remember).writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return start_on_arrivals(writer, spark)


def stored_outcomes(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """One outcome per posted event: ``partition, offset, key, body, ok, status, error``."""
    stored = spark.read.schema(dl.OUTCOME_DDL).option("recursiveFileLookup", "true").parquet(outcomes_path)
    return stored.select(*dl.OUTCOME_COLUMNS)
