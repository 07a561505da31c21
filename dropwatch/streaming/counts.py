"""Running per-directory hourly counts, updated in place as the input log streams in.

The counts are a streaming aggregation in update mode over the validated table
(where repeated copies of a position are already removed), so each micro-batch
emits only the (directory, hour) rows whose counts changed, with their new
totals.  They replace the stored rows of the same directory and hour.  Totals
replace totals, so a micro-batch replayed after a failure changes nothing.  No
watermark applies: a late record still revises its hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timing import window_start
from ..workspace import path_exists, staged

COUNTS_DDL = "key_text string, hour_start timestamp_ntz, files bigint, bytes bigint, day date"


def hourly_counts(validated: DataFrame) -> DataFrame:
    """Valid records and bytes per directory key and hour (stream or batch)."""
    return (
        validated.where(F.col("valid"))
        .groupBy("key_text", window_start(F.col("timestamp"), "1 hour").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum(F.col("file.size")), F.lit(0)).cast("bigint").alias("bytes"),
        )
    )


def replace_counts(spark: SparkSession, changed: DataFrame, table: str) -> None:
    """Put changed counts in the place of those stored for the same directory and hour; only their days are rewritten."""
    with staged(spark, changed.withColumn("day", F.to_date("hour_start")), "counts") as fresh:
        days = [r["day"] for r in fresh.select("day").distinct().collect()]
        if not days:
            return
        kept = current_counts(spark, table, with_day=True).where(F.col("day").isin(days)).join(fresh, ["key_text", "hour_start"], "left_anti")
        with staged(spark, kept.unionByName(fresh), "counts") as rows:
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)


def start_counts(
    spark: SparkSession,
    validated_stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Start the query that keeps the counts in ``table`` up to date."""
    if not path_exists(spark, table):
        spark.createDataFrame([], COUNTS_DDL).write.partitionBy("day").parquet(table)
    writer = (
        hourly_counts(validated_stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: replace_counts(spark, batch, table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_counts(spark: SparkSession, table: str, with_day: bool = False) -> DataFrame:
    """``key_text, hour_start, files, bytes``: one row per directory and hour."""
    stored = spark.read.schema(COUNTS_DDL).parquet(table)
    return stored if with_day else stored.drop("day")
