"""Following files from the watched directory to the receiving service."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.validate import valid_records
from ..operators.windows import with_late_flag
from ..sources.tables import read_record_log
from ..workspace import stage_table
from .delivery import file_delivery_ledger
from .listing import file_arrivals


def trace_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per directory and file name: whether it was found, reported, late, published and received, and how far it got.

    Each source is reduced to counts per file, and the counts are added up in
    one aggregation instead of joining the sources one after the other.
    """
    records = valid_records(read_record_log(spark, folder)).select("partition", "offset", "timestamp", "key_text", "file.filename")
    flagged = with_late_flag(stage_table(spark, records, "file_reports"))
    sources = [
        file_arrivals(spark, folder).select("directory", F.col("name").alias("filename"), F.lit(True).alias("found")),
        flagged.select(F.col("key_text").alias("directory"), "filename", F.lit(1).alias("reports"), F.col("late").cast("int").alias("late")),
        file_delivery_ledger(spark, folder).select(F.col("key_text").alias("directory"), "filename", "events", "received"),
    ]
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    stage = (
        F.when(F.col("received") > 0, "received")
        .when(F.col("events") > 0, "published")
        .when((F.col("reports") > 0) & (F.col("late") == F.col("reports")), "late")
        .when(F.col("reports") > 0, "reported")
        .otherwise("found")
    )
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
        .where(F.col("filename").isNotNull())
        .groupBy("directory", "filename")
        .agg(F.coalesce(F.bool_or("found"), F.lit(False)).alias("found"), *map(total, ("reports", "late", "events", "received")))
        .withColumn("stage", stage)
    )
