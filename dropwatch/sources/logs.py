"""Writing and reading log tables in the log envelope layout.

A log table has the columns of Spark's Kafka source -- ``key`` and ``value``
as bytes, ``topic``, ``partition``, ``offset`` and ``timestamp`` -- so the
same jobs read an exported topic, a Parquet log, or a live Kafka stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import LOG_SCHEMA

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def to_log_rows(df: DataFrame, key_text: str, value_text: str) -> DataFrame:
    """Rows in the envelope layout: key and value as UTF-8 bytes of text columns.

    ``df`` must carry ``topic``, ``partition``, ``offset`` and ``timestamp``.
    """
    return df.select(
        F.col(key_text).cast("binary").alias("key"),
        F.col(value_text).cast("binary").alias("value"),
        F.col("topic").cast("string"),
        F.col("partition").cast("int"),
        F.col("offset").cast("bigint"),
        F.col("timestamp").cast("timestamp_ntz"),
    )


def write_log(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write envelope rows to a Parquet log table at ``path``."""
    df.select(*LOG_COLUMNS).write.mode(mode).parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet log table with the explicit envelope schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)
