"""Batch readers of the tables a file-arrival deployment keeps.

Every reader takes the folder that holds the tables and applies an explicit
schema, so a scan reads only the columns a plan needs and never infers types.

* ``record_log``   -- the input log: one row per delivered file record.
* ``event_log``    -- the output log: one row per published window event.
* ``post_attempts``-- one row per HTTP POST of an event.
* ``dir_entries``  -- a listing of the watched directories.
* ``path_rules``   -- ordered classification rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..schemas import (
    DIR_ENTRIES_SCHEMA,
    LOG_SCHEMA,
    PATH_RULES_SCHEMA,
    POST_ATTEMPTS_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder`` (one Parquet file or folder)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_record_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "record_log", LOG_SCHEMA)


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_log", LOG_SCHEMA)


def read_post_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_attempts", POST_ATTEMPTS_SCHEMA)


def read_dir_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dir_entries", DIR_ENTRIES_SCHEMA)


def read_path_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "path_rules", PATH_RULES_SCHEMA)
