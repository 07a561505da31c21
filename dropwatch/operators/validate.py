"""Validation of the input log: one record per log position, decoded strictly.

A log export can hold exact copies of a record (the same topic, partition and
offset read twice).  They are one record.  Each record then falls in exactly
one class:

* ``null_key``   -- the key is null (records are grouped by key, so it cannot
  be placed);
* ``null_value`` -- the value is null or the JSON text ``null``;
* ``bad_value``  -- the value cannot be decoded (see :mod:`..functions.codec`);
* valid          -- a decoded file record with a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codec import with_decoded_file
from ..functions.text import key_text
from ..workspace import staged

POSITION = ("topic", "partition", "offset")

REASON_NULL_KEY = "null_key"
REASON_NULL_VALUE = "null_value"
REASON_BAD_VALUE = "bad_value"


def distinct_positions(log: DataFrame) -> DataFrame:
    """One row per log position; copies of a record collapse into one.

    The shuffle is keyed by position, which spreads evenly however skewed
    the directory keys are.  It comes first: copies are few, and looking for
    them where the log is read would sort a whole input split in memory.
    """
    return log.repartition(*POSITION).dropDuplicates(list(POSITION))


def with_decoded(log: DataFrame) -> DataFrame:
    """Add ``key_text``, ``reason``, ``valid`` and the decoded ``file`` struct."""
    reason: Column = (
        F.when(F.col("key").isNull(), F.lit(REASON_NULL_KEY))
        .when(F.col("_decoded").isNull(), F.lit(REASON_NULL_VALUE))
        .when(~F.col("_decoded.ok"), F.lit(REASON_BAD_VALUE))
    )
    return (
        with_decoded_file(log, "value", "_decoded")
        .withColumn("key_text", key_text(F.col("key")))
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("file", F.when(F.col("valid"), F.col("_decoded.record")))
        .drop("_decoded")
    )


def validated_records(log: DataFrame) -> DataFrame:
    """Every record with its class; one row per position."""
    return with_decoded(distinct_positions(log))


def valid_records(log: DataFrame) -> DataFrame:
    """Valid records: ``topic, partition, offset, timestamp, key_text, file``.

    Rows without a key or value are dropped first, a filter the Parquet scan
    applies itself, so they are neither shuffled nor decoded.
    """
    present = log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return (
        validated_records(present)
        .where(F.col("valid"))
        .select("topic", "partition", "offset", "timestamp", "key_text", "file")
    )


def flat_file_columns(prefix: str = "file") -> list[Column]:
    """The five record fields as snake-case columns."""
    return [
        F.col(f"{prefix}.directory").alias("directory"),
        F.col(f"{prefix}.filename").alias("filename"),
        F.col(f"{prefix}.lastModifiedTime").alias("last_modified_time"),
        F.col(f"{prefix}.creationTime").alias("creation_time"),
        F.col(f"{prefix}.size").alias("size"),
    ]


def decoded_records(log: DataFrame) -> DataFrame:
    """Positions whose value decodes, with envelope columns and the ``record``.

    Records with a null key are included: decoding does not depend on the key.
    """
    return (
        with_decoded_file(distinct_positions(log), "value", "_d")
        .where(F.col("_d.ok"))
        .select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            key_text(F.col("key")).alias("key_text"),
            F.col("_d.record").alias("record"),
        )
    )


def decoded_files(log: DataFrame) -> DataFrame:
    """Decoded file records as flat columns, one per position whose value decodes."""
    return decoded_records(log).select("partition", "offset", "key_text", *flat_file_columns("record"))


def decode_rejects(log: DataFrame) -> DataFrame:
    """Positions whose value is present but cannot be decoded, with raw bytes."""
    return (
        with_decoded_file(distinct_positions(log), "value", "_d")
        .where(F.col("_d").isNotNull() & ~F.col("_d.ok"))
        .select("partition", "offset", key_text(F.col("key")).alias("key_text"), F.col("value").alias("raw"))
    )


def validation_report(log: DataFrame) -> DataFrame:
    """One row per position: class, and the decoded fields when valid."""
    return validated_records(log).select(
        "partition",
        "offset",
        "key_text",
        "valid",
        "reason",
        *flat_file_columns("file"),
    )


def _bad_value_error() -> Column:
    message = F.concat(
        F.lit("undecodable value at partition "),
        F.col("partition").cast("string"),
        F.lit(" offset "),
        F.col("offset").cast("string"),
    )
    return F.raise_error(message)


def fail_on_bad_values(checked: DataFrame) -> DataFrame:
    """Stop the job with an error at the first undecodable value.

    For jobs that run without a quarantine, as a strict decoder would: the
    check is part of the plan, so it runs on the executors as rows flow.
    Every row must reach the sink for the check to see it.
    """
    return checked.withColumn(
        "reason",
        F.when(F.col("reason") == REASON_BAD_VALUE, _bad_value_error()).otherwise(F.col("reason")),
    )


def write_split(checked: DataFrame, clean_path: str, quarantine_path: str | None) -> None:
    """Write valid records to the clean table and the rest, with raw bytes, to the quarantine.

    Without a quarantine the write stops with an error on an undecodable
    value, and records with a null key or value are left out.
    """
    columns = ["topic", "partition", "offset", "timestamp", "key_text", "reason", "valid", *flat_file_columns("file")]
    if quarantine_path is None:
        keep = F.col("valid") | F.when(F.col("reason") == REASON_BAD_VALUE, _bad_value_error()).otherwise(F.lit(False))
        checked.where(keep).select(*columns).write.parquet(clean_path)
        return
    raw = F.when(~F.col("valid"), F.col("value")).alias("raw")
    with staged(checked.sparkSession, checked.select(*columns, raw), "validated") as rows:
        rows.where(F.col("valid")).drop("raw").write.parquet(clean_path)
        rows.where(~F.col("valid")).write.parquet(quarantine_path)
