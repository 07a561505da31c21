"""Grouping file records into one event per directory key and window.

An event lists the window's files in log order, ``(partition, offset)``,
with repeats kept: a file reported at two offsets is listed and counted
twice.  Lists have no length cap.  Each event is one row, built in the task
that owns its ``(key, window)`` after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codec import encode_event, encode_file
from ..functions.rules import BUILTIN_RULES, classify
from .windows import DEFAULT_WIDTH, with_window


def ordered_files(records: DataFrame, width: str = DEFAULT_WIDTH) -> DataFrame:
    """``name, window_start, window_end, files``: each group's files in log order.

    ``records`` are valid records, one row per log position.
    """
    items = F.array_sort(F.collect_list(F.struct("partition", "offset", "topic", "file")))
    return (
        with_window(records, width)
        .groupBy(F.col("key_text").alias("name"), "window_start", "window_end")
        .agg(items.alias("_items"))
        .select(
            "name",
            "window_start",
            "window_end",
            F.transform("_items", lambda x: x["file"]).alias("files"),
        )
    )


def with_event(groups: DataFrame, rules: Sequence[tuple[str, str]] = BUILTIN_RULES) -> DataFrame:
    """Add ``event``: name, type and file list of each group, as a struct."""
    return groups.withColumn(
        "event",
        F.struct(
            F.col("name").alias("name"),
            classify(F.col("name"), rules).alias("eventType"),
            F.struct(F.size("files").cast("int").alias("size"), F.col("files").alias("file")).alias("filelist"),
        ),
    )


def file_events(
    records: DataFrame,
    width: str = DEFAULT_WIDTH,
    rules: Sequence[tuple[str, str]] = BUILTIN_RULES,
) -> DataFrame:
    """One event per key and window over the given valid records.

    Columns: ``name, window_start, window_end, event_type, file_count, payload``.
    Files are encoded where they are read, so the task that owns a window only
    sorts them and joins their texts, however many there are.
    """
    items = F.array_sort(F.collect_list(F.struct("partition", "offset", "topic", encode_file(F.col("file")).alias("json"))))
    event = F.struct("name", F.col("event_type").alias("eventType"), F.struct(F.col("file_count").alias("size"), F.array().alias("file")).alias("filelist"))
    frame, end = encode_event(event), "]}}"
    return (
        with_window(records, width)
        .groupBy(F.col("key_text").alias("name"), "window_start", "window_end")
        .agg(items.alias("_items"))
        .select("name", "window_start", "window_end", classify(F.col("name"), rules).alias("event_type"), F.size("_items").alias("file_count"), "_items")
        .withColumn("payload", F.concat(F.left(frame, F.length(frame) - len(end)), F.array_join("_items.json", ","), F.lit(end)))
        .drop("_items")
    )


def file_counts(records: DataFrame, width: str = DEFAULT_WIDTH) -> DataFrame:
    """Files and bytes per key and window; ``records`` hold one row per position."""
    size = F.col("file.size")
    return (
        with_window(records, width)
        .groupBy(F.col("key_text").alias("name"), "window_start")
        .agg(
            F.count(F.lit(1)).cast("int").alias("file_count"),
            F.sum(size).cast("bigint").alias("total_size"),
            F.count_if(size == 0).cast("int").alias("zero_size"),
            F.count_if(size.isNull()).cast("int").alias("null_size"),
        )
    )
