"""Operators over the output log: decoding, integrity checks, merging.

Events are the distinct positions of the output log; their values are JSON
events ``{name, eventType, filelist: {size, file: [...]}}`` decoded strictly
with defaults filled for a missing list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codec import encode_event, with_decoded_event
from ..functions.text import key_text
from ..workspace import stage_table
from .validate import distinct_positions


def decoded_events(log: DataFrame) -> DataFrame:
    """Events whose value decodes: position, time, key text, event and its parts.

    Columns: ``topic, partition, offset, timestamp, key_text, event, name,
    event_type, list_size, files, list_present``.
    """
    decoded = with_decoded_event(distinct_positions(log), "value", "_e")
    return decoded.where(F.col("_e.ok")).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        key_text(F.col("key")).alias("key_text"),
        F.col("_e.event").alias("event"),
        F.col("_e.event.name").alias("name"),
        F.col("_e.event.eventType").alias("event_type"),
        F.col("_e.event.filelist.size").alias("list_size"),
        F.col("_e.event.filelist.file").alias("files"),
        F.col("_e.list_present").alias("list_present"),
    )


def undecodable_events(log: DataFrame) -> DataFrame:
    """Positions with a key and a value that does not decode, with the raw bytes."""
    decoded = with_decoded_event(distinct_positions(log.where(F.col("key").isNotNull())), "value", "_e")
    return decoded.where(F.col("_e.ok") == F.lit(False)).select(
        "topic", "partition", "offset", "timestamp", key_text(F.col("key")).alias("key_text"), F.col("value").alias("raw")
    )


def postable_events(log: DataFrame) -> DataFrame:
    """Events that delivery posts: key and value present and the value decodes."""
    return decoded_events(log).where(F.col("key_text").isNotNull())


def with_body(events: DataFrame) -> DataFrame:
    """Add ``body``: the event re-encoded as the compact JSON that is posted."""
    return events.withColumn("body", encode_event(F.col("event")))


def list_problems(events: DataFrame) -> DataFrame:
    """Events whose file list is missing or whose stated size disagrees with it."""
    actual = F.size("files")
    problem = (
        F.when(~F.col("list_present"), F.lit("missing_list"))
        .when(F.col("list_size").isNull(), F.lit("null_size"))
        .when(F.col("list_size") != actual, F.lit("size_mismatch"))
    )
    return (
        events.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(
            "partition",
            "offset",
            "key_text",
            "problem",
            F.col("list_size").alias("stated"),
            actual.cast("int").alias("actual"),
        )
    )


def latest_events(events: DataFrame) -> DataFrame:
    """``name, window_end, event, partition, offset``: of each name and window end the event at the largest position.

    The window end is the event's log timestamp.  The winner is chosen by an
    aggregate, so merging the same log again, or in another order, gives the
    same rows.
    """
    latest = F.max_by(F.struct("event", "partition", "offset"), F.struct("partition", "offset"))
    return (
        events.where(F.col("name").isNotNull())
        .groupBy("name", F.col("timestamp").alias("window_end"))
        .agg(latest.alias("_w"))
        .select("name", "window_end", "_w.*")
    )


def latest_per_window(events: DataFrame) -> DataFrame:
    """:func:`latest_events` as flat columns with the payload encoded."""
    return latest_events(events).select(
        "name",
        "window_end",
        F.col("event.eventType").alias("event_type"),
        F.col("event.filelist.size").alias("list_size"),
        F.size("event.filelist.file").cast("int").alias("file_count"),
        encode_event(F.col("event")).alias("payload"),
        "partition",
        "offset",
    )


def compare_events(expected: DataFrame, published: DataFrame) -> DataFrame:
    """How published events differ from expected ones, by name and window end.

    Both sides have ``name, window_end, event``, one row each.  ``status`` is
    ``missing``, ``extra``, ``same`` or ``different``; ``lost_files`` and
    ``surplus_files`` count the list entries that only one side has, repeats
    included.  Only the lists of events that differ are taken apart, and their
    entries are counted by entry, so a list of any length spreads over tasks.
    """
    event = ["name", "window_end"]
    sides = expected.withColumnRenamed("event", "want").join(published.withColumnRenamed("event", "got"), event, "full")
    status = (
        F.when(F.col("got").isNull(), "missing").when(F.col("want").isNull(), "extra").when(F.col("want").eqNullSafe(F.col("got")), "same").otherwise("different")
    )
    files = lambda side: F.coalesce(F.col(f"{side}.filelist.file"), F.array())
    entries = lambda side, n: F.transform(files(side), lambda f: F.struct(f.alias("file"), F.lit(n).alias("n")))
    counted = [*event, "status", "expected_files", "published_files"]
    return (
        sides.select(
            *event,
            status.alias("status"),
            F.size(files("want")).alias("expected_files"),
            F.size(files("got")).alias("published_files"),
            F.when(status != "same", F.concat(entries("want", 1), entries("got", -1))).alias("entries"),
        )
        .select(*counted, F.explode_outer("entries").alias("entry"))
        .groupBy(*counted, F.col("entry.file").alias("file"))
        .agg(F.coalesce(F.sum("entry.n"), F.lit(0)).alias("n"))
        .groupBy(*counted)
        .agg(
            F.sum(F.greatest("n", F.lit(0))).cast("int").alias("lost_files"),
            F.sum(F.greatest(-F.col("n"), F.lit(0))).cast("int").alias("surplus_files"),
        )
    )


def merge_latest(latest: DataFrame, table: str) -> None:
    """Upsert rows of :func:`latest_per_window` into the events table at ``table``.

    A stored event gives way to one of the same name and window end at a larger
    log position.  The table is partitioned by day; only days that ``latest``
    has events of are read and rewritten.  Merging the same rows again changes
    nothing.  The table is created when missing.
    """
    spark = latest.sparkSession
    fresh = stage_table(spark, latest.withColumn("day", F.to_date("window_end")), "merge_events")
    spark.createDataFrame([], fresh.schema).write.mode("append").partitionBy("day").parquet(table)
    stored = spark.read.schema(fresh.schema).parquet(table).join(fresh.select("day").distinct(), "day", "left_semi")
    rest = [c for c in fresh.columns if c not in ("name", "window_end")]
    merged = (
        stored.unionByName(fresh)
        .groupBy("name", "window_end")
        .agg(F.max_by(F.struct(*rest), F.struct("partition", "offset")).alias("_w"))
        .select("name", "window_end", "_w.*")
    )
    (
        stage_table(spark, merged, "merge_events")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table)
    )


def republished_copies(log: DataFrame) -> DataFrame:
    """Sets of positions that carry the same key and value bytes.

    The value is reduced to its length and SHA-256 digest before the shuffle,
    so the grouping moves a few dozen bytes per event instead of the payload.
    """
    digested = (
        log.where(F.col("value").isNotNull())
        .select(
            "topic",
            "partition",
            "offset",
            "key",
            F.octet_length("value").alias("_len"),
            F.sha2(F.col("value"), 256).alias("_digest"),
        )
        .dropDuplicates(["topic", "partition", "offset"])
    )
    grouped = digested.groupBy(F.col("key"), "_len", "_digest").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.min(F.struct("partition", "offset")).alias("_first"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        key_text(F.col("key")).alias("key_text"),
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "copies",
    )


def oversized(log: DataFrame, limit: int) -> DataFrame:
    """Events whose value is longer than ``limit`` bytes, with their list length."""
    big = distinct_positions(log.where(F.octet_length("value") > F.lit(limit)))
    decoded = with_decoded_event(big, "value", "_e")
    return decoded.select(
        "partition",
        "offset",
        key_text(F.col("key")).alias("key_text"),
        F.octet_length("value").cast("bigint").alias("bytes"),
        F.when(F.col("_e.ok"), F.size("_e.event.filelist.file")).cast("int").alias("files"),
    )


def daily_type_mix(events: DataFrame) -> DataFrame:
    """Events, listed files and distinct directories per day and event type."""
    return events.groupBy(F.to_date("timestamp").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.size("files")).cast("bigint").alias("files"),
        F.count_distinct("name").alias("directories"),
    )


