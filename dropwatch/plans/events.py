"""Jobs over the output log: decoding, re-encoding, checks and merging.

Events are the distinct positions of ``event_log``; an event's log timestamp
is the end of its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codec import encode_event, encode_file
from ..operators import events as ev
from ..operators import republish
from ..operators.aggregate import with_event
from ..schemas import LOG_SCHEMA
from ..sources.logs import read_log, to_log_rows, write_log
from ..sources.tables import read_event_log, read_path_rules, read_record_log
from ..operators.validate import decoded_records
from ..streaming.aggregate import EVENT_TOPIC
from ..workspace import new_work_folder, stage_table
from .records import closed_groups

# Largest event payload, in bytes, that fits one message or request.
OVERSIZED_LIMIT = 100_000
# Topic of the log that holds long events in parts.
PARTS_TOPIC = "file_event_parts"


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return ev.decoded_events(read_event_log(spark, folder))


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events decoded into typed values with list defaults filled."""
    return _decoded(spark, folder).select(
        "partition", "offset", "key_text", "name", "event_type", "list_size", "files"
    )


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events re-encoded as the JSON of the log value and HTTP body."""
    return _decoded(spark, folder).select(
        "partition", "offset", encode_event(F.col("event")).alias("json")
    )


def event_list_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Events with a missing list or a stated size that disagrees with it."""
    return ev.list_problems(_decoded(spark, folder))


def event_type_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Events, files and directories per day and event type."""
    return ev.daily_type_mix(_decoded(spark, folder))


def oversized_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose payload exceeds the message size limit."""
    return ev.oversized(read_event_log(spark, folder), OVERSIZED_LIMIT)


def duplicate_published_events(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of positions that published identical key and value bytes."""
    return ev.republished_copies(read_event_log(spark, folder))


def merge_published_events(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the output log into the events table keyed by (name, window end), latest publication winning.

    ``table`` is the path of the events table; without one a new table is
    written in the run's folder.  Returns the whole table.
    """
    table = table or new_work_folder(spark, "merged_events")
    ev.merge_latest(ev.latest_per_window(_decoded(spark, folder)), table)
    return spark.read.parquet(table).select("name", "window_end", "event_type", "list_size", "file_count", "payload")


def event_log_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write decoded events as a log table, then read the table back."""
    rows = _decoded(spark, folder).withColumn("json", encode_event(F.col("event")))
    path = new_work_folder(spark, "event_log")
    write_log(to_log_rows(rows, "key_text", "json"), path)
    return read_log(spark, path)


def record_log_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write decoded file records as a log table, then read the table back."""
    rows = decoded_records(read_record_log(spark, folder)).withColumn(
        "json", encode_file(F.col("record"))
    )
    path = new_work_folder(spark, "record_log")
    write_log(to_log_rows(rows, "key_text", "json"), path)
    return read_log(spark, path)


def verify_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the published events with those that the input log gives, to find lost, surplus and wrong ones."""
    event = ["name", "window_end", "event"]
    expected = with_event(closed_groups(spark, folder)).select(*event)
    return ev.compare_events(expected, ev.latest_events(_decoded(spark, folder)).select(*event))


def publish_changed_types(log: DataFrame, rules: DataFrame, target: str) -> DataFrame:
    """Append to the log folder ``target`` each event of ``log`` whose type ``rules`` change; returns those events.

    ``target`` may be where ``log`` is kept.  An event goes to the log partition
    that has its latest version, behind all that is there, so it replaces that
    version; the rows of ``log`` stay as they are.
    """
    spark = log.sparkSession
    latest = stage_table(spark, ev.latest_events(ev.decoded_events(log)), "latest_events")
    changed = stage_table(spark, republish.changed_types(latest, rules), "changed_types")
    ends = log.groupBy("partition").agg(F.max("offset").alias("last"))
    rows = changed.drop("offset").join(ends, "partition").select(
        "name",
        "payload",
        F.lit(EVENT_TOPIC).alias("topic"),
        "partition",
        (F.col("last") + 1 + F.monotonically_increasing_id()).alias("offset"),
        F.col("window_end").alias("timestamp"),
    )
    # Staged first: ``log`` may be read from ``target``.
    write_log(stage_table(spark, to_log_rows(rows, "name", "payload"), "changed_types"), target, "append")
    return changed.drop("partition", "offset")


def relabel_published_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish past events whose type differs under the rule table again, with their new type.

    The new versions continue the output log in a folder of their own; the
    stored log stays as it is.
    """
    path = new_work_folder(spark, "relabel_published_events")
    write_log(spark.createDataFrame([], LOG_SCHEMA), path)
    return publish_changed_types(read_event_log(spark, folder), read_path_rules(spark, folder), path)


def publish_in_parts(log: DataFrame, target: str, limit: int = OVERSIZED_LIMIT) -> DataFrame:
    """Write the postable events of ``log`` to a new log at ``target``, long ones in parts; returns the parts.

    The new offsets rise with the old ones and the number of the part.  They
    come from a sort by ranges, so no log partition has to fit one task.
    """
    order = ["partition", "offset", "part"]
    events = ev.postable_events(log).select("partition", "offset", "timestamp", F.col("key_text").alias("key"), "event")
    split = republish.split_long_lists(events, limit).repartitionByRange(*order).sortWithinPartitions(*order)
    parts = stage_table(log.sparkSession, split.withColumn("position", F.monotonically_increasing_id()), "event_parts")
    write_log(to_log_rows(parts.withColumn("offset", F.col("position")).withColumn("topic", F.lit(PARTS_TOPIC)), "key", "body"), target)
    return parts.select(*order, "key", "parts", "files", "fits", "body")


def split_oversized_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all events to a log of their own in which each fits one message, long file lists in several parts."""
    return publish_in_parts(read_event_log(spark, folder), new_work_folder(spark, "split_oversized_events"))
