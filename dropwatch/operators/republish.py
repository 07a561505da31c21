"""Publishing past events again: under a new type, or in parts that fit a size limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codec import EVENT_DDL, encode_event, materialize
from .classify import classify_keys


def changed_types(latest: DataFrame, rules: DataFrame) -> DataFrame:
    """Events whose type is not the one that ``rules`` give to their name.

    ``latest`` has ``name, window_end, event, partition, offset`` and is read
    twice.  Returns ``name, window_end, old_type, new_type, payload, partition,
    offset``; only the type in ``payload`` is new.
    """
    names = latest.select(F.col("name").alias("key_text")).distinct()
    codes = classify_keys(names, rules).select(F.col("key_text").alias("name"), F.col("code").alias("new_type"))
    old = F.col("event.eventType")
    return (
        latest.join(codes, "name")
        .where(~old.eqNullSafe(F.col("new_type")))
        .select(
            "name",
            "window_end",
            old.alias("old_type"),
            "new_type",
            encode_event(F.struct("event.name", F.col("new_type").alias("eventType"), "event.filelist")).alias("payload"),
            "partition",
            "offset",
        )
    )


def split_long_lists(events: DataFrame, limit: int) -> DataFrame:
    """Cut events whose JSON is longer than ``limit`` bytes into parts that fit.

    ``events`` has a column ``event``; ``part`` (from 1), ``parts``, ``files``,
    ``fits`` and ``body`` take its place.  A part has the event's name and type
    and as many of the next files as fit, but at least one, so only a part with a
    single file can be too long.  An event that fits, or has at most one file,
    stays as it is.
    """
    # Bytes of an event without files but with a size of one digit, less that digit.
    frame = "octet_length(to_json(named_struct('name', event.name, 'eventType', event.eventType, 'filelist', named_struct('size', 0, 'file', array())), map('ignoreNullFields', 'false'))) - 1"
    # A file that is null is written as such, in four bytes.
    lengths = "transform(event.filelist.file, f -> coalesce(octet_length(to_json(f, map('ignoreNullFields', 'false'))), 4))"
    # Going through the files: where parts start, the files so far, and those of the last part with their bytes and commas.
    fits = f"a.held = 0 OR _size.frame + octet_length(cast(a.held + 1 AS string)) + a.bytes + 1 + n <= {int(limit)}"
    state = "'starts', {}, 'seen', a.seen + 1, 'held', {}, 'bytes', {}"
    added = f"named_struct({state.format('if(a.held = 0, array(a.seen), a.starts)', 'a.held + 1', 'if(a.held = 0, 0L, a.bytes + 1) + n')})"
    opened = f"named_struct({state.format('a.starts || array(a.seen)', '1', 'cast(n AS bigint)')})"
    empty = "named_struct('starts', cast(array() AS array<int>), 'seen', 0, 'held', 0, 'bytes', 0L)"
    starts = f"aggregate(_size.lengths, {empty}, (a, n) -> if({fits}, {added}, {opened}), a -> a.starts)"

    part = "named_struct('part', i + 1, 'event', cast(named_struct('name', event.name, 'eventType', event.eventType, 'filelist', named_struct('size', {0}, 'file', slice(event.filelist.file, s + 1, {0}))) AS {1}))"
    count = "coalesce(try_element_at(_starts, i + 2), size(event.filelist.file)) - s"
    whole = f"array(named_struct('part', 1, 'event', cast(event AS {EVENT_DDL})))"

    rest = [c for c in events.columns if c != "event"]
    long = f"octet_length(to_json(event, map('ignoreNullFields', 'false'))) > {int(limit)} AND size(event.filelist.file) > 1"
    sized = materialize(events, "_size", f"CASE WHEN {long} THEN named_struct('frame', {frame}, 'lengths', {lengths}) END")
    cut = materialize(sized, "_starts", f"CASE WHEN _size IS NOT NULL THEN {starts} END")
    parts = cut.selectExpr(
        *rest,
        "coalesce(size(_starts), 1) AS parts",
        f"inline(CASE WHEN _starts IS NULL THEN {whole} ELSE transform(_starts, (s, i) -> {part.format(count, EVENT_DDL)}) END)",
    )
    written = parts.select(*rest, "part", "parts", F.size("event.filelist.file").alias("files"), encode_event(F.col("event")).alias("body"))
    return written.withColumn("fits", F.octet_length("body") <= limit)
