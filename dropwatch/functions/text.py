"""Text helpers on columns: key text, file extensions, ISO times, path parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(key: Column) -> Column:
    """A log key as UTF-8 text, compared exactly; null stays null."""
    return key.cast("string")


def file_extension(name: Column) -> Column:
    """Lower-cased text after the last '.', or '' when there is none.

    A name with no '.', ending in '.', or whose only '.' is its first
    character has no extension.  Trailing spaces stay part of it.
    """
    last_dot = F.length(name) - F.locate(".", F.reverse(name)) + 1
    has_dot = F.locate(".", F.reverse(name)) > 0
    ext = F.substring_index(name, ".", -1)
    return F.when(~has_dot | (last_dot == 1), F.lit("")).otherwise(F.lower(ext))


def iso_local_datetime(ts: Column) -> Column:
    """ISO local date-time text with trailing fraction zeros dropped.

    ``2026-02-02T10:00:00.1200`` is written ``2026-02-02T10:00:00.12`` and a
    whole second has no fraction, as ISO local date-time formatting does.
    """
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.?0*$", "")


_ISO_LOCAL = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.(\d{1,9}))?$"


def parse_iso_local_datetime(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.f{1,9}]`` as a local time (timestamp_ntz).

    The fraction is truncated to microseconds; any other text, or a date or
    time out of range, gives null.  No time zone is involved.
    """
    matched = text.rlike(_ISO_LOCAL)

    def part(i: int) -> Column:
        return F.regexp_extract(text, _ISO_LOCAL, i)

    date_part, time_part = part(1), part(2)
    micros = F.substring(F.concat(part(4), F.lit("000000")), 1, 6).cast("int")
    seconds = (
        F.split_part(time_part, F.lit(":"), F.lit(3)).cast("int").cast("decimal(16,6)")
        + micros.cast("decimal(16,6)") / F.lit(1000000)
    )
    ts = F.try_make_timestamp_ntz(
        F.split_part(date_part, F.lit("-"), F.lit(1)).cast("int"),
        F.split_part(date_part, F.lit("-"), F.lit(2)).cast("int"),
        F.split_part(date_part, F.lit("-"), F.lit(3)).cast("int"),
        F.split_part(time_part, F.lit(":"), F.lit(1)).cast("int"),
        F.split_part(time_part, F.lit(":"), F.lit(2)).cast("int"),
        seconds,
    )
    return F.when(matched, ts)


def strip_file_scheme(path: Column) -> Column:
    """Drop a leading ``file:`` scheme from a path, keeping the name as listed."""
    return F.when(path.startswith("file:"), F.substring(path, 6, 1 << 30)).otherwise(path)


def parent_path(path: Column) -> Column:
    """The text before the last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def last_component(path: Column) -> Column:
    """The text after the last '/'."""
    return F.substring_index(path, "/", -1)
