"""Time windows on the log timestamp, zone-free.

Log times are local date-times without a zone that are read as UTC.  Windows
are computed on epoch microseconds of those values, so they are aligned to
1970-01-01 00:00 whatever the session time zone is, and ``[start, end)``: a
time equal to a window end belongs to the next window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def duration_micros(duration: str) -> int:
    """Microseconds of a duration such as ``'1 minute'``, ``'90 seconds'`` or ``'1 hour'``."""
    number, unit = duration.strip().split(None, 1)
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1000,
        "second": MICROS_PER_SECOND,
        "minute": MICROS_PER_MINUTE,
        "hour": MICROS_PER_HOUR,
        "day": 24 * MICROS_PER_HOUR,
    }[unit]
    return int(float(number) * scale)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp_ntz, zone-free."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def from_epoch_micros(micros: Column) -> Column:
    """The timestamp_ntz ``micros`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def window_start_micros(ts: Column, width: str) -> Column:
    """Epoch-aligned start of the tumbling window holding ``ts``, in epoch micros."""
    w = duration_micros(width)
    m = epoch_micros(ts)
    return m - F.pmod(m, F.lit(w))


def window_start(ts: Column, width: str) -> Column:
    """Epoch-aligned start of the tumbling window of ``ts`` (timestamp_ntz)."""
    return from_epoch_micros(window_start_micros(ts, width))


def add_duration(ts: Column, duration: str) -> Column:
    """``ts`` plus a duration, as timestamp_ntz."""
    return F.timestamp_add("MICROSECOND", F.lit(duration_micros(duration)), ts)


def diff_millis(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, rounded toward minus infinity."""
    us = F.timestamp_diff("MICROSECOND", earlier, later)
    return F.floor(us / F.lit(1000)).cast("bigint")


def to_instant(ts: Column) -> Column:
    """A timestamp_ntz read as UTC, as a zone-aware timestamp (for watermarks)."""
    return F.timestamp_micros(epoch_micros(ts))


def from_instant(ts: Column) -> Column:
    """A zone-aware timestamp as its UTC local time (timestamp_ntz)."""
    return from_epoch_micros(F.unix_micros(ts))
