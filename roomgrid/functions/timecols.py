"""Time expressions on naive local wall-clock time (TIMESTAMP_NTZ) and epoch instants.

Sensor time is naive local time, so buckets are computed on TIMESTAMP_NTZ:
every day has 144 ten-minute slots, the spring hour is simply absent and the
repeated autumn hour falls into the same buckets. All helpers here are pure
column arithmetic and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bucket_start(ts: str | Column, minutes: int = 10, offset_minutes: int = 0) -> Column:
    """Label of the left-closed bucket holding ``ts``, counted from midnight.

    ``minutes`` must divide a day so that buckets line up with midnight
    whatever origin an engine uses; ``offset_minutes`` shifts the grid (for
    example hourly buckets that start at half past).
    """
    if (24 * 60) % minutes:
        raise ValueError("bucket length must divide a day")
    if offset_minutes:
        return F.window(_c(ts), f"{minutes} minutes", startTime=f"{offset_minutes} minutes")["start"]
    return F.window(_c(ts), f"{minutes} minutes")["start"]


def minute_divisible(ts: str | Column, every: int = 10) -> Column:
    """True where the minute of ``ts`` is divisible by ``every`` (seconds ignored)."""
    return (F.minute(_c(ts)) % every) == 0


def add_minutes(ts: str | Column, minutes: int | Column) -> Column:
    return F.timestamp_add("MINUTE", minutes if isinstance(minutes, Column) else F.lit(minutes), _c(ts))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end`` on the naive axis."""
    return F.timestamp_diff("MINUTE", _c(start), _c(end))


def ntz_from_epoch(seconds: str | Column) -> Column:
    """Epoch seconds as a naive UTC wall-clock timestamp."""
    return F.timestamp_add("SECOND", _c(seconds), F.expr(EPOCH_NTZ))


def epoch_of_ntz(ts: str | Column) -> Column:
    """Epoch seconds of a naive UTC wall-clock timestamp."""
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), _c(ts))


def local_to_epoch(ts: str | Column, zone: str | Column) -> Column:
    """Epoch seconds of naive wall-clock time read in ``zone``."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return epoch_of_ntz(F.convert_timezone(z, F.lit("UTC"), _c(ts)))


def epoch_to_local(seconds: str | Column, zone: str | Column) -> Column:
    """Epoch seconds shown as naive wall-clock time in ``zone`` (may be a column)."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, ntz_from_epoch(seconds))
