"""Epoch-second helpers that do not depend on the session time zone.

All labels and days are UTC. The arithmetic is done on TIMESTAMP_NTZ values or
plain integers, so results are the same whatever the caller's session zone is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readable time label: 24-hour clock, zero padded, dashes between time parts.
DEFAULT_TIME_PATTERN = "yyyy-MM-dd HH-mm-ss"


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_to_utc_wall(epoch_seconds: Column) -> Column:
    """Epoch seconds to the UTC wall-clock time as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", epoch_seconds, _epoch_ntz())


# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC, the label range.
_FIRST_LABEL, _LAST_LABEL = -62135596800, 253402300799


def in_label_range(epoch_seconds: Column) -> Column:
    """Whether an epoch second lies in years 1 to 9999."""
    return epoch_seconds.between(_FIRST_LABEL, _LAST_LABEL)


def format_epoch(epoch_seconds: Column, pattern: str = DEFAULT_TIME_PATTERN) -> Column:
    """Label epoch seconds with a datetime pattern, in UTC; null stays null.

    Works for times beyond 2^31 as well; a time outside years 1 to 9999 has
    no label and gives null rather than an overflow error.
    """
    return F.when(in_label_range(epoch_seconds), F.date_format(epoch_to_utc_wall(epoch_seconds), pattern))


def epoch_day(epoch_seconds: Column) -> Column:
    """The UTC calendar date of an epoch second, as DATE; null outside years 1
    to 9999, where a clock counts in another unit."""
    day = F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))
    return F.when(in_label_range(epoch_seconds), day)


def hour_start(epoch_seconds: Column) -> Column:
    """The epoch second floored to the whole hour, as a TIMESTAMP instant; null
    outside years 1 to 9999."""
    hour = F.timestamp_seconds(F.floor(epoch_seconds / F.lit(3600)) * F.lit(3600))
    return F.when(in_label_range(epoch_seconds), hour)


def ntz_to_epoch_seconds(ts_ntz: Column) -> Column:
    """A TIMESTAMP_NTZ read as UTC wall time, to fractional epoch seconds."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts_ntz) / F.lit(1_000_000.0)


def day_bounds(day: _dt.date | str) -> tuple[int, int]:
    """Half-open epoch-second range ``[start, end)`` of one UTC day."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    start = int(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc).timestamp())
    return start, start + 86400


def utc_midnight(day: _dt.date | str | None = None) -> Column:
    """Midnight UTC of a date, as a TIMESTAMP; of the current UTC date when
    ``day`` is None (fixed once per query, like ``current_timestamp``)."""
    if day is None:
        today = F.floor(F.unix_seconds(F.current_timestamp()) / F.lit(86400))
        return F.timestamp_seconds(today * F.lit(86400))
    return F.timestamp_seconds(F.lit(day_bounds(day)[0]))
