"""Event-time conversions and duration arguments.

Instants travel as ``timestamp`` columns; window arithmetic is done on epoch
microseconds (``bigint``) so that it stays inside generated code and never
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHANGHAI = "Asia/Shanghai"
LOCAL_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Microseconds per unit for duration arguments such as "180 minutes".
_UNIT_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def duration_us(value: str | int) -> int:
    """Microseconds in a duration given as an int or text like ``"10 seconds"``."""
    if isinstance(value, int):
        return value
    total = 0
    parts = value.split()
    if len(parts) % 2:
        raise ValueError(f"bad duration: {value!r}")
    for amount, unit in zip(parts[::2], parts[1::2]):
        unit = unit.lower().rstrip("s")
        if unit not in _UNIT_US:
            raise ValueError(f"bad duration unit in {value!r}")
        total += int(float(amount) * _UNIT_US[unit])
    return total


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_seconds(c: str | Column) -> Column:
    return F.timestamp_seconds(col(c))


def from_epoch_millis(c: str | Column) -> Column:
    return F.timestamp_millis(col(c))


def micros(ts: str | Column) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(col(ts))


def from_micros(us: str | Column) -> Column:
    return F.timestamp_micros(col(us))


def local_text_to_instant(text: str | Column, zone: str = SHANGHAI, fmt: str = LOCAL_TEXT_FORMAT) -> Column:
    """Read wall-clock text of ``zone`` as an instant; unreadable text gives null."""
    local = F.try_to_timestamp(col(text), F.lit(fmt))
    return F.to_utc_timestamp(local, zone)


def local_date(ts: str | Column, zone: str) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(F.from_utc_timestamp(col(ts), zone))


def utc_date_of_millis(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col(ms) / F.lit(86_400_000)).cast("int"))
