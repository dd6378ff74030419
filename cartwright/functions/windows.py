"""Event-time windows and calendar buckets.

Windows are tumbling, aligned to the Unix epoch and half-open
``[start, start + width)``.  They are built with :func:`pyspark.sql.functions.window`
so the same expression works in batch and in a watermarked stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WINDOW = "1 hour"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts: Column | str, width: str = DEFAULT_WINDOW) -> Column:
    """Start of the tumbling window holding ``ts``."""
    return F.window(_col(ts), width).start


def window_end(ts: Column | str, width: str = DEFAULT_WINDOW) -> Column:
    return F.window(_col(ts), width).end


def utc_wall_clock(ts: Column | str) -> Column:
    """An instant as a UTC wall-clock ``timestamp_ntz`` (the session runs in UTC)."""
    return _col(ts).cast("timestamp_ntz")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def width_interval(width: str) -> Column:
    """A window width such as ``"10 minutes"`` as an interval literal."""
    return F.expr(f"INTERVAL {width}")


def width_seconds(width: str) -> int:
    """Window width in whole seconds, parsed from ``"<n> <unit>"``."""
    amount, unit = width.split()
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.lower().rstrip("s")]
    return int(amount) * factor
