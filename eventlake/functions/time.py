"""Event-time columns and epoch-aligned window bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_ts(ms: Column | str) -> Column:
    """The instant ``ms`` epoch milliseconds as a TIMESTAMP."""
    return F.timestamp_millis(_col(ms))


def seconds_ts(ms: Column | str) -> Column:
    """The instant with milliseconds dropped by integer division (never rounded up)."""
    return F.timestamp_seconds(F.floor(_col(ms) / 1000))
