"""Calendar keys from epoch seconds, computed in UTC.

The keys are built from the whole-day number (seconds // 86400) rather than a
session-zone timestamp, so they are UTC whatever ``spark.sql.session.timeZone``
says.  Rating times at 23:59:59 and 00:00:00 therefore fall on different days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second that still formats as a four-digit year (9999-12-31T23:59:59Z).
MAX_EPOCH_SECOND = 253402300799


def _utc_date(ts: Column) -> Column:
    ok = ts.isNotNull() & (ts >= 0) & (ts <= F.lit(MAX_EPOCH_SECOND))
    days = F.floor(ts / F.lit(86400)).cast("int")
    return F.when(ok, F.date_from_unix_date(days))


def year_key(ts: Column) -> Column:
    """``yyyy`` of the UTC day, NULL outside 0 .. 253402300799."""
    return F.year(_utc_date(ts)).cast("string")


def month_key(ts: Column) -> Column:
    """``yyyyMM`` of the UTC day (201604, not the month alone)."""
    day = _utc_date(ts)
    return (F.year(day) * 100 + F.month(day)).cast("string")


def day_key(ts: Column) -> Column:
    """``yyyyMMdd`` of the UTC day."""
    day = _utc_date(ts)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.day(day)).cast("string")


def calendar_keys(ts: Column, prefix: str = "timestamp") -> dict[str, Column]:
    """The three keys as a mapping suitable for ``withColumns``."""
    return {
        f"{prefix}_year": year_key(ts),
        f"{prefix}_month": month_key(ts),
        f"{prefix}_date": day_key(ts),
    }
