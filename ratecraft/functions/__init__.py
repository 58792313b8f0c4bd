"""Column-level helpers shared by the operators (all JVM-side expressions)."""

from ratecraft.functions.calendar import calendar_keys, day_key, month_key, year_key
from ratecraft.functions.numeric import clamp, nan_to_null, strict_mean

__all__ = [
    "calendar_keys",
    "day_key",
    "month_key",
    "year_key",
    "clamp",
    "nan_to_null",
    "strict_mean",
]
