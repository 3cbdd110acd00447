"""Column expressions shared by the jobs."""

from contrail.functions.columns import (
    day_of_epoch,
    hour_of_epoch,
    is_present,
    safe_ratio,
    strip_text,
    two_decimals,
)

__all__ = [
    "day_of_epoch",
    "hour_of_epoch",
    "is_present",
    "safe_ratio",
    "strip_text",
    "two_decimals",
]
