"""Small column expressions. All are built-in Spark expressions, so they stay in
whole-stage code generation and push down where Spark can push them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# White space removed around text values: the ASCII space, tab, line feed,
# vertical tab, form feed and carriage return.
_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: str | Column) -> Column:
    """True when a floating-point value is neither null nor NaN.

    ``~isnan(c)`` alone keeps nulls, and NaN compares greater than every
    number in Spark, so both tests are needed before a comparison.
    """
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def strip_text(c: str | Column) -> Column:
    """Remove surrounding white space; text that becomes empty turns into null."""
    stripped = F.regexp_replace(_col(c), _EDGE_SPACE, "")
    return F.when(stripped != F.lit(""), stripped)


def hour_of_epoch(t: str | Column) -> Column:
    """Start of the UTC hour holding epoch second ``t``."""
    t = _col(t)
    return t - F.pmod(t, F.lit(SECONDS_PER_HOUR))


def day_of_epoch(t: str | Column) -> Column:
    """UTC calendar date of epoch second ``t``, independent of the session time zone."""
    t = _col(t)
    return F.date_from_unix_date(F.floor(t / F.lit(SECONDS_PER_DAY)).cast("int"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.when(denominator > 0, numerator.cast("double") / denominator)


def two_decimals(c: str | Column) -> Column:
    """Number as text with thousands separators and exactly two decimals.

    Rounds the exact binary value half to even, so 0.125 becomes '0.12'.
    Apply it last: sorting formatted text does not sort the numbers.
    """
    return F.format_number(_col(c), 2)
