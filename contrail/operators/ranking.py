"""Ranks inside very large groups, from counts per range of values instead of one ordered window per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of a range of whole-number values; a range has at most so many different values.
RANGE = 1 << 20
#: Rows that look up one value are dealt over so many copies of its answer.
SALTS = 16


def with_rank(rows: DataFrame, group: str, value: str, width: int = RANGE) -> DataFrame:
    """``rows`` with ``rank``: 1 plus the number of rows of the group whose ``value`` is larger. Equal values share a rank.

    ``value`` is a whole number. Rows are first counted per group and value. Counts are then summed up within ranges of
    ``width`` values, and over the ranges of a group. So no task orders the rows of a group: it sees at most
    ``width`` counts, or one sum for each range that the group's values reach.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", F.floor(F.col(value) / width))
    above = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(group, "_range").agg(F.sum("_n").alias("_n"))
    ranges = ranges.select(group, "_range", F.coalesce(F.sum("_n").over(above(group).orderBy(F.desc("_range"))), F.lit(0)).alias("_higher"))
    inside = counts.withColumn("_above", F.coalesce(F.sum("_n").over(above(group, "_range").orderBy(F.desc(value))), F.lit(0)))
    ranks = inside.join(ranges, [group, "_range"]).select(group, value, (F.col("_higher") + F.col("_above") + 1).alias("rank"))
    # a value that very many rows share must not send all of them to one task
    ranks = ranks.withColumn("_salt", F.explode(F.array(*map(F.lit, range(SALTS)))))
    asked = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    return asked.join(ranks, [group, value, "_salt"]).select(*rows.columns, "rank")
