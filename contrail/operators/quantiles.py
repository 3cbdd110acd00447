"""Exact quantiles per group without sorting the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_lineage

#: Parts into which every pass cuts the range that holds a quantile; the largest value is one of its own, so three or more.
BINS = 1024


def exact_quantiles(rows: DataFrame, key: str, value: str, percents: tuple[int, ...], bins: int = BINS) -> DataFrame:
    """``key``, ``percent``, ``rows`` (of the group) and, under its own name, the smallest ``value`` that ``percent`` % of the group don't exceed.

    Rows whose ``value`` is null or NaN must have been removed. The input is read once per pass. A pass counts the rows in equal parts of the
    range that holds each wanted quantile and goes on with the part it lies in, until that part holds a single value.
    So a group of any size needs a few passes, is never sorted, and leaves at most ``bins`` counts per quantile and task.
    """
    rows = rows.select(key, F.col(value).alias("_v"))
    groups = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.min("_v").alias("low"), F.max("_v").alias("high"))
    percent = F.explode(F.array(*(F.lit(p) for p in percents))).alias("percent")
    # how many rows of the range [low, high] lie up to the wanted one, itself included
    rank = F.greatest(F.ceil(F.col("rows") * F.col("percent") / 100), F.lit(1)).cast("bigint")
    ranges = checkpoint_lineage(groups.select(key, "rows", "low", "high", percent).withColumn("rank", rank))
    done = ranges.where("low = high")
    ranges = ranges.where("low < high")
    part = Window.partitionBy(key, "percent").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    while not ranges.isEmpty():
        share = F.nanvl((F.col("_v") - F.col("low")) / (F.col("high") - F.col("low")), F.lit(0.0))
        bin_ = F.when(F.col("_v") == F.col("high"), bins - 1).otherwise(F.least(F.floor(share * bins), F.lit(bins - 2))).cast("int")
        inside = rows.join(ranges, key).where(F.col("_v").between(F.col("low"), F.col("high")))
        counts = inside.groupBy(key, "percent", bin_.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high"), F.first("rank").alias("rank"), F.first("rows").alias("rows")
        )
        upto = counts.withColumn("upto", F.sum("n").over(part)).where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
        narrowed = checkpoint_lineage(upto.select(key, "rows", "low", "high", "percent", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank")))
        done = done.union(narrowed.where("low = high"))
        ranges = narrowed.where("low < high")
    return done.select(key, "percent", "rows", F.col("low").alias(value))
