"""Approximate aggregates in bounded memory.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``),
which merge across partitions in fixed space; with ``lg_k = 14`` the relative
standard error is about 0.8 %, and small sets (well over a hundred values) are
counted exactly. Quantiles use ``percentile_approx`` (a Greenwald-Khanna
summary per partition); with accuracy 10,000 the returned value's rank is
within n / 10,000 of the requested one, and it is always a value of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import hour_of_epoch, is_present
from contrail.plans.flights import states_table
from contrail.plans.quotes import quotes_table

LG_K = 14
ACCURACY = 10000
VERTRATE_QUANTILES = (0.01, 0.5, 0.99)


def estimated_distinct(column: str, lg_k: int = LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("bigint")


def approx_distinct_callsigns(states: DataFrame) -> DataFrame:
    return states.agg(estimated_distinct("callsign").alias("estimated_callsigns"))


def approx_distinct_airframes_per_hour(states: DataFrame) -> DataFrame:
    return states.groupBy(hour_of_epoch("time").alias("hour_start")).agg(
        estimated_distinct("icao24").alias("estimated_airframes")
    )


def approx_quantiles(df: DataFrame, column: str, quantiles: Sequence[float]) -> DataFrame:
    """One row per quantile over present (non-null, non-NaN) values of ``column``."""
    qs = list(quantiles)
    values = df.where(is_present(column)).agg(
        F.percentile_approx(column, [float(q) for q in qs], ACCURACY).alias("v")
    )
    return values.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("value")))
    ).select(F.col("col.quantile").alias("quantile"), F.col("col.value").alias("value"))


def approx_close_median_by_year(quotes: DataFrame) -> DataFrame:
    return (
        quotes.where(F.col("close_price").isNotNull())
        .groupBy(F.year("trade_date").alias("year"))
        .agg(F.percentile_approx("close_price", 0.5, ACCURACY).alias("median_close"))
    )


def approx_distinct_callsigns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_callsigns(states_table(spark, base_dir))


def approx_distinct_airframes_per_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_airframes_per_hour(states_table(spark, base_dir))


def approx_vertrate_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_quantiles(states_table(spark, base_dir), "vertrate", VERTRATE_QUANTILES)


def approx_close_median_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_close_median_by_year(quotes_table(spark, base_dir))
