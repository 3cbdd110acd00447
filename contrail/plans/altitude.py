"""Fill missing satellite altitudes from barometric altitude, per airframe.

A straight line ``geo = a + b * baro`` is fitted per airframe by ordinary
least squares with Spark's ``regr_slope`` and ``regr_intercept`` aggregates.
They are computed from running co-moments, so they are numerically stable,
and they aggregate partially, so the busiest airframe is reduced map-side
before the shuffle. An airframe with fewer than two pairs, or a single
distinct barometric value, has no fit (the aggregates return null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.flights import states_table


def altitude_fits(states: DataFrame) -> DataFrame:
    pairs = states.where(F.col("geoaltitude").isNotNull() & F.col("baroaltitude").isNotNull())
    # one distinct altitude gives no line, whatever rounding leaves of its variance
    return pairs.groupBy("icao24").agg(
        (F.min("baroaltitude") < F.max("baroaltitude")).alias("_fits"),
        F.regr_intercept("geoaltitude", "baroaltitude").alias("a"),
        F.regr_slope("geoaltitude", "baroaltitude").alias("b"),
    ).where("_fits").drop("_fits")


def fill_geoaltitude(states: DataFrame) -> DataFrame:
    """One row per distinct state with null geo- and known barometric altitude, with the fitted value."""
    distinct = states.distinct()
    missing = distinct.where(F.col("geoaltitude").isNull() & F.col("baroaltitude").isNotNull())
    return missing.join(altitude_fits(distinct), "icao24", "left").select(
        "icao24",
        "time",
        "baroaltitude",
        (F.col("a") + F.col("b") * F.col("baroaltitude")).alias("geoaltitude_filled"),
    )


def geoaltitude_fill_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_geoaltitude(states_table(spark, base_dir))


GEOALTITUDE_FILL_MODEL_SQL = """
WITH d AS (SELECT DISTINCT * FROM state_vectors),
     fit AS (SELECT icao24, regr_intercept(geoaltitude, baroaltitude) AS a,
                    regr_slope(geoaltitude, baroaltitude) AS b, count(*) AS n,
                    var_pop(baroaltitude) AS v
             FROM d WHERE geoaltitude IS NOT NULL AND baroaltitude IS NOT NULL GROUP BY icao24)
SELECT d.icao24, d.time, d.baroaltitude,
       CASE WHEN fit.n >= 2 AND fit.v > 0 THEN fit.a + fit.b * d.baroaltitude END AS geoaltitude_filled
FROM d LEFT JOIN fit USING (icao24)
WHERE d.geoaltitude IS NULL AND d.baroaltitude IS NOT NULL
"""
