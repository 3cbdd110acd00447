"""Taxi trip records (``taxi_rides``): column removal and per-provider summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import safe_ratio
from contrail.session import read_table


def trips_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "taxi_rides")


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Remove a column, matching its name without regard to case; an unknown name is a no-op."""
    return df.drop(name)


def vendor_summary(trips: DataFrame) -> DataFrame:
    """Per trip record provider, after dropping identical repeated rows.

    Providers are few and skewed; partial aggregation reduces each task to one
    row per provider before the shuffle.
    """
    flag = F.col("store_and_fwd_flag")
    return (
        trips.distinct()
        .groupBy("vendor_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("total_fare"),
            F.avg(F.col("trip_distance").cast("double")).alias("mean_distance"),
            safe_ratio(F.count_if(flag == F.lit("Y")), F.count(flag)).alias("forwarded_share"),
        )
    )


def drop_column_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_column(trips_table(spark, base_dir), "store_and_fwd_flag")


def taxi_vendor_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return vendor_summary(trips_table(spark, base_dir))


DROP_COLUMN_SQL = "SELECT vendor_id, trip_id, trip_distance, fare_amount FROM taxi_rides"
TAXI_VENDOR_SUMMARY_SQL = """
SELECT vendor_id, count(*) AS trips, sum(fare_amount) AS total_fare,
       avg(CAST(trip_distance AS DOUBLE)) AS mean_distance,
       CASE WHEN count(store_and_fwd_flag) > 0
            THEN (count(*) FILTER (WHERE store_and_fwd_flag = 'Y'))::DOUBLE / count(store_and_fwd_flag)
       END AS forwarded_share
FROM (SELECT DISTINCT * FROM taxi_rides) GROUP BY vendor_id
"""
