"""Table-level jobs: profile a table, create and load the declared trip table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schemas import TRIP_SCHEMA
from contrail.session import new_work_dir, read_table
from contrail.tables import catalog


def profile(df: DataFrame) -> DataFrame:
    """One row per column: position (from 1), name, SQL type, nullability and the row count.

    The column list comes from the schema; the only pass over the data is one count.
    """
    columns = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.lit(bool(f.nullable)).alias("nullable"),
            F.col("row_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.inline(F.array(*columns)))


def table_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile(read_table(spark, base_dir, "state_vectors"))


def _fresh_trip_table(spark: SparkSession) -> str:
    namespace = f"trips_{uuid.uuid4().hex[:10]}"
    catalog.create_namespace(spark, namespace, new_work_dir(spark, namespace))
    return catalog.create_table(spark, namespace, "taxi_trips", TRIP_SCHEMA)


def table_create_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the declared trip table under a fresh namespace and fill it from ``taxi_rides``."""
    full = _fresh_trip_table(spark)
    catalog.append_rows(spark, full, read_table(spark, base_dir, "taxi_rides"))
    return spark.table(full)


def taxi_table_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load ``taxi_rides`` as an incoming batch into a new trip table, quarantining bad records."""
    full = _fresh_trip_table(spark)
    catalog.load_trips(
        spark, full, read_table(spark, base_dir, "taxi_rides"), new_work_dir(spark, "trip_quarantine")
    )
    return spark.table(full)


TABLE_PROFILE_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name, lower(data_type) AS data_type,
       is_nullable = 'YES' AS nullable, (SELECT count(*) FROM state_vectors) AS row_count
FROM (SELECT row_number() OVER () AS column_index, column_name,
             CASE column_type WHEN 'VARCHAR' THEN 'string' ELSE column_type END AS data_type,
             "null" AS is_nullable
      FROM (DESCRIBE state_vectors))
"""
TABLE_CREATE_SQL = "SELECT * FROM taxi_rides"
TAXI_TABLE_LOAD_SQL = """
SELECT * FROM taxi_rides
WHERE trip_id IS NOT NULL AND (store_and_fwd_flag IS NULL OR store_and_fwd_flag IN ('Y', 'N'))
"""
