"""Named tables in the session catalog: create, list with row counts, validated loads."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schemas import TRIP_SCHEMA
from contrail.tables.versioned import SchemaMismatch, same_columns

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid identifier {name!r}")
    return name


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    ns = _check_name(namespace)
    if location:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")


def create_table(spark: SparkSession, namespace: str, name: str, schema: T.StructType) -> str:
    """Create an empty Parquet table ``namespace.name`` with ``schema``; fail if the name is taken."""
    full = f"{_check_name(namespace)}.{_check_name(name)}"
    if spark.catalog.tableExists(full):
        raise FileExistsError(f"table {full} already exists")
    spark.createDataFrame([], schema).writeTo(full).using("parquet").create()
    return full


def append_rows(spark: SparkSession, full_name: str, rows: DataFrame) -> None:
    """Append ``rows`` to a catalog table after checking column names and types."""
    target = spark.table(full_name).schema
    if not same_columns(target, rows.schema):
        raise SchemaMismatch(f"rows {rows.schema.simpleString()} != table {target.simpleString()}")
    rows.select(*target.names).write.insertInto(full_name)


def table_inventory(spark: SparkSession, namespace: str) -> DataFrame:
    """Tables of ``namespace`` (temporary views excluded) with their row counts.

    The table list is catalog metadata; each count is a distributed aggregate,
    and the counts are combined with ``unionByName``.
    """
    ns = _check_name(namespace)
    names = [
        r.tableName
        for r in spark.sql(f"SHOW TABLES IN {ns}").where(~F.col("isTemporary")).collect()
    ]
    if not names:
        return spark.createDataFrame([], "namespace string, table_name string, row_count bigint")
    counts = [
        spark.table(f"{ns}.{t}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(ns).alias("namespace"), F.lit(t).alias("table_name"), "row_count"
        )
        for t in sorted(names)
    ]
    return reduce(DataFrame.unionByName, counts)


# ----------------------------------------------------------------- trip table


def trip_record_problems() -> F.Column:
    """Names of the rules a trip record breaks; an empty array for a valid record."""
    flag = F.col("store_and_fwd_flag")
    checks = [
        ("trip_id_missing", F.col("trip_id").isNull()),
        ("bad_store_and_fwd_flag", flag.isNotNull() & ~flag.isin("Y", "N")),
    ]
    return F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())


def load_trips(spark: SparkSession, full_name: str, batch: DataFrame, quarantine_path: str) -> dict:
    """Append valid trip records to the declared trip table; quarantine the others.

    The batch must carry the declared columns and types. A record is rejected
    when ``trip_id`` is null or ``store_and_fwd_flag`` is neither null, 'Y' nor
    'N'; nothing else is judged. Rejected records go to ``quarantine_path``
    with the names of the rules they break. Returns the accepted and rejected counts.
    """
    if not same_columns(TRIP_SCHEMA, batch.schema):
        raise SchemaMismatch(f"batch {batch.schema.simpleString()} != {TRIP_SCHEMA.simpleString()}")
    tagged = batch.select(*TRIP_SCHEMA.names).withColumn("problems", trip_record_problems())
    rejected_obs = Observation("trip_quarantine")
    tagged.where(F.size("problems") > 0).observe(rejected_obs, F.count(F.lit(1)).alias("rejected")).write.mode(
        "append"
    ).parquet(quarantine_path)
    accepted_obs = Observation("trip_load")
    accepted = tagged.where(F.size("problems") == 0).drop("problems")
    append_rows(spark, full_name, accepted.observe(accepted_obs, F.count(F.lit(1)).alias("accepted")))
    return {**accepted_obs.get, **rejected_obs.get}
