"""Field rules for incoming state vectors: keep valid rows, quarantine the rest.

Every row is tagged with the names of the rules it fails in one pass, and the
tagged rows are written once, split into ``status=valid`` and
``status=quarantine`` folders by a partitioned write, so the input is scanned
a single time for both outputs. The per-rule report is then computed from the
quarantine folder alone, which holds only the failing rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schemas import STATE_COLUMNS
from contrail.session import new_work_dir, path_exists, read_table


def state_rules() -> list[tuple[str, Column]]:
    """(name, condition) pairs; a rule fails only when its condition is false."""
    lat, lon, heading, squawk = (F.col(c) for c in ("lat", "lon", "heading", "squawk"))
    return [
        ("icao24", F.col("icao24").rlike(r"^[0-9a-fA-F]{6}\z")),
        ("contact", F.col("lastcontact") < F.col("time")),
        ("position_age", F.col("lastposupdate").isNull() | (F.col("lastposupdate") <= F.col("lastcontact"))),
        ("latitude", lat.isNull() | lat.between(-90.0, 90.0)),
        ("longitude", lon.isNull() | lon.between(-180.0, 180.0)),
        ("heading", heading.isNull() | F.isnan(heading) | ((heading >= 0.0) & (heading < 360.0))),
        ("squawk", squawk.isNull() | squawk.rlike(r"^[0-7]{4}\z")),
    ]


# The rule names, in report order.
RULE_NAMES = ["icao24", "contact", "position_age", "latitude", "longitude", "heading", "squawk"]


def failed_rules(rules: list[tuple[str, Column]] | None = None) -> Column:
    rules = rules or state_rules()
    fails = [F.when(F.coalesce(~cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.filter(F.array(*fails), lambda x: x.isNotNull())


@dataclass
class ValidatedBatch:
    spark: SparkSession
    path: str

    def valid(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/status=valid").select(*STATE_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/status=quarantine")

    def report(self) -> DataFrame:
        """One row per rule, always all of them: rule and failing_rows."""
        failing = (
            self.quarantine()
            .select(F.explode("failed_rules").alias("rule"))
            .groupBy("rule")
            .agg(F.count(F.lit(1)).alias("failing_rows"))
        )
        names = F.array(*[F.lit(n) for n in RULE_NAMES])
        all_rules = failing.sparkSession.range(1).select(F.explode(names).alias("rule"))
        return (
            all_rules.join(F.broadcast(failing), "rule", "left")
            .select("rule", F.coalesce("failing_rows", F.lit(0)).cast("bigint").alias("failing_rows"))
        )


def validate_states(states: DataFrame, path: str) -> ValidatedBatch:
    """Write ``states`` split into valid and quarantined rows below ``path``."""
    tagged = states.select(*STATE_COLUMNS).withColumn("failed_rules", failed_rules())
    status = F.when(F.size("failed_rules") == 0, F.lit("valid")).otherwise(F.lit("quarantine"))
    tagged.withColumn("status", status).write.partitionBy("status").mode("errorifexists").parquet(path)
    spark = states.sparkSession
    for part in ("valid", "quarantine"):
        target = f"{path}/status={part}"
        if not path_exists(spark, target):
            empty = spark.createDataFrame([], tagged.schema)
            empty.write.mode("errorifexists").parquet(target)
    return ValidatedBatch(spark, path)


def state_batch_validate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    states = read_table(spark, base_dir, "state_vectors")
    return validate_states(states, new_work_dir(spark, "validated_states")).report()


STATE_BATCH_VALIDATE_SQL = """
SELECT rule, failing_rows FROM (
  SELECT 'icao24' AS rule, count(*) FILTER (WHERE NOT regexp_full_match(icao24, '[0-9a-fA-F]{6}')) AS failing_rows FROM state_vectors
  UNION ALL SELECT 'contact', count(*) FILTER (WHERE NOT (lastcontact < time)) FROM state_vectors
  UNION ALL SELECT 'position_age', count(*) FILTER (WHERE NOT (lastposupdate IS NULL OR lastposupdate <= lastcontact)) FROM state_vectors
  UNION ALL SELECT 'latitude', count(*) FILTER (WHERE NOT (lat IS NULL OR lat BETWEEN -90 AND 90)) FROM state_vectors
  UNION ALL SELECT 'longitude', count(*) FILTER (WHERE NOT (lon IS NULL OR lon BETWEEN -180 AND 180)) FROM state_vectors
  UNION ALL SELECT 'heading', count(*) FILTER (WHERE NOT (heading IS NULL OR isnan(heading) OR (heading >= 0 AND heading < 360))) FROM state_vectors
  UNION ALL SELECT 'squawk', count(*) FILTER (WHERE NOT (squawk IS NULL OR regexp_full_match(squawk, '[0-7]{4}'))) FROM state_vectors
)
"""
