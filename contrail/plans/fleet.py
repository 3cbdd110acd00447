"""Airframes grouped by the callsigns they broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import strip_text
from contrail.operators.components import connected_components
from contrail.plans.flights import states_table


def callsign_airframe_groups(states: DataFrame) -> DataFrame:
    """Every airframe with group_id, the smallest icao24 linked to it through shared callsigns.

    Callsigns are stripped; null or empty ones link nothing, so an airframe
    without a usable callsign forms its own group.
    """
    nodes = states.select(F.col("icao24").alias("node"))
    edges = states.select(F.col("icao24").alias("node"), strip_text("callsign").alias("attr")).where(
        F.col("attr").isNotNull()
    )
    groups = connected_components(nodes, edges)
    return groups.select(F.col("node").alias("icao24"), F.col("component").alias("group_id"))


def callsign_airframe_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return callsign_airframe_groups(states_table(spark, base_dir))
