"""Sequence jobs over each airframe's states: flight legs, take-offs and
landings, and vertical-rate glitches. They use the bucketed sequence
operators, so the busiest airframe is spread over one task per day.

Each job first reduces the states to one row per airframe and second and
checkpoints that table to the shared folder, because the sequence operators
read it in more than one branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import is_present, strip_text
from contrail.functions.sphere import cell, cells_within, great_circle_km
from contrail.operators.sequences import segment_starts, with_neighbours
from contrail.plans.flights import RAPID_RATE, states_table
from contrail.session import checkpoint_lineage, read_table

LEG_GAP_SECONDS = 600  # unseen for longer than this starts a new leg
AIRPORT_KM = 8.0  # a movement belongs to the nearest airport within this distance
NEIGHBOUR_SECONDS = 60  # neighbours further apart than this do not confirm a rate


def flight_legs(states: DataFrame, gap: int = LEG_GAP_SECONDS) -> DataFrame:
    """Split each airframe's distinct times into legs wherever it went unseen for more than ``gap`` s.

    One row per leg: icao24, leg_start, leg_end, states (distinct times) and
    callsigns (distinct stripped callsigns, empty and null excluded).
    """
    per_second = checkpoint_lineage(
        states.groupBy("icao24", "time").agg(F.collect_set(strip_text("callsign")).alias("callsigns"))
    )
    linked = with_neighbours(per_second, "icao24", "time", directions=("prev",))
    flagged = checkpoint_lineage(
        linked.withColumn("is_start", F.col("prev_time").isNull() | ((F.col("time") - F.col("prev_time")) > gap))
    )
    legs = segment_starts(flagged, "icao24", "time", "is_start")
    return (
        legs.select("icao24", "segment_start", "time", F.explode_outer("callsigns").alias("callsign"))
        .groupBy("icao24", F.col("segment_start").alias("leg_start"))
        .agg(
            F.max("time").alias("leg_end"),
            F.count_distinct("time").alias("states"),
            F.count_distinct("callsign").alias("callsigns"),
        )
    )


def leg_distances(states: DataFrame, gap: int = LEG_GAP_SECONDS) -> DataFrame:
    """Distance flown per flight leg: the sum of great-circle steps between
    consecutive positioned states of the leg, with the leg's highest barometric altitude.

    Legs are split exactly as in ``flight_legs``. Per airframe and second the
    position of the positioned state with the latest last contact is used.
    """
    per_second = checkpoint_lineage(
        states.groupBy("icao24", "time").agg(
            F.max_by(
                F.struct("lat", "lon"),
                F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lastcontact", "lat", "lon")),
            ).alias("pos"),
            F.max("baroaltitude").alias("baro"),
        ).select("icao24", "time", F.col("pos.lat").alias("lat"), F.col("pos.lon").alias("lon"), "baro")
    )
    linked = with_neighbours(per_second, "icao24", "time", directions=("prev",))
    flagged = checkpoint_lineage(
        linked.withColumn("is_start", F.col("prev_time").isNull() | ((F.col("time") - F.col("prev_time")) > gap))
    )
    legs = segment_starts(flagged, "icao24", "time", "is_start").drop("prev_time", "is_start")
    positioned = legs.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    steps = with_neighbours(positioned, "icao24", "time", ["lat", "lon", "segment_start"], directions=("prev",))
    same_leg = F.col("prev_segment_start") == F.col("segment_start")
    step_km = F.when(same_leg, great_circle_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")))
    distance = steps.groupBy("icao24", "segment_start").agg(
        F.coalesce(F.sum(step_km), F.lit(0.0)).alias("distance_km"), F.count(F.lit(1)).alias("positions")
    )
    spans = legs.groupBy("icao24", "segment_start").agg(
        F.max("time").alias("leg_end"), F.max("baro").alias("max_baroaltitude")
    )
    return (
        spans.join(distance, ["icao24", "segment_start"], "left")
        .select(
            "icao24",
            F.col("segment_start").alias("leg_start"),
            "leg_end",
            F.coalesce("positions", F.lit(0)).cast("bigint").alias("positions"),
            F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"),
            "max_baroaltitude",
        )
    )


def ground_transitions(states: DataFrame, max_gap: int = LEG_GAP_SECONDS) -> DataFrame:
    """Take-offs (surface state followed by an airborne one) and landings (the reverse).

    Uses distinct states with a known ground flag, one per airframe and second.
    A transition across a gap longer than ``max_gap`` seconds is not counted,
    since the airframe was out of view. The surface state gives the place, or
    else the closest state before or after it that has a position.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    flags = checkpoint_lineage(
        states.where(F.col("onground").isNotNull())
        .groupBy("icao24", "time")
        .agg(
            F.max(F.col("onground").cast("int")).alias("onground"),
            F.max(F.when(located, F.struct("lat", "lon"))).alias("place"),
            F.max(strip_text("callsign")).alias("callsign"),
        )
    )
    linked = with_neighbours(flags, "icao24", "time", ["onground", "place"])
    close = (F.col("time") - F.col("prev_time")) <= max_gap
    takeoff = close & (F.col("prev_onground") == 1) & (F.col("onground") == 0)
    landing = close & (F.col("prev_onground") == 0) & (F.col("onground") == 1)
    return linked.where(takeoff | landing).select(
        "icao24",
        "time",
        "callsign",
        F.when(takeoff, F.lit("takeoff")).otherwise(F.lit("landing")).alias("movement"),
        F.when(takeoff, F.coalesce("prev_place", "place", "next_place")).otherwise(F.coalesce("place", "next_place", "prev_place")).alias("place"),
    ).select("icao24", "time", "callsign", "movement", "place.lat", "place.lon")


def airport_movements(states: DataFrame, airports: DataFrame) -> DataFrame:
    """Take-offs, landings and airframes per airport that has any.

    A movement belongs to the nearest airport within AIRPORT_KM, equal ones by ``airport_id``; movements
    that are near none, or whose place is unknown, are counted in a row without airport.
    """
    width = 2 * AIRPORT_KM
    known = airports.where("lat IS NOT NULL AND lon IS NOT NULL").select("airport_id", "code", F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"), F.explode(cells_within("lat", "lon", AIRPORT_KM, width)).alias("cell"))
    moves = ground_transitions(states).withColumn("cell", cell("lat", "lon", width))
    far = great_circle_km(*map(F.col, ("lat", "lon", "a_lat", "a_lon")))
    near = moves.join(known, "cell", "left").withColumn("far", far)
    nearest = near.groupBy("icao24", "time", "movement").agg(F.min(F.when(F.col("far") <= AIRPORT_KM, F.struct("far", "airport_id", "code"))).alias("airport"))
    return nearest.groupBy("airport.airport_id", "airport.code").agg(
        F.count_if(F.col("movement") == "takeoff").alias("takeoffs"),
        F.count_if(F.col("movement") == "landing").alias("landings"),
        F.count_distinct("icao24").alias("airframes"),
    )


def vertrate_glitch_flags(states: DataFrame, rate: float = RAPID_RATE) -> DataFrame:
    """Label every state reporting a vertical rate beyond ``rate`` m/s.

    The altitude of the neighbouring states (at most 60 s away on each side)
    gives the rate the airframe really flew. Labels:

    * ``ground_spike``: reported on the ground, where such rates are impossible;
    * ``real``: the altitude moved the same way at least half as fast;
    * ``spike``: the altitude did not follow the reported rate;
    * ``unverified``: no usable neighbours.
    """
    per_second = checkpoint_lineage(
        states.groupBy("icao24", "time").agg(
            F.max(F.when(is_present("vertrate"), F.struct(F.abs("vertrate"), "vertrate")))["vertrate"].alias("vertrate"),
            F.max(F.col("onground").cast("int")).alias("onground"),
            F.max("baroaltitude").alias("baro"),
            F.max("geoaltitude").alias("geo"),
            F.max(strip_text("callsign")).alias("callsign"),
        )
    )
    linked = with_neighbours(per_second, "icao24", "time", ["baro", "geo"])
    near = ((F.col("time") - F.col("prev_time")) <= NEIGHBOUR_SECONDS) & (
        (F.col("next_time") - F.col("time")) <= NEIGHBOUR_SECONDS
    )
    span = (F.col("next_time") - F.col("prev_time")).cast("double")
    baro_rate = (F.col("next_baro") - F.col("prev_baro")) / span
    geo_rate = (F.col("next_geo") - F.col("prev_geo")) / span
    implied = F.when(near, F.coalesce(baro_rate, geo_rate))
    v = F.col("vertrate")
    agrees = (F.signum(F.col("implied_rate")) == F.signum(v)) & (F.abs(F.col("implied_rate")) >= rate / 2)
    label = (
        F.when(F.col("onground") == 1, "ground_spike")
        .when(F.col("implied_rate").isNull(), "unverified")
        .when(agrees, "real")
        .otherwise("spike")
    )
    return (
        linked.where((v > rate) | (v < -rate))
        .withColumn("implied_rate", implied)
        .select("icao24", "time", "callsign", "vertrate", "implied_rate", label.alias("label"))
    )


def leg_distances_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return leg_distances(states_table(spark, base_dir))


def flight_legs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return flight_legs(states_table(spark, base_dir))


def airport_movements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return airport_movements(states_table(spark, base_dir), read_table(spark, base_dir, "airports"))


def vertrate_glitch_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return vertrate_glitch_flags(states_table(spark, base_dir))


FLIGHT_LEGS_SQL = """
WITH cs AS (SELECT icao24, time,
                   nullif(regexp_replace(callsign, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'), '') AS callsign
            FROM state_vectors),
     t AS (SELECT DISTINCT icao24, time FROM state_vectors),
     f AS (SELECT icao24, time,
                  CASE WHEN lag(time) OVER (PARTITION BY icao24 ORDER BY time) IS NULL
                         OR time - lag(time) OVER (PARTITION BY icao24 ORDER BY time) > 600 THEN 1 ELSE 0 END AS s
           FROM t),
     g AS (SELECT icao24, time, sum(s) OVER (PARTITION BY icao24 ORDER BY time ROWS UNBOUNDED PRECEDING) AS leg FROM f),
     legs AS (SELECT icao24, leg, min(time) AS leg_start, max(time) AS leg_end, count(*) AS states FROM g GROUP BY 1, 2)
SELECT l.icao24, l.leg_start, l.leg_end, l.states,
       (SELECT count(DISTINCT cs.callsign) FROM cs WHERE cs.icao24 = l.icao24 AND cs.time BETWEEN l.leg_start AND l.leg_end) AS callsigns
FROM legs l
"""

LEG_DISTANCES_SQL = """
WITH s AS (SELECT icao24, time,
                  arg_max({'lat': lat, 'lon': lon},
                          CASE WHEN lat IS NOT NULL AND lon IS NOT NULL
                               THEN {'c': lastcontact, 'lat': lat, 'lon': lon} END) AS pos,
                  max(baroaltitude) AS baro
           FROM state_vectors GROUP BY icao24, time),
     f AS (SELECT icao24, time, pos.lat AS lat, pos.lon AS lon, baro,
                  CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 600 THEN 1 ELSE 0 END AS st
           FROM s WINDOW w AS (PARTITION BY icao24 ORDER BY time)),
     g AS (SELECT *, sum(st) OVER (PARTITION BY icao24 ORDER BY time ROWS UNBOUNDED PRECEDING) AS leg FROM f),
     p AS (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(leg) OVER w AS pleg
           FROM g WHERE lat IS NOT NULL AND lon IS NOT NULL WINDOW w AS (PARTITION BY icao24 ORDER BY time)),
     d AS (SELECT icao24, leg, count(*) AS positions,
                  coalesce(sum(CASE WHEN pleg = leg THEN
                    2 * 6371.0088 * asin(sqrt(least(1.0,
                      pow(sin((radians(lat) - radians(plat)) / 2), 2)
                      + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2))))
                  END), 0.0) AS distance_km
           FROM p GROUP BY icao24, leg),
     spans AS (SELECT icao24, leg, min(time) AS leg_start, max(time) AS leg_end, max(baro) AS max_baroaltitude
               FROM g GROUP BY icao24, leg)
SELECT spans.icao24, leg_start, leg_end, coalesce(positions, 0) AS positions,
       coalesce(distance_km, 0.0) AS distance_km, max_baroaltitude
FROM spans LEFT JOIN d USING (icao24, leg)
"""
