"""Aircraft tracks on a regular timeline, and encounters between aircraft.

A fix is a state with a usable position, one per airframe and second. Tracks are joined through the bucketed sequence
operators, so the busiest airframe is spread over one task per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import is_present
from contrail.functions.sphere import cell, cells_within, great_circle_km
from contrail.operators.sequences import with_neighbours
from contrail.plans.flights import states_table
from contrail.session import checkpoint_lineage

TIMELINE_SECONDS = 10
LONGEST_GAP = 60  # seconds between fixes that are still joined by a line

SEPARATION_KM = 9.26  # 5 nautical miles
SEPARATION_M = 300.0
SPHERE_KM = 6371.0
#: Rows of a cell that one task compares with the cell's other rows.
CROWD = 2000


def track_fixes(states: DataFrame) -> DataFrame:
    """``icao24``, ``time``, ``lat``, ``lon`` and ``baroaltitude``, one row per airframe and second with a valid position.

    Of several states the one with the latest position update counts, then the largest latitude,
    longitude and altitude. A NaN altitude is a missing one.
    """
    valid = states.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    altitude = F.when(is_present("baroaltitude"), F.col("baroaltitude")).alias("baroaltitude")
    latest = F.max(F.struct("lastposupdate", "lat", "lon", altitude)).alias("fix")
    return valid.groupBy("icao24", "time").agg(latest).select("icao24", "time", "fix.lat", "fix.lon", "fix.baroaltitude")


def resample_tracks(states: DataFrame, step: int = TIMELINE_SECONDS, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """Each airframe's position and altitude at every time divisible by ``step``.

    Times between two neighbouring fixes at most ``longest_gap`` seconds apart are interpolated, longitudes
    the shorter way round the globe; longer gaps stay empty. A fix at such a time keeps its own values.
    Altitude is null where either fix has none.
    """
    fixes = checkpoint_lineage(track_fixes(states))
    pairs = with_neighbours(fixes, "icao24", "time", ["lat", "lon", "baroaltitude"], directions=("next",))
    joined = F.coalesce(F.col("next_time") - F.col("time") <= longest_gap, F.lit(False))
    first = F.col("time") + F.pmod(-F.col("time"), F.lit(step))
    last = F.when(joined, F.col("next_time") - 1).otherwise(F.col("time"))
    pairs = pairs.withColumns({"first": first, "last": last}).where("first <= last")
    rows = pairs.withColumn("at", F.explode(F.sequence("first", F.greatest("first", "last"), F.lit(step).cast("bigint"))))

    share = (F.col("at") - F.col("time")) / (F.col("next_time") - F.col("time"))
    turn = F.col("next_lon") - F.col("lon")
    turn = F.when(turn > 180, turn - 360).when(turn < -180, turn + 360).otherwise(turn)
    lon = F.col("lon") + turn * share
    lon = F.when(lon > 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon)

    def between(name: str, value: Column) -> Column:
        return F.when(F.col("at") == F.col("time"), F.col(name)).otherwise(value).alias(name)

    line = lambda name: F.col(name) + (F.col(f"next_{name}") - F.col(name)) * share
    return rows.select("icao24", F.col("at").alias("time"), between("lat", line("lat")), between("lon", lon), between("baroaltitude", line("baroaltitude")))


def close_encounters(positions: DataFrame, distance: float = SEPARATION_KM, height: float = SEPARATION_M, crowd: int = CROWD) -> DataFrame:
    """Pairs of airframes that were under ``distance`` km and ``height`` m apart at the same time.

    ``positions`` has the columns of ``resample_tracks``; an airframe may have several rows at one time. One row per pair: ``icao24_a``,
    ``icao24_b``, ``times`` (distinct times with an encounter) and ``closest_km``. Rows without position or altitude meet nobody.

    Rows are joined on time, grid cell and altitude layer. One side stands in its own cell, the other in all cells it
    reaches, so every pair meets once. The first side of a cell with more than ``crowd`` rows is dealt over several
    groups, each of which sees the whole other side.
    """
    width, layer = 3 * distance, 3 * height
    known = positions.where(is_present("lat") & is_present("lon") & is_present("baroaltitude"))
    known = checkpoint_lineage(known.select("icao24", "time", "lat", "lon", "baroaltitude").distinct())
    band = lambda shift=0.0: F.floor((F.col("baroaltitude") + shift) / layer).cast("bigint")
    here = known.select("*", cell("lat", "lon", width).alias("cell"), band().alias("layer"))
    crowds = here.groupBy("time", "cell", "layer").count().where(F.col("count") > crowd)
    crowds = checkpoint_lineage(crowds.select("time", "cell", "layer", F.ceil(F.col("count") / crowd).cast("int").alias("parts")))

    place = ["time", "cell", "layer"]
    parts = F.coalesce("parts", F.lit(1))
    own = here.join(crowds, place, "left")
    own = own.select(*place, F.pmod(F.xxhash64("icao24", "lat", "lon", "baroaltitude"), parts).cast("int").alias("part"), *(F.col(c).alias(f"{c}_a") for c in ("icao24", "lat", "lon", "baroaltitude")))
    near = known.withColumn("cell", F.explode(cells_within("lat", "lon", distance, width)))
    near = near.withColumn("layer", F.explode(F.sequence(band(-height), band(height)))).join(crowds, place, "left")
    near = near.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    near = near.select(*place, "part", *(F.col(c).alias(f"{c}_b") for c in ("icao24", "lat", "lon", "baroaltitude")))

    km = great_circle_km(*map(F.col, ("lat_a", "lon_a", "lat_b", "lon_b")), radius=SPHERE_KM)
    # the copies of the other side are many more than its estimated size tells, so they are never broadcast
    met = own.join(near.hint("merge"), [*place, "part"]).where((F.col("icao24_a") < F.col("icao24_b")) & (F.abs(F.col("baroaltitude_a") - F.col("baroaltitude_b")) < height))
    met = met.withColumn("km", km).where(F.col("km") < distance)
    closest = met.groupBy("icao24_a", "icao24_b", "time").agg(F.min("km").alias("km"))
    return closest.groupBy("icao24_a", "icao24_b").agg(F.count(F.lit(1)).alias("times"), F.min("km").alias("closest_km"))


def track_resample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return resample_tracks(states_table(spark, base_dir))


TRACK_RESAMPLE_SQL = """
WITH fixes AS (SELECT icao24, time, lat, lon, CASE WHEN NOT isnan(baroaltitude) THEN baroaltitude END AS alt
               FROM state_vectors WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
               QUALIFY row_number() OVER (PARTITION BY icao24, time ORDER BY lastposupdate DESC NULLS LAST, lat DESC,
                                          lon DESC, alt DESC NULLS LAST) = 1),
     pairs AS (SELECT *, lead(time) OVER w AS t2, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2, lead(alt) OVER w AS alt2
               FROM fixes WINDOW w AS (PARTITION BY icao24 ORDER BY time)),
     grid AS (SELECT *, unnest(range(time + (10 - time % 10) % 10, CASE WHEN t2 - time <= 60 THEN t2 ELSE time + 1 END, 10)) AS t FROM pairs),
     lines AS (SELECT *, (t - time) / (t2 - time) AS f,
                      lon2 - lon - CASE WHEN lon2 - lon > 180 THEN 360 WHEN lon2 - lon < -180 THEN -360 ELSE 0 END AS turn FROM grid),
     moved AS (SELECT *, lon + turn * f AS x FROM lines)
SELECT icao24, t AS time,
       CASE WHEN t = time THEN lat ELSE lat + (lat2 - lat) * f END AS lat,
       CASE WHEN t = time THEN lon WHEN x > 180 THEN x - 360 WHEN x < -180 THEN x + 360 ELSE x END AS lon,
       CASE WHEN t = time THEN alt ELSE alt + (alt2 - alt) * f END AS baroaltitude
FROM moved
"""
