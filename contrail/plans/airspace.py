"""What the sky as a whole looks like: how full it gets, where aircraft are received, and how fast they climb at which height."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.columns import SECONDS_PER_DAY, is_present
from contrail.operators.quantiles import exact_quantiles
from contrail.operators.sequences import with_neighbours
from contrail.plans.flights import states_table
from contrail.plans.movements import LEG_GAP_SECONDS
from contrail.session import checkpoint_lineage

STALE_SECONDS = 15
BAND_METRES = 1000


def airspace_peak_load(states: DataFrame, gap: int = LEG_GAP_SECONDS) -> DataFrame:
    """Per UTC day, the largest number of airframes aloft in one second (``peak_airframes``) and the first such second (``peak_time``).

    An airframe is aloft whenever it is reported off the ground, and in between while it goes unseen for at most ``gap`` seconds.

    Intervals aren't built. A state with no other one shortly before it adds an airframe, one with none shortly after it takes
    it away, and the changes are summed up over each day. What is still aloft at midnight is carried over through a
    table of one row per day.
    """
    seen = checkpoint_lineage(states.where(F.col("onground") == F.lit(False)).select("icao24", "time").distinct())
    linked = with_neighbours(seen, "icao24", "time")
    alone = lambda step: F.coalesce(step > gap, F.lit(True)).cast("int")
    starts, ends = alone(F.col("time") - F.col("prev_time")), alone(F.col("next_time") - F.col("time"))
    events = F.array(F.struct(F.col("time").alias("time"), starts.alias("change")), F.struct((F.col("time") + 1).alias("time"), (-ends).alias("change")))
    changes = linked.select(F.explode(events).alias("e")).where("e.change != 0").groupBy("e.time").agg(F.sum("e.change").alias("change"))
    day = F.floor(F.col("time") / SECONDS_PER_DAY)
    changes = checkpoint_lineage(changes.withColumn("day", day))

    # every day from the first to the last starts with what the days before it left aloft
    days = changes.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day")).join(changes.groupBy("day").agg(F.sum("change").alias("net")), "day", "left")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    midnight = days.select("day", (F.col("day") * SECONDS_PER_DAY).alias("time"), F.coalesce(F.sum("net").over(before), F.lit(0)).alias("change"))
    running = Window.partitionBy("day").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    aloft = changes.select("day", "time", "change").union(midnight).withColumn("aloft", F.sum("change").over(running))
    peaks = aloft.groupBy("day").agg(F.max(F.struct("aloft", -F.col("time"))).alias("peak")).where("peak.aloft > 0")
    return peaks.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("peak.aloft").alias("peak_airframes"), (-F.col("peak.col2")).alias("peak_time"))


def reception_coverage(states: DataFrame, assume_distinct: bool = False) -> DataFrame:
    """Per one-degree cell: states, airframes, the share of states whose last contact was over 15 seconds old, and the lowest altitude flown.

    Identical repeated rows count once; a table known to have none saves that step with ``assume_distinct``.
    """
    placed = states.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    flown = F.when((F.col("onground") == F.lit(False)) & is_present("baroaltitude"), F.col("baroaltitude"))
    stale = F.when(F.col("time") - F.col("lastcontact") > STALE_SECONDS, 1.0).otherwise(0.0)
    rows = placed if assume_distinct else placed.distinct()
    return rows.groupBy(F.floor("lat").cast("int").alias("lat_cell"), F.floor("lon").cast("int").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("states"),
        F.count_distinct("icao24").alias("airframes"),
        F.avg(stale).alias("stale_share"),
        F.min(flown).alias("lowest_altitude"),
    )


def vertrate_quantiles(states: DataFrame, percents: tuple[int, ...] = (1, 50, 99)) -> DataFrame:
    """Exact percentiles of the vertical rate of airborne states per 1,000 m of barometric altitude."""
    altitude = F.col("baroaltitude")
    used = states.where((F.col("onground") == F.lit(False)) & (altitude >= -1000) & (altitude < 100_000) & is_present("vertrate"))
    banded = used.select((F.floor(altitude / BAND_METRES) * BAND_METRES).alias("altitude_band"), "vertrate")
    return exact_quantiles(banded, "altitude_band", "vertrate", percents).select("altitude_band", "percent", F.col("rows").alias("states"), "vertrate")


def airspace_peak_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return airspace_peak_load(states_table(spark, base_dir))


def reception_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reception_coverage(states_table(spark, base_dir))


def vertrate_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return vertrate_quantiles(states_table(spark, base_dir))


AIRSPACE_PEAK_LOAD_SQL = """
WITH seen AS (SELECT DISTINCT icao24, time FROM state_vectors WHERE onground IS FALSE),
     spans AS (SELECT time AS a, coalesce(nullif(least(lead(time) OVER w, time + 601), time + 601), time + 1) AS b
               FROM seen WINDOW w AS (PARTITION BY icao24 ORDER BY time)),
     changes AS (SELECT t, sum(c) AS c FROM (SELECT a AS t, 1 AS c FROM spans UNION ALL SELECT b, -1 FROM spans) GROUP BY t),
     levels AS (SELECT t, sum(c) OVER (ORDER BY t) AS n, lead(t) OVER (ORDER BY t) AS until FROM changes),
     days AS (SELECT unnest(range(t // 86400, (until - 1) // 86400 + 1)) AS d, t, n FROM levels WHERE n > 0),
     fullest AS (SELECT * FROM days QUALIFY rank() OVER (PARTITION BY d ORDER BY n DESC) = 1)
SELECT DATE '1970-01-01' + d::INTEGER AS day, n::BIGINT AS peak_airframes, min(greatest(t, d * 86400)) AS peak_time
FROM fullest GROUP BY d, n
"""

RECEPTION_COVERAGE_SQL = """
SELECT floor(lat)::INTEGER AS lat_cell, floor(lon)::INTEGER AS lon_cell, count(*) AS states, count(DISTINCT icao24) AS airframes,
       avg(CASE WHEN time - lastcontact > 15 THEN 1.0 ELSE 0.0 END) AS stale_share,
       min(baroaltitude) FILTER (WHERE onground IS FALSE AND NOT isnan(baroaltitude)) AS lowest_altitude
FROM (SELECT DISTINCT * FROM state_vectors) WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY 1, 2
"""

VERTRATE_QUANTILES_SQL = """
WITH banded AS (SELECT (floor(baroaltitude / 1000) * 1000)::BIGINT AS altitude_band, vertrate FROM state_vectors
                WHERE onground IS FALSE AND baroaltitude >= -1000 AND baroaltitude < 100000 AND NOT isnan(vertrate)),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY altitude_band ORDER BY vertrate) AS r,
                       count(*) OVER (PARTITION BY altitude_band) AS states FROM banded)
SELECT altitude_band, p::INTEGER AS percent, states, min(vertrate) AS vertrate
FROM ranked, unnest([1, 50, 99]) AS t(p) WHERE r * 100 >= p * states GROUP BY ALL
"""
