"""Queries over aircraft state vectors.

A state vector is one row per airframe (``icao24``) per received second
(``time``, epoch seconds in UTC). The data is dirty: whole rows repeat when an
hourly file is loaded twice, callsigns are space-padded or missing, vertical
rates can be null or NaN. Each function documents how it treats those cases.

All jobs are declarative DataFrame plans: filters are written so that Parquet
can push them down, and aggregations rely on Spark's partial (map-side)
aggregation, which keeps the one very busy ground beacon from overloading a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.columns import (
    day_of_epoch,
    hour_of_epoch,
    is_present,
    safe_ratio,
    strip_text,
)
from contrail.reporting import Reported, observe_rows
from contrail.schemas import STATE_COLUMNS
from contrail.session import new_work_dir, read_table

RAPID_RATE = 35.0  # m/s, the vertical speed beyond which a state counts as rapid
FRESH_SECONDS = 15  # largest contact age of a fresh state
EMERGENCY_SQUAWKS = ["7500", "7600", "7700"]  # hijack, radio failure, emergency


def states_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "state_vectors")


# ---------------------------------------------------------------- predicates


def rapid_vertical(airborne_only: bool = False, rate: float = RAPID_RATE) -> Column:
    """The rapid-flier condition.

    By default it keeps the condition's literal precedence (AND before OR):
    ``(onground IS FALSE AND vertrate not NaN AND vertrate > rate) OR vertrate < -rate``,
    so fast descents qualify whatever the ground flag says. With
    ``airborne_only`` the ground test applies to descents too.
    """
    v = F.col("vertrate")
    airborne = F.col("onground").eqNullSafe(False)
    climb = airborne & is_present(v) & (v > rate)
    descent = (v < -rate) & (airborne if airborne_only else F.lit(True))
    return climb | descent


def fresh_contact(seconds: float = FRESH_SECONDS) -> Column:
    """Last contact at most ``seconds`` before the state's time (double arithmetic)."""
    return (F.col("time") - F.col("lastcontact")) <= F.lit(float(seconds))


def where_rapid(states: DataFrame, airborne_only: bool = False) -> DataFrame:
    return states.where(rapid_vertical(airborne_only))


# ------------------------------------------------------------ listing queries


def rapid_vertical_states(states: DataFrame, airborne_only: bool = False) -> Reported:
    """(callsign, vertrate) of rapid vertical states, fastest climb first, with their count."""
    # The observation sits above the sort: the sort's sampling pass would
    # otherwise count the rows a second time.
    rapid = where_rapid(states, airborne_only).select("callsign", "vertrate")
    return observe_rows(rapid.orderBy(F.col("vertrate").desc()), "rapid_vertical_states")


def rapid_vertical_callsigns(states: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct callsigns (as stored, null first) among rapid states."""
    return (
        where_rapid(states)
        .select("callsign")
        .distinct()
        .orderBy(F.col("callsign").asc_nulls_first())
        .limit(n)
    )


def on_ground(states: DataFrame, limit: int | None = None) -> Reported:
    """Surface states with their position; ``limit`` keeps any ``limit`` of them."""
    rows = states.where(F.col("onground") == F.lit(True)).select(
        "callsign", "icao24", "lat", "lon", "onground"
    )
    if limit is not None:
        rows = rows.limit(limit)
    return observe_rows(rows, "on_ground")


def flight_track(states: DataFrame, prefix: str) -> Reported:
    """Every state whose stored callsign starts with ``prefix``, in time order.

    The prefix is stripped of surrounding white space and compared literally
    and case-sensitively; ``%``, ``_`` and quotes have no special meaning.
    """
    p = (prefix or "").strip()
    if not p:
        raise ValueError("a callsign prefix is required")
    rows = states.where(F.col("callsign").startswith(F.lit(p))).orderBy("time")
    return observe_rows(rows, "flight_track")


def filter_fresh(states: DataFrame, seconds: float = FRESH_SECONDS) -> DataFrame:
    """States whose last contact is at most ``seconds`` older than their time."""
    return states.where(fresh_contact(seconds))


def fresh_rapid_vertical_states(states: DataFrame, seconds: float = FRESH_SECONDS) -> DataFrame:
    return where_rapid(states).where(fresh_contact(seconds)).select(
        "icao24", "time", "callsign", "vertrate"
    )


def emergency_squawk_states(states: DataFrame) -> DataFrame:
    """States squawking hijack, radio failure or emergency, or flagged alert or SPI."""
    cond = (
        F.col("squawk").isin(EMERGENCY_SQUAWKS)
        | (F.col("alert") == F.lit(True))
        | (F.col("spi") == F.lit(True))
    )
    return states.where(cond).select("icao24", "time", "callsign", "squawk", "alert", "spi")


def date_parts(states: DataFrame) -> DataFrame:
    """UTC calendar parts of each state's time, the same in every session time zone."""
    day = day_of_epoch("time")
    return states.select(
        "icao24",
        "time",
        (F.pmod(F.col("time"), F.lit(86400)) / 3600).cast("int").alias("hour_of_day"),
        F.dayofyear(day).alias("day_of_year"),
        F.month(day).alias("month"),
        F.weekofyear(day).alias("iso_week"),
        day.cast("string").alias("day_text"),
    )


# ---------------------------------------------------------------- aggregates


def climb_summary(states: DataFrame) -> DataFrame:
    """Per stored callsign: peak vertrate and mean velocity over states climbing >= 35 m/s.

    The ground flag is ignored; null callsigns form one group, and a NaN
    velocity makes its group's mean NaN.
    """
    v = F.col("vertrate")
    return (
        states.where((v >= RAPID_RATE) & ~F.isnan(v))
        .groupBy("callsign")
        .agg(F.max("vertrate").alias("max_vertrate"), F.avg("velocity").alias("avg_velocity"))
    )


def callsign_census(states: DataFrame) -> DataFrame:
    """All states, and distinct stored callsigns counted without and with null."""
    distinct = F.count_distinct("callsign")
    has_null = F.coalesce(F.max(F.col("callsign").isNull().cast("int")), F.lit(0))
    return states.agg(
        F.count(F.lit(1)).alias("total_states"),
        distinct.alias("distinct_callsigns"),
        (distinct + has_null).cast("bigint").alias("distinct_callsigns_with_null"),
    )


def _distinct_rows(states: DataFrame, assume_distinct: bool) -> DataFrame:
    """Identical rows kept once. Over a table already cleaned by
    ``write_clean_states`` pass ``assume_distinct=True``: the full-row shuffle
    of the de-duplication is then done once, when the clean table is written,
    not in every summary."""
    return states if assume_distinct else states.distinct()


def hourly_traffic_summary(states: DataFrame, assume_distinct: bool = False) -> DataFrame:
    """Per UTC hour of state time, over distinct rows: traffic counts."""
    return (
        _distinct_rows(states, assume_distinct)
        .groupBy(hour_of_epoch("time").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("states"),
            F.count_distinct("icao24").alias("airframes"),
            F.count_distinct(strip_text("callsign")).alias("callsigns"),
            F.count_if(F.col("onground") == F.lit(True)).alias("on_ground_states"),
            F.count_if(F.coalesce(rapid_vertical(), F.lit(False))).alias("rapid_states"),
            F.count_if(~fresh_contact()).alias("stale_states"),
        )
    )


def airframe_activity(states: DataFrame, assume_distinct: bool = False) -> DataFrame:
    """Per airframe, over distinct rows: span seen, callsigns used, ceiling and surface share."""
    return (
        _distinct_rows(states, assume_distinct)
        .groupBy("icao24")
        .agg(
            F.count(F.lit(1)).alias("states"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count_distinct(strip_text("callsign")).alias("callsigns"),
            F.max("baroaltitude").alias("max_baroaltitude"),
            safe_ratio(
                F.count_if(F.col("onground") == F.lit(True)), F.count("onground")
            ).alias("on_ground_share"),
        )
    )


def callsign_daily_summary(states: DataFrame, assume_distinct: bool = False) -> DataFrame:
    """Per stripped callsign and UTC day, over distinct rows: states, peak climb, mean speed."""
    return (
        _distinct_rows(states, assume_distinct)
        .select(
            strip_text("callsign").alias("callsign"),
            day_of_epoch("time").alias("day"),
            F.when(is_present("vertrate"), F.col("vertrate")).alias("vertrate"),
            F.when(is_present("velocity"), F.col("velocity")).alias("velocity"),
        )
        .where(F.col("callsign").isNotNull())
        .groupBy("callsign", "day")
        .agg(
            F.count(F.lit(1)).alias("states"),
            F.max("vertrate").alias("max_vertrate"),
            F.avg("velocity").alias("avg_velocity"),
        )
    )


def late_delivery_report(states: DataFrame) -> DataFrame:
    """Per hourly delivery file: rows, rows of an earlier hour, and the largest delay in hours."""
    delay = (F.col("hour") - hour_of_epoch("time")).cast("bigint")
    return states.groupBy("hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 0).alias("late_rows"),
        F.greatest(F.max(F.floor(delay / 3600)), F.lit(0)).cast("bigint").alias("max_delay_hours"),
    )


def altitude_difference_by_airframe(states: DataFrame, assume_distinct: bool = False) -> DataFrame:
    """Per airframe, over distinct rows with both altitudes: mean of geo minus baro."""
    return (
        _distinct_rows(states, assume_distinct)
        .where(F.col("geoaltitude").isNotNull() & F.col("baroaltitude").isNotNull())
        .groupBy("icao24")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.avg(F.col("geoaltitude") - F.col("baroaltitude")).alias("mean_difference"),
        )
    )


def fastest_climbers(states: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stripped callsigns with the highest airborne climb rate, ranked.

    Ties on the peak are broken by callsign in binary order. The ranking window
    runs over the ``n`` rows left after the top-k, never over the table.
    """
    peaks = (
        states.where((F.col("onground") == F.lit(False)) & is_present("vertrate"))
        .select(strip_text("callsign").alias("callsign"), "vertrate")
        .where(F.col("callsign").isNotNull())
        .groupBy("callsign")
        .agg(F.max("vertrate").alias("peak_vertrate"))
    )
    order = [F.col("peak_vertrate").desc(), F.col("callsign").asc()]
    top = peaks.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "callsign", "peak_vertrate"
    )


# ------------------------------------------------------------------ cleaning


def clean_states(states: DataFrame) -> DataFrame:
    """Identical rows kept once, then callsigns stripped (empty becomes null)."""
    return states.distinct().withColumn("callsign", strip_text("callsign")).select(*STATE_COLUMNS)


def write_clean_states(states: DataFrame, path: str) -> DataFrame:
    """Write the cleaned state table to ``path`` and return it read back."""
    clean_states(states).write.mode("errorifexists").parquet(path)
    return states.sparkSession.read.parquet(path)


# ------------------------------------------------------------- (spark, dir) jobs


def rapid_vertical_states_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rapid_vertical_states(states_table(spark, base_dir)).rows


def rapid_vertical_callsigns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rapid_vertical_callsigns(states_table(spark, base_dir))


def climb_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return climb_summary(states_table(spark, base_dir))


def on_ground_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return on_ground(states_table(spark, base_dir)).rows


def flight_track_job(spark: SparkSession, base_dir: str, prefix: str = "QXA1") -> DataFrame:
    return flight_track(states_table(spark, base_dir), prefix).rows


def callsign_census_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return callsign_census(states_table(spark, base_dir))


def filter_fresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return filter_fresh(states_table(spark, base_dir))


def fresh_rapid_vertical_states_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fresh_rapid_vertical_states(states_table(spark, base_dir))


def hourly_traffic_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_traffic_summary(states_table(spark, base_dir))


def airframe_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return airframe_activity(states_table(spark, base_dir))


def callsign_daily_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return callsign_daily_summary(states_table(spark, base_dir))


def emergency_squawk_states_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return emergency_squawk_states(states_table(spark, base_dir))


def late_delivery_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_delivery_report(states_table(spark, base_dir))


def altitude_difference_by_airframe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return altitude_difference_by_airframe(states_table(spark, base_dir))


def fastest_climbers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fastest_climbers(states_table(spark, base_dir))


def date_parts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return date_parts(states_table(spark, base_dir))


def clean_state_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_clean_states(states_table(spark, base_dir), new_work_dir(spark, "clean_states"))


# ------------------------------------------------ reference SQL (DuckDB dialect)
# The same results written as plain SQL over a view named ``state_vectors``;
# the test suite compares each job with its statement.

_RAPID_SQL = "((onground IS FALSE AND NOT isnan(vertrate) AND vertrate > 35) OR vertrate < -35)"
_STRIP_SQL = (
    "nullif(regexp_replace(callsign, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'), '')"
)

RAPID_VERTICAL_STATES_SQL = f"""
SELECT callsign, vertrate FROM state_vectors WHERE {_RAPID_SQL} ORDER BY vertrate DESC
"""

RAPID_VERTICAL_CALLSIGNS_SQL = f"""
SELECT DISTINCT callsign FROM state_vectors WHERE {_RAPID_SQL}
ORDER BY callsign ASC NULLS FIRST LIMIT 10
"""

CLIMB_SUMMARY_SQL = """
SELECT callsign, max(vertrate) AS max_vertrate, avg(velocity) AS avg_velocity
FROM state_vectors WHERE vertrate >= 35 AND NOT isnan(vertrate) GROUP BY callsign
"""

ON_GROUND_SQL = """
SELECT callsign, icao24, lat, lon, onground FROM state_vectors WHERE onground
"""

FLIGHT_TRACK_SQL = """
SELECT * FROM state_vectors WHERE starts_with(callsign, 'QXA1') ORDER BY time
"""

CALLSIGN_CENSUS_SQL = """
SELECT count(*) AS total_states, count(DISTINCT callsign) AS distinct_callsigns,
       count(DISTINCT callsign) + max(CASE WHEN callsign IS NULL THEN 1 ELSE 0 END)
         AS distinct_callsigns_with_null
FROM state_vectors
"""

FILTER_FRESH_SQL = """
SELECT * FROM state_vectors WHERE time - lastcontact <= 15
"""

FRESH_RAPID_VERTICAL_STATES_SQL = f"""
SELECT icao24, time, callsign, vertrate FROM state_vectors
WHERE {_RAPID_SQL} AND time - lastcontact <= 15
"""

HOURLY_TRAFFIC_SUMMARY_SQL = f"""
SELECT time - time % 3600 AS hour_start, count(*) AS states,
       count(DISTINCT icao24) AS airframes,
       count(DISTINCT {_STRIP_SQL}) AS callsigns,
       count(*) FILTER (WHERE onground) AS on_ground_states,
       count(*) FILTER (WHERE {_RAPID_SQL}) AS rapid_states,
       count(*) FILTER (WHERE time - lastcontact > 15) AS stale_states
FROM (SELECT DISTINCT * FROM state_vectors) GROUP BY 1
"""

AIRFRAME_ACTIVITY_SQL = f"""
SELECT icao24, count(*) AS states, min(time) AS first_time, max(time) AS last_time,
       count(DISTINCT {_STRIP_SQL}) AS callsigns,
       max(baroaltitude) AS max_baroaltitude,
       CASE WHEN count(onground) > 0
            THEN (count(*) FILTER (WHERE onground))::DOUBLE / count(onground) END
         AS on_ground_share
FROM (SELECT DISTINCT * FROM state_vectors) GROUP BY icao24
"""

CALLSIGN_DAILY_SUMMARY_SQL = f"""
SELECT callsign, day, count(*) AS states,
       max(CASE WHEN NOT isnan(vertrate) THEN vertrate END) AS max_vertrate,
       avg(CASE WHEN NOT isnan(velocity) THEN velocity END) AS avg_velocity
FROM (SELECT {_STRIP_SQL} AS callsign,
             DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS day,
             vertrate, velocity
      FROM (SELECT DISTINCT * FROM state_vectors))
WHERE callsign IS NOT NULL GROUP BY callsign, day
"""

EMERGENCY_SQUAWK_STATES_SQL = """
SELECT icao24, time, callsign, squawk, alert, spi FROM state_vectors
WHERE squawk IN ('7500', '7600', '7700') OR alert OR spi
"""

LATE_DELIVERY_REPORT_SQL = """
SELECT hour, count(*) AS rows,
       count(*) FILTER (WHERE hour > time - time % 3600) AS late_rows,
       greatest(max((hour - (time - time % 3600)) // 3600), 0) AS max_delay_hours
FROM state_vectors GROUP BY hour
"""

ALTITUDE_DIFFERENCE_BY_AIRFRAME_SQL = """
SELECT icao24, count(*) AS pairs, avg(geoaltitude - baroaltitude) AS mean_difference
FROM (SELECT DISTINCT * FROM state_vectors)
WHERE geoaltitude IS NOT NULL AND baroaltitude IS NOT NULL GROUP BY icao24
"""

FASTEST_CLIMBERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY peak_vertrate DESC, callsign) AS INTEGER) AS rank,
       callsign, peak_vertrate
FROM (SELECT callsign, max(vertrate) AS peak_vertrate
      FROM (SELECT {_STRIP_SQL} AS callsign, vertrate FROM state_vectors
            WHERE onground IS FALSE AND vertrate IS NOT NULL AND NOT isnan(vertrate))
      WHERE callsign IS NOT NULL GROUP BY callsign)
ORDER BY rank LIMIT 10
"""

DATE_PARTS_SQL = """
SELECT icao24, time,
       CAST((time % 86400) // 3600 AS INTEGER) AS hour_of_day,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(month(d) AS INTEGER) AS month,
       CAST(weekofyear(d) AS INTEGER) AS iso_week,
       strftime(d, '%Y-%m-%d') AS day_text
FROM (SELECT *, DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS d
      FROM state_vectors)
"""

CLEAN_STATE_VECTORS_SQL = f"""
SELECT * REPLACE ({_STRIP_SQL} AS callsign) FROM (SELECT DISTINCT * FROM state_vectors)
"""
