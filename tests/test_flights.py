import pytest
from pyspark.sql import functions as F

from contrail.plans import flights
from tests.oracle import assert_same

CASES = [
    ("rapid_vertical_states", flights.rapid_vertical_states_job, flights.RAPID_VERTICAL_STATES_SQL),
    ("climb_summary", flights.climb_summary_job, flights.CLIMB_SUMMARY_SQL),
    ("on_ground", flights.on_ground_job, flights.ON_GROUND_SQL),
    ("flight_track", flights.flight_track_job, flights.FLIGHT_TRACK_SQL),
    ("callsign_census", flights.callsign_census_job, flights.CALLSIGN_CENSUS_SQL),
    ("filter_fresh", flights.filter_fresh_job, flights.FILTER_FRESH_SQL),
    (
        "fresh_rapid_vertical_states",
        flights.fresh_rapid_vertical_states_job,
        flights.FRESH_RAPID_VERTICAL_STATES_SQL,
    ),
    ("hourly_traffic_summary", flights.hourly_traffic_summary_job, flights.HOURLY_TRAFFIC_SUMMARY_SQL),
    ("airframe_activity", flights.airframe_activity_job, flights.AIRFRAME_ACTIVITY_SQL),
    ("callsign_daily_summary", flights.callsign_daily_summary_job, flights.CALLSIGN_DAILY_SUMMARY_SQL),
    ("emergency_squawk_states", flights.emergency_squawk_states_job, flights.EMERGENCY_SQUAWK_STATES_SQL),
    ("late_delivery_report", flights.late_delivery_report_job, flights.LATE_DELIVERY_REPORT_SQL),
    (
        "altitude_difference_by_airframe",
        flights.altitude_difference_by_airframe_job,
        flights.ALTITUDE_DIFFERENCE_BY_AIRFRAME_SQL,
    ),
    ("date_parts", flights.date_parts_job, flights.DATE_PARTS_SQL),
    ("clean_state_vectors", flights.clean_state_vectors_job, flights.CLEAN_STATE_VECTORS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ordered_outputs(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(
        flights.rapid_vertical_callsigns_job(spark, base),
        base,
        flights.RAPID_VERTICAL_CALLSIGNS_SQL,
        ordered=True,
    )
    assert_same(flights.fastest_climbers_job(spark, base), base, flights.FASTEST_CLIMBERS_SQL, ordered=True)
    rates = [r.vertrate for r in flights.rapid_vertical_states_job(spark, base).collect()]
    assert rates == sorted(rates, reverse=True)
    times = [r.time for r in flights.flight_track_job(spark, base).collect()]
    assert times == sorted(times)


def test_reported_counts(spark, sf001):
    states = flights.states_table(spark, sf001)
    rep = flights.rapid_vertical_states(states)
    n = len(rep.rows.collect())
    assert rep.figures()["rows"] == n
    track = flights.flight_track(states, "  QXA1 ")
    assert len(track.rows.collect()) == track.figures()["rows"] > 0
    limited = flights.on_ground(states, limit=5)
    assert limited.rows.count() == 5


def test_rapid_precedence_on_made_up_rows(spark):
    rows = [
        ("a", 40.0, False),  # fast climb in the air: kept
        ("b", 40.0, True),  # fast climb on the ground: dropped
        ("c", -40.0, True),  # fast descent on the ground: kept by the original precedence
        ("d", -40.0, None),  # fast descent, unknown flag: kept
        ("e", float("nan"), False),  # NaN never qualifies
        ("f", None, False),  # null never qualifies
        ("g", 35.0, False),  # exactly 35 is not beyond it
    ]
    df = spark.createDataFrame(rows, "callsign string, vertrate double, onground boolean")
    got = sorted(r.callsign for r in flights.where_rapid(df).collect())
    assert got == ["a", "c", "d"]
    airborne = sorted(r.callsign for r in flights.where_rapid(df, airborne_only=True).collect())
    assert airborne == ["a"]


def test_flight_track_prefix_is_literal(spark):
    df = spark.createDataFrame(
        [("AB1     ",), ("AB12    ",), ("AB%1",), ("ab1",), (None,)], "callsign string"
    ).withColumn("time", F.monotonically_increasing_id())
    assert sorted(r.callsign for r in flights.flight_track(df, " AB1").rows.collect()) == [
        "AB1     ",
        "AB12    ",
    ]
    assert [r.callsign for r in flights.flight_track(df, "AB%").rows.collect()] == ["AB%1"]
    with pytest.raises(ValueError):
        flights.flight_track(df, "   ")


def test_date_parts_ignore_session_zone(spark, sf0001):
    before = flights.date_parts_job(spark, sf0001).collect()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        after = flights.date_parts_job(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    jan1 = spark.createDataFrame([(1672531200, "x")], "time bigint, icao24 string")
    row = flights.date_parts(jan1).first()
    assert (row.iso_week, row.day_text, row.hour_of_day) == (52, "2023-01-01", 0)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf001):
    track = _plan(flights.flight_track_job(spark, sf001))
    assert "StringStartsWith(callsign,QXA1)" in track
    ground = _plan(flights.on_ground_job(spark, sf001))
    assert "EqualTo(onground,true)" in ground
    # only the five projected columns are read
    assert "ReadSchema: struct<icao24:string,lat:double,lon:double,callsign:string,onground:boolean>" in ground


def test_census_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "callsign string")
    row = flights.callsign_census(empty).first()
    assert (row.total_states, row.distinct_callsigns, row.distinct_callsigns_with_null) == (0, 0, 0)


def test_summaries_over_the_clean_table(spark, odd, tmp_dir):
    import os

    states = flights.states_table(spark, odd)
    clean = flights.write_clean_states(states, os.path.join(tmp_dir, "clean"))
    # the clean table only strips callsigns, which the summaries strip anyway
    for summary in (flights.hourly_traffic_summary, flights.airframe_activity, flights.callsign_daily_summary,
                    flights.altitude_difference_by_airframe):
        raw = summary(states)
        cached = summary(clean, assume_distinct=True)
        assert raw.exceptAll(cached).count() == 0 and cached.exceptAll(raw).count() == 0, summary.__name__
