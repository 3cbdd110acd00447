import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail.operators.sequences import segment_starts, with_neighbours
from contrail.operators.components import connected_components
from contrail.plans import altitude, estimates, fleet, flights, movements
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_flight_legs(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(movements.flight_legs_job(spark, base), base, movements.FLIGHT_LEGS_SQL)


@pytest.mark.parametrize("bucket", [7, 100, 86400])
def test_neighbours_match_a_plain_window(spark, sf001, bucket):
    times = flights.states_table(spark, sf001).select("icao24", "time", "vertrate").dropDuplicates(["icao24", "time"])
    w = Window.partitionBy("icao24").orderBy("time")
    expected = times.select(
        "icao24", "time",
        F.lag("time").over(w).alias("prev_time"), F.lead("time").over(w).alias("next_time"),
        F.lag("vertrate").over(w).alias("prev_vertrate"), F.lead("vertrate").over(w).alias("next_vertrate"),
    )
    got = with_neighbours(times, "icao24", "time", ["vertrate"], bucket=bucket).select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("bucket", [5, 3600])
def test_segment_starts_match_a_plain_window(spark, sf001, bucket):
    times = flights.states_table(spark, sf001).select("icao24", "time").distinct()
    flagged = times.withColumn("is_start", (F.col("time") % 13) == 0)
    w = Window.partitionBy("icao24").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    expected = flagged.withColumn("segment_start", F.max(F.when(F.col("is_start"), F.col("time"))).over(w))
    got = segment_starts(flagged, "icao24", "time", "is_start", bucket=bucket).select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


TRANSITIONS_SQL = """
WITH f AS (SELECT icao24, time, max(onground::INT) AS g, first(lat) FILTER (WHERE lat IS NOT NULL) AS lat,
                  first(lon) FILTER (WHERE lon IS NOT NULL) AS lon
           FROM state_vectors WHERE onground IS NOT NULL GROUP BY 1, 2),
     n AS (SELECT *, lag(g) OVER w AS pg, lag(time) OVER w AS pt FROM f WINDOW w AS (PARTITION BY icao24 ORDER BY time))
SELECT icao24, time, CASE WHEN pg = 1 THEN 'takeoff' ELSE 'landing' END AS movement
FROM n WHERE time - pt <= 600 AND pg <> g
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ground_transitions_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    got = movements.ground_transitions(flights.states_table(spark, base)).select("icao24", "time", "movement")
    assert_same(got, base, TRANSITIONS_SQL)
    cells = movements.airport_movements_job(spark, base).collect()
    total = sum(r.takeoffs + r.landings for r in cells)
    assert total == got.count()


def test_glitch_labels(spark, sf001):
    rows = movements.vertrate_glitch_flags_job(spark, sf001).collect()
    rapid = duck(sf001).execute(
        "SELECT count(*) FROM (SELECT DISTINCT icao24, time FROM state_vectors WHERE NOT isnan(vertrate) AND abs(vertrate) > 35)"
    ).fetchall()[0][0]
    assert len(rows) == rapid
    labels = {r.label for r in rows}
    assert labels <= {"ground_spike", "real", "spike", "unverified"}
    assert "real" in labels and "spike" in labels


def test_glitch_labels_on_made_up_rows(spark):
    # a steady climb at 40 m/s, and a flat cruise with one 50 m/s reading
    climb = [("aaaaaa", t, 40.0, False, 1000.0 + 40.0 * t, None, "C1") for t in range(0, 50, 5)]
    cruise = [("bbbbbb", t, 50.0 if t == 20 else 0.0, False, 9000.0, None, "C2") for t in range(0, 50, 5)]
    ground = [("cccccc", 10, -45.0, True, None, None, "C3")]
    df = spark.createDataFrame(
        climb + cruise + ground,
        "icao24 string, time bigint, vertrate double, onground boolean, baroaltitude double, geoaltitude double, callsign string",
    )
    got = {(r.icao24, r.time): r.label for r in movements.vertrate_glitch_flags(df).collect()}
    assert got[("bbbbbb", 20)] == "spike"
    assert got[("cccccc", 10)] == "ground_spike"
    assert got[("aaaaaa", 0)] == "unverified" and got[("aaaaaa", 45)] == "unverified"
    assert all(got[("aaaaaa", t)] == "real" for t in range(5, 45, 5))


def _union_find_groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for n, a in pairs:
        by_attr.setdefault(a, []).append(n)
    for members in by_attr.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(ms) for ms in comp.values() for n in ms}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_callsign_groups_union_find(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    nodes = [r[0] for r in con.execute("SELECT DISTINCT icao24 FROM state_vectors").fetchall()]
    pairs = con.execute(
        "SELECT DISTINCT icao24, nullif(regexp_replace(callsign, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'), '') c "
        "FROM state_vectors WHERE c IS NOT NULL"
    ).fetchall()
    expected = _union_find_groups(pairs, nodes)
    got = {r.icao24: r.group_id for r in fleet.callsign_airframe_groups_job(spark, base).collect()}
    assert got == expected


def test_components_on_a_made_up_chain(spark):
    # a chain a-b-c-...: every link shares one attribute with the next node
    n = 40
    names = [f"n{i:03d}" for i in range(n)]
    edges = [(names[i], f"x{i}") for i in range(n - 1)] + [(names[i + 1], f"x{i}") for i in range(n - 1)]
    nodes = spark.createDataFrame([(x,) for x in names + ["lonely"]], "node string")
    got = {r.node: r.component for r in connected_components(nodes, spark.createDataFrame(edges, "node string, attr string")).collect()}
    assert got["lonely"] == "lonely" and {got[x] for x in names} == {"n000"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_geoaltitude_fill(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(altitude.geoaltitude_fill_model_job(spark, base), base, altitude.GEOALTITUDE_FILL_MODEL_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_estimates(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    exact = con.execute("SELECT count(DISTINCT callsign) FROM state_vectors").fetchall()[0][0]
    est = estimates.approx_distinct_callsigns_job(spark, base).first().estimated_callsigns
    assert abs(est - exact) <= 0.05 * exact
    per_hour = dict(con.execute("SELECT time - time % 3600, count(DISTINCT icao24) FROM state_vectors GROUP BY 1").fetchall())
    got = {r.hour_start: r.estimated_airframes for r in estimates.approx_distinct_airframes_per_hour_job(spark, base).collect()}
    assert set(got) == set(per_hour)
    for h, n in per_hour.items():
        if n <= 100:
            assert got[h] == n
        else:
            assert abs(got[h] - n) <= 0.10 * n


def _rank_ok(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    # some position of v in ascending order lies within 0.01 n of q n
    return v in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantile_estimates(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    values = [r[0] for r in con.execute("SELECT vertrate FROM state_vectors WHERE vertrate IS NOT NULL AND NOT isnan(vertrate)").fetchall()]
    rows = estimates.approx_vertrate_quantiles_job(spark, base).collect()
    assert [r.quantile for r in rows] == [0.01, 0.5, 0.99]
    for r in rows:
        assert _rank_ok(values, r.value, r.quantile)
    closes = {}
    for y, c in con.execute("SELECT year(trade_date), close_price FROM daily_quotes WHERE close_price IS NOT NULL").fetchall():
        closes.setdefault(y, []).append(c)
    med = {r.year: r.median_close for r in estimates.approx_close_median_by_year_job(spark, base).collect()}
    assert set(med) == set(closes)
    for y, vals in closes.items():
        assert _rank_ok(vals, med[y], 0.5)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_leg_distances(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(movements.leg_distances_job(spark, base), base, movements.LEG_DISTANCES_SQL)


def test_great_circle_on_known_points(spark):
    # one degree of latitude, and a quarter of the equator
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 0.0, 90.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(movements.great_circle_km(*[F.col(c) for c in "abcd"])).collect()]
    assert abs(got[0] - 111.195) < 0.01 and abs(got[1] - 10007.56) < 0.1


def _states(spark, rows):
    """State rows made up for a test: icao24, time, and any other columns by name."""
    names = ["icao24", "time", "lat", "lon", "vertrate", "onground", "baroaltitude", "geoaltitude", "callsign"]
    types = "icao24 string, time long, lat double, lon double, vertrate double, onground boolean, baroaltitude double, geoaltitude double, callsign string"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], types)


def test_movement_takes_the_nearest_known_place(spark):
    rows = [
        {"icao24": "a", "time": 1, "onground": False},
        {"icao24": "a", "time": 2, "onground": True},  # lands, position only in the next second
        {"icao24": "a", "time": 3, "onground": True, "lat": 50.0, "lon": 8.09},
        {"icao24": "b", "time": 1, "onground": True},  # takes off, never positioned
        {"icao24": "b", "time": 2, "onground": False},
    ]
    airports = spark.createDataFrame([(1, "NEAR", 50.0, 8.1), (2, "NEXT", 50.0, 8.15), (3, "GONE", None, None)], "airport_id long, code string, lat double, lon double")
    got = {r.code: (r.takeoffs, r.landings, r.airframes) for r in movements.airport_movements(_states(spark, rows), airports).collect()}
    assert got == {"NEAR": (0, 1, 1), None: (1, 0, 1)}


def test_glitch_keeps_the_strongest_rate_of_a_second(spark):
    rows = [{"icao24": "a", "time": 1, "vertrate": v, "onground": False} for v in (-60.0, 1.0)]
    assert [r.vertrate for r in movements.vertrate_glitch_flags(_states(spark, rows)).collect()] == [-60.0]


def test_no_line_through_one_altitude(spark):
    # one distinct barometric altitude per airframe, spread over several partitions
    rows = [{"icao24": f"x{i}", "time": t, "baroaltitude": 1000.1 + i / 7, "geoaltitude": 1000.0 + t if t else None} for i in range(40) for t in range(6)]
    filled = altitude.fill_geoaltitude(_states(spark, rows).repartition(6)).collect()
    assert len(filled) == 40 and all(r.geoaltitude_filled is None for r in filled)


def test_field_patterns_cover_the_whole_value(spark):
    from contrail.plans.validation import state_rules

    rules = dict(state_rules())
    row = spark.createDataFrame([("abcdef\n", "1234\n")], "icao24 string, squawk string")
    assert row.select(rules["icao24"].alias("a"), rules["squawk"].alias("b")).first()[:] == (False, False)
