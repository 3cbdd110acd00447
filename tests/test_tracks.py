"""Tracks, encounters, airspace load and coverage: reference SQL on the tables, brute force and edges on made-up rows."""

import math
import random

import pytest

from contrail.plans import airspace, movements, tracks
from tests.oracle import assert_same

STATE = "icao24 string, time bigint, lat double, lon double, baroaltitude double, onground boolean, lastposupdate double, callsign string"


def states(spark, rows):
    """Made-up states of (icao24, time, lat, lon, baroaltitude), airborne unless a sixth value says otherwise."""
    return spark.createDataFrame([(*r[:5], r[5] if len(r) > 5 else False, float(r[1]), "TEST1") for r in rows], STATE)


CASES = [
    ("peak_load", airspace.airspace_peak_load_job, airspace.AIRSPACE_PEAK_LOAD_SQL),
    ("coverage", airspace.reception_coverage_job, airspace.RECEPTION_COVERAGE_SQL),
    ("vertrate_quantiles", airspace.vertrate_quantiles_job, airspace.VERTRATE_QUANTILES_SQL),
    ("resample", tracks.track_resample_job, tracks.TRACK_RESAMPLE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


def test_peak_load_counts_every_second(spark):
    # made-up flights around two midnights, one of them aloft for three days
    rng = random.Random(5)
    rows = [("long", t, 0.0, 0.0, 0.0) for t in range(86_000, 3 * 86_400 + 500, 600)]
    for i in range(40):
        t = rng.choice([86_400, 172_800]) + rng.randrange(-3000, 3000)
        for _ in range(rng.randrange(1, 6)):
            rows.append((f"a{i}", t, 0.0, 0.0, 0.0, rng.random() < 0.1))
            t += rng.choice([1, 30, 599, 600, 601, 900])
    aloft: dict[int, set] = {}
    for name in {r[0] for r in rows}:
        times = sorted({r[1] for r in rows if r[0] == name and not (len(r) > 5 and r[5])})
        for t, after in zip(times, [*times[1:], None]):
            for s in range(t, after if after and after - t <= 600 else t + 1):
                aloft.setdefault(s, set()).add(name)
    best: dict[int, tuple] = {}
    for s in sorted(aloft):
        if len(aloft[s]) > best.get(s // 86_400, (0, 0))[0]:
            best[s // 86_400] = (len(aloft[s]), s)
    got = airspace.airspace_peak_load(states(spark, rows + rows[:30])).collect()
    assert {(r.day.toordinal() - 719163, r.peak_airframes, r.peak_time) for r in got} == {(d, *b) for d, b in best.items()}
    assert airspace.airspace_peak_load(states(spark, rows).limit(0)).collect() == []


def test_resampling_at_gaps_and_across_the_date_line(spark):
    rows = [("a", 95, 10.0, 179.5, 1000.0), ("a", 105, 11.0, -179.5, 2000.0), ("a", 165, 12.0, -179.0, None), ("a", 226, 13.0, -179.0, 5.0)]
    rows += [("b", 100, 91.0, 0.0, 0.0), ("b", 101, 1.0, 2.0, math.nan), ("b", 110, 1.0, 2.0, math.nan), ("a", 105, 11.0, -179.5, 2000.0)]
    got = {(r.icao24, r.time): r[2:] for r in tracks.resample_tracks(states(spark, rows)).collect()}
    # 60 seconds are bridged, 61 aren't; half-way between 179.5 and -179.5 lies the line itself
    assert sorted(t for k, t in got if k == "a") == [100, 110, 120, 130, 140, 150, 160]
    assert got["a", 100][0] == 10.5 and abs(got["a", 100][1]) == 180 and got["a", 100][2] == 1500
    assert got["a", 160][2] is None and got["b", 110] == (1.0, 2.0, None) and len(got) == 8


def km(a, b):
    p, q = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((q[0] - p[0]) / 2) ** 2 + math.cos(p[0]) * math.cos(q[0]) * math.sin((q[1] - p[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("crowd", [3, 2000])
def test_encounters_equal_all_pairs(spark, crowd):
    # made-up crowds at a pole, on the date line and over the equator
    rng, rows = random.Random(2), []
    for i in range(240):
        lat, lon = rng.choice([(89.95, rng.uniform(-180, 180)), (45.0, 180.0), (0.0, 0.0), (-30.0, 20.0)])
        lat, lon = min(90.0, lat + rng.uniform(-0.1, 0.1)), lon + rng.uniform(-0.1, 0.1)
        rows.append((f"a{rng.randrange(60):02}", rng.randrange(3), lat, lon - 360 if lon > 180 else lon, rng.choice([None, rng.uniform(-400, 400), 0.0])))
    expected: dict[tuple, tuple] = {}
    for x in rows:
        for y in rows:
            if x[0] < y[0] and x[1] == y[1] and x[4] is not None and y[4] is not None and abs(x[4] - y[4]) < 300 and km(x[2:4], y[2:4]) < 9.26:
                times, near = expected.get((x[0], y[0]), (set(), 99))
                expected[x[0], y[0]] = (times | {x[1]}, min(near, km(x[2:4], y[2:4])))
    positions = spark.createDataFrame(rows + rows[:9], "icao24 string, time bigint, lat double, lon double, baroaltitude double")
    got = {(r.icao24_a, r.icao24_b): r for r in tracks.close_encounters(positions, crowd=crowd).collect()}
    assert got.keys() == expected.keys() and len(got) > 100
    assert all(got[k].times == len(t) and math.isclose(got[k].closest_km, d, rel_tol=1e-6) for k, (t, d) in expected.items())


def test_movements_find_airports_at_poles_and_the_date_line(spark):
    rows = [("a", 0, 78.0, 15.0, 0.0, True), ("a", 60, 78.0, 15.0, 100.0), ("b", 0, 10.0, 179.995, 0.0, True), ("b", 60, 10.0, 179.9, 90.0), ("c", 0, 50.0, 0.0, 0.0, True), ("c", 9, 50.0, 0.0, 0.0)]
    airports = spark.createDataFrame([(1, "NORTH", 78.0, 15.26), (2, "DATE", 10.0, -179.99), (3, "FAR", 50.0, 0.2), (4, "NONE", None, None)], "airport_id bigint, code string, lat double, lon double")
    got = {r.code: r.takeoffs for r in movements.airport_movements(states(spark, rows), airports).collect()}
    assert got == {"NORTH": 1, "DATE": 1, None: 1}
