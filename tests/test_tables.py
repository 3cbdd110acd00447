import os

import pytest
from pyspark.sql import functions as F

from contrail.plans import tables, validation
from contrail.schemas import TRIP_SCHEMA
from contrail.tables import catalog, versioned
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(tables.table_profile_job(spark, base), base, tables.TABLE_PROFILE_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_state_batch_validate(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(validation.state_batch_validate_job(spark, base), base, validation.STATE_BATCH_VALIDATE_SQL)


def test_validation_splits_rows(spark, odd, tmp_dir):
    states = spark.read.parquet(os.path.join(odd, "state_vectors.parquet"))
    batch = validation.validate_states(states, os.path.join(tmp_dir, "v"))
    valid, bad = batch.valid(), batch.quarantine()
    assert valid.count() + bad.count() == states.count()
    assert bad.where(F.size("failed_rules") == 0).count() == 0
    assert valid.columns == states.columns


def test_validation_rules_on_made_up_rows(spark, tmp_dir):
    # made-up states: one valid row, then one row breaking each rule
    base = dict(time=100, icao24="abcDEF", lat=1.0, lon=2.0, velocity=1.0, heading=10.0, vertrate=0.0,
                callsign="X", onground=False, alert=False, spi=False, squawk="1234", baroaltitude=1.0,
                geoaltitude=1.0, lastposupdate=98.0, lastcontact=99.0, hour=0)
    rows = [
        base,
        {**base, "icao24": "abcde"},
        {**base, "lastcontact": 100.0},
        {**base, "lastposupdate": 99.5},
        {**base, "lat": 90.5, "lon": -180.5},
        {**base, "heading": 360.0},
        {**base, "heading": float("nan"), "squawk": None, "lat": None},
        {**base, "squawk": "1289"},
    ]
    from contrail.schemas import STATE_SCHEMA

    df = spark.createDataFrame([tuple(r[c] for c in STATE_SCHEMA.names) for r in rows], STATE_SCHEMA)
    got = {r.rule: r.failing_rows for r in validation.validate_states(df, os.path.join(tmp_dir, "v")).report().collect()}
    assert got == {"icao24": 1, "contact": 1, "position_age": 1, "latitude": 1, "longitude": 1, "heading": 1, "squawk": 1}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trip_tables(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(tables.table_create_job(spark, base), base, tables.TABLE_CREATE_SQL)
    assert_same(tables.taxi_table_load_job(spark, base), base, tables.TAXI_TABLE_LOAD_SQL)


def test_create_table_fails_when_taken(spark, tmp_dir):
    catalog.create_namespace(spark, "taken_ns", os.path.join(tmp_dir, "ns"))
    catalog.create_table(spark, "taken_ns", "t", TRIP_SCHEMA)
    with pytest.raises(FileExistsError):
        catalog.create_table(spark, "taken_ns", "t", TRIP_SCHEMA)
    with pytest.raises(versioned.SchemaMismatch):
        catalog.append_rows(spark, "taken_ns.t", spark.range(3))


def test_trip_load_quarantines_bad_records(spark, tmp_dir):
    catalog.create_namespace(spark, "load_ns", os.path.join(tmp_dir, "ns2"))
    full = catalog.create_table(spark, "load_ns", "t", TRIP_SCHEMA)
    # made-up trips: two valid, one without trip_id, one with a bad flag
    batch = spark.createDataFrame(
        [(1, 10, 1.0, 5.0, "Y"), (1, None, 1.0, 5.0, "N"), (2, 11, 0.0, -3.0, "x"), (2, 12, None, None, None)],
        TRIP_SCHEMA,
    )
    q = os.path.join(tmp_dir, "q")
    counts = catalog.load_trips(spark, full, batch, q)
    assert counts == {"accepted": 2, "rejected": 2}
    assert sorted(r.trip_id for r in spark.table(full).collect()) == [10, 12]
    problems = sorted(tuple(r.problems) for r in spark.read.parquet(q).collect())
    assert problems == [("bad_store_and_fwd_flag",), ("trip_id_missing",)]


def test_append_rejects_other_schema(spark, tmp_dir):
    root = os.path.join(tmp_dir, "t")
    versioned.append(spark, root, spark.range(3))
    with pytest.raises(versioned.SchemaMismatch):
        versioned.append(spark, root, spark.range(3).selectExpr("cast(id as int) as id"))
    assert versioned.read_version(spark, root).count() == 3


def test_update_leaves_null_condition_rows(spark, tmp_dir):
    root = os.path.join(tmp_dir, "u")
    versioned.append(spark, root, spark.createDataFrame([(1, 2), (2, None), (3, 4)], "a bigint, b bigint"))
    versioned.update(spark, root, "b > 2", {"a": "a * 10", "b": "a"})
    assert sorted(versioned.read_version(spark, root).collect()) == sorted(
        [(1, 2), (2, None), (30, 3)]
    )
    assert versioned.history(spark, root).first().operation == "UPDATE"


def test_repeated_merges_restrict_the_join_to_the_batch_range(spark, tmp_dir):
    # made-up keyed rows: (k, t) keys, v values, w the preference
    root = os.path.join(tmp_dir, "m")
    schema = "k string, t bigint, v double, w double"
    versioned.append(spark, root, spark.createDataFrame(
        [("a", 1, 1.0, 1.0), ("a", 1, 2.0, 0.5), ("a", 2, 3.0, 1.0), ("b", 5, 4.0, 1.0), ("b", 9, 5.0, 1.0)], schema))
    v1, ins, upd = versioned.merge_by_key(
        spark, root, spark.createDataFrame([("a", 2, 30.0, 2.0), ("c", 3, 6.0, 1.0)], schema), ["k", "t"], ["w"], "t")
    assert (ins, upd) == (1, 1)
    # the table is now unique on (k, t): the next merge joins only t in [5, 6]
    v2, ins, upd = versioned.merge_by_key(
        spark, root, spark.createDataFrame([("b", 5, 40.0, 2.0), ("b", 6, 7.0, 1.0)], schema), ["k", "t"], ["w"], "t")
    assert (ins, upd) == (1, 1)
    got = sorted(tuple(r) for r in versioned.read_version(spark, root).collect())
    assert got == [("a", 1, 1.0, 1.0), ("a", 2, 30.0, 2.0), ("b", 5, 40.0, 2.0), ("b", 6, 7.0, 1.0),
                   ("b", 9, 5.0, 1.0), ("c", 3, 6.0, 1.0)]
    history = versioned.history(spark, root).collect()
    assert history[0].operation == "MERGE" and history[0].operation_parameters["numTargetRowsUpdated"] == "1"


@pytest.mark.parametrize("rows", [1, 200_000])
def test_compaction_meets_its_bound_and_is_always_recorded(spark, tmp_dir, rows):
    # made-up rows: one append in a single file, large or small, then twenty tiny appends
    root = os.path.join(tmp_dir, "c")
    options = {"parquet.bloom.filter.enabled#id": "true"}
    versioned.append(spark, root, spark.range(rows).coalesce(1), writer_options=options)
    for i in range(20):
        versioned.append(spark, root, spark.range(i, i + 1))
    before = versioned.read_version(spark, root)
    target = 1 << 18
    total = versioned.data_bytes(spark, root)[0]
    assert versioned.compact(spark, root, target_file_bytes=target) == 21
    assert versioned.data_bytes(spark, root)[1] <= -(-total // target) + 1
    assert versioned.table_options(spark, root) == options
    after = versioned.read_version(spark, root)
    assert after.count() == rows + 20 and after.exceptAll(before).isEmpty()
    # nothing is left to merge: the files stay, the history still says that it ran
    paths = versioned.latest_entry(spark, root).data_paths
    assert versioned.compact(spark, root, target_file_bytes=target) == 22
    entry = versioned.latest_entry(spark, root)
    assert entry.operation == "OPTIMIZE" and entry.data_paths == paths


def test_merge_keeps_folders_outside_the_batch_range(spark, tmp_dir):
    # made-up keyed rows spread over three "days" of 100 seconds
    root = os.path.join(tmp_dir, "r")
    schema = "k string, t bigint, v double, w double"

    def rows(lo, hi):
        return [(f"x{i % 3}", i, float(i), 1.0) for i in range(lo, hi)]

    versioned.append(spark, root, spark.createDataFrame(rows(0, 300), schema))
    # the first merge de-duplicates the table and lays it out in one folder per bucket
    versioned.merge_by_key(spark, root, spark.createDataFrame(rows(0, 1), schema), ["k", "t"], ["w"], "t", range_bucket=100)
    entry = versioned.latest_entry(spark, root)
    assert len(entry.data_paths) == 3 and entry.operation_parameters["uniqueKeys"] == "k,t"
    batch = spark.createDataFrame([("x0", 150, -1.0, 5.0), ("new", 160, 7.0, 1.0)], schema)
    _, ins, upd = versioned.merge_by_key(spark, root, batch, ["k", "t"], ["w"], "t", range_bucket=100)
    assert (ins, upd) == (1, 1)
    entry = versioned.latest_entry(spark, root)
    assert entry.operation_parameters["numFoldersKept"] == "2" and len(entry.data_paths) == 3
    got = {(r.k, r.t): r.v for r in versioned.read_version(spark, root).collect()}
    assert len(got) == 301 and got[("x0", 150)] == -1.0 and got[("new", 160)] == 7.0 and got[("x1", 1)] == 1.0


def test_superseded_folders_are_listed_not_removed(spark, tmp_dir):
    root = os.path.join(tmp_dir, "s")
    versioned.append(spark, root, spark.range(5))
    versioned.append(spark, root, spark.range(5))
    versioned.compact(spark, root, target_file_bytes=1 << 20)
    old = versioned.superseded_folders(spark, root).collect()
    assert len(old) == 2 and {r.last_version for r in old} == {1}
    assert all(os.path.exists(r.path.replace("file:", "")) for r in old)
