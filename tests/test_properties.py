"""Property tests on generated rows: imputation keeps the mean, appends add
rows, compaction keeps the multiset, bucketed neighbours equal a plain window."""

import math
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail.operators.cleaning import impute_mean
from contrail.operators.sequences import with_neighbours
from contrail.tables import versioned

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

values = st.lists(
    st.one_of(st.none(), st.just(float("nan")), st.integers(-1000, 1000).map(lambda x: x / 8)),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(values)
def test_imputation_keeps_the_mean(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id int, sales double")
    present = [x for x in xs if x is not None and not math.isnan(x)]
    out = [r.sales for r in impute_mean(df, ["sales"]).collect()]
    if present:
        mean = sum(present) / len(present)
        assert all(v is not None and not math.isnan(v) for v in out)
        assert math.isclose(sum(out) / len(out), mean, rel_tol=1e-9, abs_tol=1e-9)
    else:
        assert all(v is None or math.isnan(v) for v in out)


@SETTINGS
@given(st.lists(st.lists(st.integers(0, 50), max_size=20), min_size=1, max_size=4))
def test_appends_add_rows_and_compaction_keeps_them(spark, tmp_dir, batches):
    root = os.path.join(tmp_dir, uuid.uuid4().hex)
    expected = []
    for batch in batches:
        versioned.append(spark, root, spark.createDataFrame([(x,) for x in batch], "x bigint"))
        expected += batch
        assert versioned.read_version(spark, root).count() == len(expected)
    versioned.compact(spark, root, target_file_bytes=1 << 20)
    assert sorted(r.x for r in versioned.read_version(spark, root).collect()) == sorted(expected)


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 400)), min_size=1, max_size=60, unique=True),
    st.integers(1, 50),
)
def test_bucketed_neighbours_equal_a_plain_window(spark, rows, bucket):
    df = spark.createDataFrame(rows, "k string, t bigint").withColumn("v", F.col("t") * 2)
    w = Window.partitionBy("k").orderBy("t")
    expected = df.select(
        "k", "t", F.lag("t").over(w).alias("prev_t"), F.lead("v").over(w).alias("next_v")
    ).collect()
    got = with_neighbours(df, "k", "t", ["v"], bucket=bucket).select("k", "t", "prev_t", "next_v").collect()
    assert sorted(got) == sorted(expected)
