import datetime as dt

import numpy as np
import pytest

from contrail.plans import correlation
from contrail.tables import versioned
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_most_correlated_matches_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(correlation.most_correlated_job(spark, base), base, correlation.MOST_CORRELATED_SQL)


@pytest.mark.parametrize("block", [2, 100])
def test_partners_are_the_same_in_any_blocks(spark, block):
    # made-up prices: two that move together, an exact copy, one that never moves, one with a short history
    rng = np.random.default_rng(5)
    moves = {name: rng.normal(0, 0.01, 60) for name in "abcd"}
    moves["b"] = moves["a"] + rng.normal(0, 0.001, 60)
    moves["copy"], moves["flat"], moves["short"] = moves["c"], np.zeros(60), moves["a"][:5]
    rows = [(t, dt.date(2020, 1, 1) + dt.timedelta(i), float(p)) for t, m in moves.items() for i, p in enumerate(100 * np.cumprod(1 + m))]
    quotes = spark.createDataFrame(rows + rows[:9], "ticker string, trade_date date, adj_close double")
    got = {r.ticker: r[1:] for r in correlation.most_correlated(quotes, 20, block).collect()}
    assert {t: r[0] for t, r in got.items() if t != "d"} == {"a": "b", "b": "a", "c": "copy", "copy": "c", "flat": None, "short": None}
    assert got["c"] == ("copy", 1.0, 59) and got["flat"] == (None, None, None) and len(got) == 7
    assert correlation.most_correlated(quotes.limit(0)).count() == 0


def test_version_diff_counts_copies(spark, tmp_dir):
    root, schema = tmp_dir + "/t", "id long, v double"
    first = [(1, 0.0), (2, float("nan")), (3, None), (4, 1.0), (4, 1.0)]
    second = [(1, -0.0), (2, float("nan")), (3, None), (4, 1.0), (5, None)]
    versioned.append(spark, root, spark.createDataFrame(first, schema))
    versioned.replace(spark, root, spark.createDataFrame(second, schema))
    changes = lambda old, new: sorted(r[:] for r in versioned.version_diff(spark, root, old, new).select("id", "old_copies", "new_copies").collect())
    assert changes(0, 1) == [(4, 2, 1), (5, 0, 1)] and changes(1, 0) == [(4, 1, 2), (5, 1, 0)] and changes(1, 1) == []
