"""Ranks, quantiles and risk figures that work on parts of a group: the parts must not show in the result."""

import math
import random

import pytest

from contrail.operators.quantiles import exact_quantiles
from contrail.operators.ranking import with_rank
from contrail.plans import quotes, sales
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ranking_and_risk_match_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(sales.person_ranking_job(spark, base), base, sales.PERSON_RANKING_SQL)
    assert_same(quotes.ticker_risk_job(spark, base), base, quotes.TICKER_RISK_SQL)


@pytest.mark.parametrize("width", [1, 7, 1 << 20])
def test_rank_of_one_large_group_in_ranges(spark, width):
    rng = random.Random(1)
    rows = [("big", i, rng.choice([0, 5, -3, rng.randrange(-200, 200)])) for i in range(3000)] + [("small", 0, 1), ("small", 1, 1)]
    got = with_rank(spark.createDataFrame(rows, "g string, id long, v long"), "g", "v", width).collect()
    assert len(got) == len(rows)
    values = sorted((r[2] for r in rows[:3000]), reverse=True)
    assert all(r.rank == (values.index(r.v) + 1 if r.g == "big" else 1) for r in got)


def test_one_company_with_nearly_all_rows_is_spread_over_tasks(spark):
    people = spark.range(20_000).selectExpr("'ONE' AS company", "concat('p', id) AS person", "CAST(id % 5000 AS DOUBLE) * 100 AS sales")
    ranked = with_rank(people.selectExpr("company", "person", "CAST(sales * 100 AS BIGINT) AS cents"), "company", "cents")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = ranked.hint("merge").rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == 20_000 and max(sizes) < 8_000


def test_names_and_totals_that_cancel_out(spark):
    rows = [("A", " Ann ", 0.1), ("A", "ANN", 0.2), ("A", "bob", -0.3), ("A", "  ", 5.0), ("A", None, 5.0), ("A", "cy", None), ("A", "cy", math.nan), ("B", "ÅSA", 2.0)]
    got = {(r.company, r.person): r[2:] for r in sales.person_ranking(spark.createDataFrame(rows, "company string, person string, sales double")).collect()}
    assert got == {("A", "ann"): (0.3, 1, None), ("A", "bob"): (-0.3, 2, None), ("B", "åsa"): (2.0, 1, 1.0)}


def test_risk_is_the_same_wherever_histories_are_cut(spark, sf0001):
    daily = quotes.quotes_table(spark, sf0001)
    results = [{r.ticker: r[1:] for r in quotes.ticker_risk(daily, days).collect()} for days in (1, 9, 366, 10**6)]
    for other in results[1:]:
        assert other.keys() == results[0].keys()
        for ticker, row in other.items():
            assert all(a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(row, results[0][ticker], strict=True))


@pytest.mark.parametrize("bins", [16, 1024])
def test_quantiles_equal_a_full_sort(spark, bins):
    rng = random.Random(3)
    groups = {
        "spread": [rng.uniform(-1e6, 1e6) for _ in range(997)],
        "ties": [rng.choice([-1.5, 0.0, 0.0, 2.25]) for _ in range(500)],
        "one": [4.0],
        "ends": [-math.inf, math.inf, 1.0, 1.0 + 2**-50, -1e308, 1e308],
    }
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    got = {(r.g, r.percent): (r.rows, r.v) for r in exact_quantiles(rows, "g", "v", (1, 50, 99, 100), bins).collect()}
    assert got == {(g, p): (len(vs), sorted(vs)[max(1, -(-len(vs) * p // 100)) - 1]) for g, vs in groups.items() for p in (1, 50, 99, 100)}
    assert exact_quantiles(rows.limit(0), "g", "v", (50,)).count() == 0
