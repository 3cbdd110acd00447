import math

import pytest

from contrail.operators.cleaning import impute_mean
from contrail.plans import accounts, people, quotes, sales, taxi
from tests.oracle import assert_same

CASES = [
    ("group_sum", sales.group_sum_job, sales.GROUP_SUM_SQL),
    ("group_max", sales.group_max_job, sales.GROUP_MAX_SQL),
    ("global_agg_by_name", sales.global_agg_by_name_job, sales.GLOBAL_AGG_BY_NAME_SQL),
    ("group_agg_by_name", sales.group_agg_by_name_job, sales.GROUP_AGG_BY_NAME_SQL),
    ("group_min_count", sales.group_min_count_job, sales.GROUP_MIN_COUNT_SQL),
    ("company_sales_summary", sales.company_sales_summary_job, sales.COMPANY_SALES_SUMMARY_SQL),
    ("global_mean", sales.global_mean_job, sales.GLOBAL_MEAN_SQL),
    ("sample_stddev", sales.sample_stddev_job, sales.SAMPLE_STDDEV_SQL),
    ("price_filters", quotes.price_filters_job, quotes.PRICE_FILTERS_SQL),
    ("lookup_equal", quotes.lookup_equal_job, quotes.LOOKUP_EQUAL_SQL),
    ("ticker_yearly_average_close", quotes.ticker_yearly_average_close_job, quotes.TICKER_YEARLY_AVERAGE_CLOSE_SQL),
    ("date_day_of_month", quotes.date_day_of_month_job, quotes.DATE_DAY_OF_MONTH_SQL),
    ("monthly_quote_summary", quotes.monthly_quote_summary_job, quotes.MONTHLY_QUOTE_SUMMARY_SQL),
    ("people_over_29", people.people_over_29_job, people.PEOPLE_OVER_29_SQL),
    ("people_double_age", people.people_double_age_job, people.PEOPLE_DOUBLE_AGE_SQL),
    ("describe", people.describe_job, people.DESCRIBE_SQL),
    ("dropna_any", accounts.dropna_any_job, accounts.DROPNA_ANY_SQL),
    ("dropna_all", accounts.dropna_all_job, accounts.DROPNA_ALL_SQL),
    ("dropna_threshold", accounts.dropna_threshold_job, accounts.DROPNA_THRESHOLD_SQL),
    ("dropna_subset", accounts.dropna_subset_job, accounts.DROPNA_SUBSET_SQL),
    ("fillna_string", accounts.fillna_string_job, accounts.FILLNA_STRING_SQL),
    ("fillna_numeric", accounts.fillna_numeric_job, accounts.FILLNA_NUMERIC_SQL),
    ("fillna_subset", accounts.fillna_subset_job, accounts.FILLNA_SUBSET_SQL),
    ("impute_mean", accounts.impute_mean_job, accounts.IMPUTE_MEAN_SQL),
    ("drop_column", taxi.drop_column_job, taxi.DROP_COLUMN_SQL),
    ("taxi_vendor_summary", taxi.taxi_vendor_summary_job, taxi.TAXI_VENDOR_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_yearly_average_close_in_year_order(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(quotes.yearly_average_close_job(spark, base), base, quotes.YEARLY_AVERAGE_CLOSE_SQL, ordered=True)


def test_format_rounds_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (1234567.125,), (2.675,)], "x double")
    from contrail.functions import two_decimals

    assert [r[0] for r in df.select(two_decimals("x")).collect()] == ["0.12", "1.00", "1,234,567.12", "2.67"]


def test_reports_of_sales_and_prices(spark, sf001):
    rep = sales.company_summary_reported(sales.sales_table(spark, sf001))
    rows = rep.rows.collect()
    figs = rep.figures()
    overview = sales.sales_overview(sales.sales_table(spark, sf001)).first()
    assert figs["companies"] == len(rows) == overview.companies
    assert math.isclose(figs["total_sales"], overview.total_sales)
    assert figs["max_sales"] == overview.max_sales
    assert figs["stddev_text"] == overview.stddev_text
    pf = quotes.price_filters(quotes.quotes_table(spark, sf001))
    pf.rows.collect()
    assert pf.figures()["table_rows"] == quotes.quotes_table(spark, sf001).count()
    assert pf.figures()["table_columns"] == 8


def test_impute_mean_keeps_the_mean_and_leaves_empty_columns(spark):
    # made-up rows: one NaN, one null, two values
    df = spark.createDataFrame(
        [("a", 1.0, None), ("b", float("nan"), None), ("c", None, None), ("d", 3.0, None)],
        "id string, sales double, empty double",
    )
    out = impute_mean(df, ["sales", "empty"]).orderBy("id").collect()
    assert [r.sales for r in out] == [1.0, 2.0, 2.0, 3.0]
    assert all(r.empty is None for r in out)


def test_describe_on_empty_and_single_rows(spark):
    one = spark.createDataFrame([(30, "x")], "age bigint, name string")
    row = people.describe_people(one).where("column_name = 'age'").first()
    assert row.non_null == 1 and row.mean == 30.0 and row.stddev is None
    empty = spark.createDataFrame([], "age bigint, name string")
    rows = people.describe_people(empty).collect()
    assert [r.non_null for r in rows] == [0, 0] and rows[0].min_value is None


def test_drop_column_ignores_case_and_unknown_names(spark, sf0001):
    trips = taxi.trips_table(spark, sf0001)
    assert taxi.drop_column(trips, "STORE_AND_FWD_FLAG").columns == [
        "vendor_id",
        "trip_id",
        "trip_distance",
        "fare_amount",
    ]
    assert taxi.drop_column(trips, "no_such_column").columns == trips.columns


def test_monthly_summary_shuffles_once(spark, sf001):
    plan = quotes.monthly_quote_summary_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
