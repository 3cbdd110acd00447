import pytest

from contrail.plans import basics
from tests.oracle import assert_same

UNORDERED = [
    "select_columns", "derive_column", "rename_column", "alias_expression", "sql_over_view", "filter_sql",
    "filter_compare", "filter_and", "filter_or", "filter_boolean", "filter_not_nan", "filter_prefix",
    "row_count", "group_mean", "group_multi_agg", "count_distinct", "distinct_values", "date_year",
    "format_number", "arithmetic", "trim_strings",
]
ORDERED = ["sort_ascending", "sort_descending", "top_k"]


@pytest.mark.parametrize("name", UNORDERED + ORDERED)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    job = getattr(basics, f"{name}_job")
    sql = getattr(basics, f"{name.upper()}_SQL")
    assert_same(job(spark, base), base, sql, ordered=name in ORDERED)


def test_limit_rows(spark, odd):
    assert basics.limit_rows_job(spark, odd).count() == 5


def test_rename_ignores_case(spark, sf0001):
    assert basics.rename_column_job(spark, sf0001).columns == ["name", "age_years"]


def test_top_k_is_not_a_full_sort(spark, sf001):
    plan = basics.top_k_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
