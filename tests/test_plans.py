"""Physical plans: pruned reads, pushed filters, partial aggregation and top-k."""

from contrail.plans import accounts, basics, flights, quotes


def plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()  # settle the adaptive plan
    return df._jdf.queryExecution().executedPlan().toString()


def test_climb_summary_reads_three_columns_and_aggregates_partially(spark, sf001):
    p = plan(flights.climb_summary_job(spark, sf001))
    assert "ReadSchema: struct<velocity:double,vertrate:double,callsign:string>" in p
    assert "partial_max" in p and "partial_avg" in p


def test_top_k_plans(spark, sf001):
    assert "TakeOrderedAndProject" in plan(flights.rapid_vertical_callsigns_job(spark, sf001))
    climbers = plan(flights.fastest_climbers_job(spark, sf001))
    assert "TakeOrderedAndProject" in climbers
    # the ranking window sits above the top-k, so it sees at most ten rows
    assert climbers.index("Window") < climbers.index("TakeOrderedAndProject")


def test_pushed_filters(spark, sf001):
    assert "StringStartsWith(callsign,QXA)" in plan(basics.filter_prefix_job(spark, sf001))
    assert "LessThan(volume,1000000)" in plan(basics.filter_compare_job(spark, sf001))
    emergency = plan(flights.emergency_squawk_states_job(spark, sf001))
    assert "In(squawk, [7500,7600,7700])" in emergency or "In(squawk" in emergency


def test_mean_imputation_is_a_scalar_subquery(spark, sf001):
    p = plan(accounts.impute_mean_job(spark, sf001))
    assert "Subquery" in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_census_is_one_aggregation(spark, sf001):
    p = plan(flights.callsign_census_job(spark, sf001))
    assert "Sort " not in p and "SortMergeJoin" not in p


def test_yearly_average_sorts_numbers_not_text(spark, sf001):
    df = quotes.yearly_average_close_job(spark, sf001)
    years = [r.year for r in df.collect()]
    assert years == sorted(years)
