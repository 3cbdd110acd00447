"""Sales by company and sales person (``rep_results``).

Companies are few and heavily skewed, so every grouping here relies on partial
aggregation: each task reduces its rows to one per company before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import is_present, strip_text, two_decimals
from contrail.operators.grouping import (
    global_aggregates,
    group_aggregate_by_name,
    group_measures,
)
from contrail.operators.ranking import with_rank
from contrail.reporting import Reported
from contrail.session import read_table


def sales_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rep_results")


def company_summary(sales: DataFrame) -> DataFrame:
    """Per company: mean, total and largest sale, and all its rows."""
    return sales.groupBy("company").agg(
        F.avg("sales").alias("mean_sales"),
        F.sum("sales").alias("sum_sales"),
        F.max("sales").alias("max_sales"),
        F.count(F.lit(1)).alias("rows"),
    )


def sales_overview(sales: DataFrame) -> DataFrame:
    """Table-wide figures: total, largest, mean, distinct companies and the stddev as text."""
    return sales.agg(
        F.sum("sales").alias("total_sales"),
        F.max("sales").alias("max_sales"),
        F.avg("sales").alias("mean_sales"),
        F.count_distinct("company").alias("companies"),
        two_decimals(F.stddev_samp("sales")).alias("stddev_text"),
    )


def person_ranking(sales: DataFrame) -> DataFrame:
    """Each person's total, rank and share within the company.

    White space around a name and the case of its letters don't matter. Rows without a name or amount are left out.
    Totals are rounded to cents before they are ranked, so equal ones share a rank; ``share`` is null if the company's total is 0.
    """
    named = sales.select("company", F.lower(strip_text("person")).alias("person"), "sales").where(F.col("person").isNotNull() & is_present("sales"))
    totals = named.groupBy("company", "person").agg(F.round(F.sum("sales"), 2).alias("total_sales"))
    ranked = with_rank(totals.withColumn("cents", F.round(F.col("total_sales") * 100).cast("bigint")), "company", "cents")
    # summed in cents, so amounts that cancel out give exactly 0
    companies = totals.groupBy("company").agg(F.sum(F.round(F.col("total_sales") * 100).cast("decimal(38,0)")).alias("company_cents"))
    share = F.when(F.col("company_cents") != 0, F.col("total_sales") / (F.col("company_cents").cast("double") / 100))
    return ranked.join(companies, "company").select("company", "person", "total_sales", "rank", share.alias("share"))


def company_summary_reported(sales: DataFrame) -> Reported:
    """Per-company rows, with the table-wide figures observed in the same pass.

    The number of companies is the number of output rows, so it needs no
    distinct count of its own.
    """
    obs = Observation("sales_overview")
    observed = sales.observe(
        obs,
        F.sum("sales").alias("total_sales"),
        F.max("sales").alias("max_sales"),
        F.avg("sales").alias("mean_sales"),
        two_decimals(F.stddev_samp("sales")).alias("stddev_text"),
    )
    per_company = company_summary(observed)
    counted = Observation("companies")
    rows = per_company.observe(counted, F.count(F.lit(1)).alias("companies"))
    return Reported(rows, [obs, counted])


def sample_stddev(sales: DataFrame) -> DataFrame:
    """Sample standard deviation (n-1) of sales, and as two-decimal text."""
    return sales.agg(F.stddev_samp("sales").alias("std")).select("std", two_decimals("std").alias("std_text"))


def global_mean(sales: DataFrame) -> DataFrame:
    return sales.agg(F.avg("sales").alias("average_sales"))


def group_min_count(sales: DataFrame) -> DataFrame:
    return sales.groupBy("company").agg(
        F.min("sales").alias("min_sales"), F.count("sales").alias("sales_count")
    )


# ------------------------------------------------------------- (spark, dir) jobs


def group_sum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_measures(sales_table(spark, base_dir), ["company"], "sum")


def group_max_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_measures(sales_table(spark, base_dir), ["company"], "max")


def global_agg_by_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return global_aggregates(sales_table(spark, base_dir), "sales", ["sum", "max"])


def group_agg_by_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_aggregate_by_name(sales_table(spark, base_dir), ["company"], {"sales": "max"})


def group_min_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_min_count(sales_table(spark, base_dir))


def person_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return person_ranking(sales_table(spark, base_dir))


def company_sales_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return company_summary_reported(sales_table(spark, base_dir)).rows


def global_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return global_mean(sales_table(spark, base_dir))


def sample_stddev_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_stddev(sales_table(spark, base_dir))


# ------------------------------------------------ reference SQL (DuckDB dialect)

GROUP_SUM_SQL = "SELECT company, sum(sales) AS sum_sales FROM rep_results GROUP BY company"
GROUP_MAX_SQL = "SELECT company, max(sales) AS max_sales FROM rep_results GROUP BY company"
GLOBAL_AGG_BY_NAME_SQL = """
SELECT 'sum' AS aggregate, sum(sales) AS value FROM rep_results
UNION ALL SELECT 'max', max(sales) FROM rep_results
"""
GROUP_AGG_BY_NAME_SQL = "SELECT company, max(sales) AS value FROM rep_results GROUP BY company"
GROUP_MIN_COUNT_SQL = """
SELECT company, min(sales) AS min_sales, count(sales) AS sales_count FROM rep_results GROUP BY company
"""
COMPANY_SALES_SUMMARY_SQL = """
SELECT company, avg(sales) AS mean_sales, sum(sales) AS sum_sales, max(sales) AS max_sales,
       count(*) AS rows
FROM rep_results GROUP BY company
"""
GLOBAL_MEAN_SQL = "SELECT avg(sales) AS average_sales FROM rep_results"
SAMPLE_STDDEV_SQL = """
SELECT stddev_samp(sales) AS std, format('{:,.2f}', stddev_samp(sales)) AS std_text FROM rep_results
"""
PERSON_RANKING_SQL = """
WITH named AS (SELECT company, lower(regexp_replace(person, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS person, sales FROM rep_results),
     totals AS (SELECT company, person, round(sum(sales), 2) AS total_sales FROM named
                WHERE person != '' AND NOT isnan(sales) GROUP BY ALL)
SELECT company, person, total_sales, rank() OVER (PARTITION BY company ORDER BY total_sales DESC) AS rank,
       total_sales / nullif(round(sum(total_sales) OVER (PARTITION BY company), 2), 0) AS share
FROM totals
"""
