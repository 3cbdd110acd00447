"""Records with missing values (``account_gaps``): drop, fill and impute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.cleaning import drop_missing, fill_missing, impute_mean
from contrail.session import read_table


def gaps_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "account_gaps")


def dropna_any_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_missing(gaps_table(spark, base_dir), how="any")


def dropna_all_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_missing(gaps_table(spark, base_dir), how="all")


def dropna_threshold_job(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    return drop_missing(gaps_table(spark, base_dir), thresh=k)


def dropna_subset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_missing(gaps_table(spark, base_dir), subset=["sales"])


def fillna_string_job(spark: SparkSession, base_dir: str, value: str = "Fill Value") -> DataFrame:
    return fill_missing(gaps_table(spark, base_dir), value)


def fillna_numeric_job(spark: SparkSession, base_dir: str, value: float = 0) -> DataFrame:
    return fill_missing(gaps_table(spark, base_dir), value)


def fillna_subset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_missing(gaps_table(spark, base_dir), "NONAME", subset=["name"])


def impute_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return impute_mean(gaps_table(spark, base_dir), ["sales"])


# ------------------------------------------------ reference SQL (DuckDB dialect)

_PRESENT = "(sales IS NOT NULL AND NOT isnan(sales))"

DROPNA_ANY_SQL = f"SELECT * FROM account_gaps WHERE id IS NOT NULL AND name IS NOT NULL AND {_PRESENT}"
DROPNA_ALL_SQL = f"SELECT * FROM account_gaps WHERE id IS NOT NULL OR name IS NOT NULL OR {_PRESENT}"
DROPNA_THRESHOLD_SQL = f"""
SELECT * FROM account_gaps
WHERE (id IS NOT NULL)::INT + (name IS NOT NULL)::INT + ({_PRESENT})::INT >= 2
"""
DROPNA_SUBSET_SQL = f"SELECT * FROM account_gaps WHERE {_PRESENT}"
FILLNA_STRING_SQL = """
SELECT coalesce(id, 'Fill Value') AS id, coalesce(name, 'Fill Value') AS name, sales FROM account_gaps
"""
FILLNA_NUMERIC_SQL = f"""
SELECT id, name, CASE WHEN {_PRESENT} THEN sales ELSE 0.0 END AS sales FROM account_gaps
"""
FILLNA_SUBSET_SQL = "SELECT id, coalesce(name, 'NONAME') AS name, sales FROM account_gaps"
IMPUTE_MEAN_SQL = f"""
SELECT id, name,
       CASE WHEN {_PRESENT} THEN sales
            ELSE coalesce((SELECT avg(sales) FROM account_gaps WHERE {_PRESENT}), sales) END AS sales
FROM account_gaps
"""
