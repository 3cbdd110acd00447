"""People with ages (``persons``): SQL over a view, derived columns and per-column statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.grouping import describe_columns
from contrail.session import read_table


def persons_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "persons")


def people_older_than(people: DataFrame, age: int = 29, view: str = "people") -> DataFrame:
    """People older than ``age``, selected in SQL over a temporary view named ``view``.

    The age is bound as a parameter, not pasted into the text.
    """
    people.createOrReplaceTempView(view)
    return people.sparkSession.sql(
        "SELECT age, name FROM IDENTIFIER(:view) WHERE age > :age", args={"view": view, "age": age}
    )


def double_age(people: DataFrame) -> DataFrame:
    """Adds ``newage``, twice the age, as a 64-bit integer."""
    return people.select("age", "name", (F.col("age") * 2).cast("bigint").alias("newage"))


def describe_people(people: DataFrame) -> DataFrame:
    return describe_columns(people.select("age", "name"))


# ------------------------------------------------------------- (spark, dir) jobs


def people_over_29_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return people_older_than(persons_table(spark, base_dir), 29)


def people_double_age_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return double_age(persons_table(spark, base_dir))


def describe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe_people(persons_table(spark, base_dir))


# ------------------------------------------------ reference SQL (DuckDB dialect)

PEOPLE_OVER_29_SQL = "SELECT age, name FROM persons WHERE age > 29"
PEOPLE_DOUBLE_AGE_SQL = "SELECT age, name, age * 2 AS newage FROM persons"
DESCRIBE_SQL = """
SELECT 'age' AS column_name, count(age) AS non_null, avg(age) AS mean, stddev_samp(age) AS stddev,
       CAST(min(age) AS VARCHAR) AS min_value, CAST(max(age) AS VARCHAR) AS max_value FROM persons
UNION ALL
SELECT 'name', count(name), NULL, NULL, min(name), max(name) FROM persons
"""
