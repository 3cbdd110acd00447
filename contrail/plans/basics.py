"""Everyday DataFrame operations over the stored tables: projections, filters,
sorts, limits, single aggregates and scalar functions.

Most of these are one Spark call, used directly: Catalyst pushes the filters
and column selections into the Parquet scan, and sorts followed by a limit
become a top-k (``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import is_present, strip_text, two_decimals
from contrail.operators.grouping import group_measures
from contrail.session import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# ---------------------------------------------------------------- projections


def select_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep several columns of the quotes."""
    return _t(spark, base_dir, "daily_quotes").select("ticker", "trade_date", "close_price")


def derive_column_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add computed columns: the day's price range and the calendar year."""
    return _t(spark, base_dir, "daily_quotes").withColumns(
        {"daily_range": F.col("high_price") - F.col("low_price"), "year": F.year("trade_date")}
    ).select("ticker", "trade_date", "daily_range", "year")


def rename_column_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rename ``AGE`` (matched without regard to case) to ``age_years``; unknown names change nothing."""
    return _t(spark, base_dir, "persons").withColumnRenamed("AGE", "age_years").withColumnRenamed(
        "no_such_column", "x"
    )


def alias_expression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qualify the relation and name every computed column."""
    r = _t(spark, base_dir, "rep_results").alias("r")
    return r.groupBy(F.col("r.company").alias("company")).agg(
        F.avg("r.sales").alias("average_sales"), F.count(F.lit(1)).alias("rows")
    )


# -------------------------------------------------------------------- filters


def sql_over_view(df: DataFrame, view: str, statement: str, **params) -> DataFrame:
    """Name a frame as a temporary view and run parameterised SQL over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(statement, args=params)


def sql_over_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sql_over_view(
        _t(spark, base_dir, "daily_quotes"),
        "quotes",
        "SELECT ticker, trade_date, close_price FROM quotes WHERE close_price > :price",
        price=1000.0,
    )


def filter_sql_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A SQL predicate given as text: days that closed below 500."""
    return _t(spark, base_dir, "daily_quotes").where("close_price < 500").select(
        "trade_date", "open_price", "close_price"
    )


def filter_compare_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "daily_quotes").where(F.col("volume") < 1_000_000)


def filter_and_job(spark: SparkSession, base_dir: str) -> DataFrame:
    q = _t(spark, base_dir, "daily_quotes")
    return q.where((F.col("close_price") < 200) & (F.col("open_price") > 200))


def filter_or_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """States with an alert or an identification flag."""
    return _t(spark, base_dir, "state_vectors").where(
        (F.col("alert") == F.lit(True)) | (F.col("spi") == F.lit(True))
    ).select("icao24", "time", "alert", "spi")


def filter_boolean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airborne states: ``onground IS FALSE``, so a null flag matches neither side."""
    return _t(spark, base_dir, "state_vectors").where(F.col("onground").eqNullSafe(False)).select(
        "icao24", "time", "onground"
    )


def filter_not_nan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """States with a vertical rate that is neither null nor NaN."""
    return _t(spark, base_dir, "state_vectors").where(is_present("vertrate")).select("icao24", "time", "vertrate")


def filter_prefix_job(spark: SparkSession, base_dir: str, prefix: str = "QXA") -> DataFrame:
    """Callsigns starting with a literal, case-sensitive prefix (pushed to the scan)."""
    return _t(spark, base_dir, "state_vectors").where(F.col("callsign").startswith(F.lit(prefix))).select(
        "icao24", "time", "callsign"
    )


# ----------------------------------------------------------------- aggregates


def row_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "daily_quotes").agg(F.count(F.lit(1)).alias("rows"))


def group_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of every numeric measure per company (the key itself is never averaged)."""
    return group_measures(_t(spark, base_dir, "rep_results"), ["company"], "avg")


def group_multi_agg_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "rep_results").groupBy("company").agg(
        F.max("sales").alias("max_sales"), F.avg("sales").alias("avg_sales"), F.count("sales").alias("sales_count")
    )


def count_distinct_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct counts of non-null values."""
    r = _t(spark, base_dir, "rep_results")
    return r.agg(
        F.count_distinct("company").alias("companies"), F.count_distinct("person").alias("persons")
    )


def distinct_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stored callsigns; null survives as one row."""
    return _t(spark, base_dir, "state_vectors").select("callsign").distinct()


# ---------------------------------------------------------- sorts and limits

def _sales_order(descending: bool) -> list:
    first = F.col("sales").desc_nulls_last() if descending else F.col("sales").asc_nulls_first()
    return [first, F.col("person").asc_nulls_first(), F.col("company").asc_nulls_first()]


def sort_ascending_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sales, smallest first, nulls first (a distributed range-partitioned sort)."""
    return _t(spark, base_dir, "rep_results").orderBy(*_sales_order(False))


def sort_descending_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "rep_results").orderBy(*_sales_order(True))


def limit_rows_job(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` states."""
    return _t(spark, base_dir, "state_vectors").limit(n)


def top_k_job(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` largest sales with a unique tie-break (a top-k, not a full sort)."""
    return _t(spark, base_dir, "rep_results").where(F.col("sales").isNotNull()).orderBy(*_sales_order(True)).limit(k)


# ----------------------------------------------------------- scalar functions


def date_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "daily_quotes").select("ticker", "trade_date", F.year("trade_date").alias("year"))


def format_number_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales per company as text with thousands separators and two decimals."""
    return _t(spark, base_dir, "rep_results").groupBy("company").agg(
        two_decimals(F.sum("sales")).alias("total_sales_text")
    )


def arithmetic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column arithmetic: fare doubled, fare per mile where the distance is positive, id parity."""
    t = _t(spark, base_dir, "taxi_rides")
    return t.select(
        "trip_id",
        (F.col("fare_amount") * 2).alias("double_fare"),
        F.when(F.col("trip_distance") > 0, F.col("fare_amount") / F.col("trip_distance")).alias("fare_per_mile"),
        (F.col("trip_id") % 2).alias("trip_parity"),
    )


def trim_strings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strip surrounding white space from the text columns; text that becomes empty is null."""
    r = _t(spark, base_dir, "rep_results")
    return r.select(strip_text("company").alias("company"), strip_text("person").alias("person"), "sales")


# ------------------------------------------------ reference SQL (DuckDB dialect)

_STRIP = "nullif(regexp_replace({c}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'), '')"

SELECT_COLUMNS_SQL = "SELECT ticker, trade_date, close_price FROM daily_quotes"
DERIVE_COLUMN_SQL = """
SELECT ticker, trade_date, high_price - low_price AS daily_range, CAST(year(trade_date) AS INTEGER) AS year
FROM daily_quotes
"""
RENAME_COLUMN_SQL = "SELECT name, age AS age_years FROM persons"
ALIAS_EXPRESSION_SQL = "SELECT company, avg(sales) AS average_sales, count(*) AS rows FROM rep_results GROUP BY company"
SQL_OVER_VIEW_SQL = "SELECT ticker, trade_date, close_price FROM daily_quotes WHERE close_price > 1000"
FILTER_SQL_SQL = "SELECT trade_date, open_price, close_price FROM daily_quotes WHERE close_price < 500"
FILTER_COMPARE_SQL = "SELECT * FROM daily_quotes WHERE volume < 1000000"
FILTER_AND_SQL = "SELECT * FROM daily_quotes WHERE close_price < 200 AND open_price > 200"
FILTER_OR_SQL = "SELECT icao24, time, alert, spi FROM state_vectors WHERE alert OR spi"
FILTER_BOOLEAN_SQL = "SELECT icao24, time, onground FROM state_vectors WHERE onground IS FALSE"
FILTER_NOT_NAN_SQL = "SELECT icao24, time, vertrate FROM state_vectors WHERE vertrate IS NOT NULL AND NOT isnan(vertrate)"
FILTER_PREFIX_SQL = "SELECT icao24, time, callsign FROM state_vectors WHERE starts_with(callsign, 'QXA')"
ROW_COUNT_SQL = "SELECT count(*) AS rows FROM daily_quotes"
GROUP_MEAN_SQL = "SELECT company, avg(sales) AS avg_sales FROM rep_results GROUP BY company"
GROUP_MULTI_AGG_SQL = """
SELECT company, max(sales) AS max_sales, avg(sales) AS avg_sales, count(sales) AS sales_count
FROM rep_results GROUP BY company
"""
COUNT_DISTINCT_SQL = "SELECT count(DISTINCT company) AS companies, count(DISTINCT person) AS persons FROM rep_results"
DISTINCT_VALUES_SQL = "SELECT DISTINCT callsign FROM state_vectors"
SORT_ASCENDING_SQL = "SELECT * FROM rep_results ORDER BY sales ASC NULLS FIRST, person ASC NULLS FIRST, company ASC NULLS FIRST"
SORT_DESCENDING_SQL = "SELECT * FROM rep_results ORDER BY sales DESC NULLS LAST, person ASC NULLS FIRST, company ASC NULLS FIRST"
TOP_K_SQL = """
SELECT * FROM rep_results WHERE sales IS NOT NULL
ORDER BY sales DESC NULLS LAST, person ASC NULLS FIRST, company ASC NULLS FIRST LIMIT 5
"""
DATE_YEAR_SQL = "SELECT ticker, trade_date, CAST(year(trade_date) AS INTEGER) AS year FROM daily_quotes"
FORMAT_NUMBER_SQL = "SELECT company, format('{:,.2f}', sum(sales)) AS total_sales_text FROM rep_results GROUP BY company"
ARITHMETIC_SQL = """
SELECT trip_id, fare_amount * 2 AS double_fare,
       CASE WHEN trip_distance > 0 THEN fare_amount / CAST(trip_distance AS DOUBLE) END AS fare_per_mile,
       trip_id % 2 AS trip_parity
FROM taxi_rides
"""
TRIM_STRINGS_SQL = f"""
SELECT {_STRIP.format(c='company')} AS company, {_STRIP.format(c='person')} AS person, sales FROM rep_results
"""
