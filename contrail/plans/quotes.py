"""Daily stock quotes (``daily_quotes``): filters, lookups and calendar summaries.

Groups here are bounded (a ticker has at most ~23 trading days a month and
~252 a year), so per-group work never concentrates on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.columns import is_present, two_decimals
from contrail.reporting import Reported
from contrail.session import read_table

QUOTE_COLUMNS = [
    "ticker",
    "trade_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "adj_close",
]


def quotes_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_quotes")


def price_filters(quotes: DataFrame, close_below: float = 200.0, open_above: float = 200.0) -> Reported:
    """Days that closed below one price after opening above another, with the table's dimensions.

    The row count comes from the file footers, so the filters can still be pushed into the scan.
    """
    rows = quotes.where((F.col("close_price") < close_below) & (F.col("open_price") > open_above))
    return Reported(rows, [], {"table_rows": quotes.count(), "table_columns": len(quotes.columns)})


def closes_below(quotes: DataFrame, price: float = 500.0) -> DataFrame:
    """trade_date, open and close of the days that closed below ``price``."""
    return quotes.where(F.col("close_price") < price).select("trade_date", "open_price", "close_price")


def lookup_equal(quotes: DataFrame, low_price: float = 197.16) -> DataFrame:
    """Ticker, day and volume of the days whose low equals ``low_price`` exactly."""
    return quotes.where(F.col("low_price") == F.lit(float(low_price))).select("ticker", "trade_date", "volume")


def yearly_average_close(quotes: DataFrame) -> DataFrame:
    """Mean close per year as two-decimal text, in year order (sorted on the number)."""
    return (
        quotes.groupBy(F.year("trade_date").alias("year"))
        .agg(F.avg("close_price").alias("avg_close"))
        .orderBy("year")
        .select("year", two_decimals("avg_close").alias("average_closing_price"))
    )


def ticker_yearly_average_close(quotes: DataFrame) -> DataFrame:
    return (
        quotes.groupBy("ticker", F.year("trade_date").alias("year"))
        .agg(F.avg("close_price").alias("avg_close"))
        .withColumn("avg_close_text", two_decimals("avg_close"))
    )


def day_of_month(quotes: DataFrame) -> DataFrame:
    return quotes.select("ticker", "trade_date", F.dayofmonth("trade_date").alias("day_of_month"))


def monthly_quote_summary(quotes: DataFrame) -> DataFrame:
    """Per ticker and calendar month, after dropping identical repeated rows.

    Repeats share ticker and date, hence year and month, so the rows are
    shuffled once by (ticker, year, month); the de-duplication and the
    aggregation both reuse that partitioning instead of shuffling again.
    """
    keyed = quotes.withColumns({"year": F.year("trade_date"), "month": F.month("trade_date")})
    return (
        keyed.repartition("ticker", "year", "month")
        .distinct()
        .groupBy("ticker", "year", "month")
        .agg(
            F.count_distinct("trade_date").alias("trading_days"),
            F.avg("close_price").alias("mean_close"),
            F.max("high_price").alias("max_high"),
            F.min("low_price").alias("min_low"),
            F.sum("volume").alias("total_volume"),
        )
    )


# ------------------------------------------------------------- (spark, dir) jobs


def daily_prices(quotes: DataFrame) -> DataFrame:
    """Adjusted close of each ticker and day as ``price``: the largest of a day's positive ones."""
    price = F.col("adj_close")
    return quotes.where(is_present("adj_close") & (price > 0)).groupBy("ticker", "trade_date").agg(F.max(price).alias("price"))


def ticker_risk(quotes: DataFrame, stretch_days: int = 366) -> DataFrame:
    """Per ticker: days with a price, total return, volatility (sample deviation of returns) and the worst loss from a previous high.

    Prices are adjusted closes; rows without a positive one are left out, and the largest counts if a day has several.
    A return compares a price with the one before it, however long ago that was.

    Histories are cut into stretches of ``stretch_days``. Each stretch is reduced to one row with its first, last, highest and lowest
    price, its own worst loss and the moments of its returns. These rows are all that is needed to join the stretches, so the result
    doesn't depend on where histories are cut.
    """
    daily = daily_prices(quotes).withColumn("stretch", F.floor(F.unix_date("trade_date") / stretch_days))
    day = Window.partitionBy("ticker", "stretch").orderBy("trade_date")
    daily = daily.withColumns({"gain": F.col("price") / F.lag("price").over(day) - 1, "loss": 1 - F.col("price") / F.max("price").over(day)})
    stretches = daily.groupBy("ticker", "stretch").agg(
        F.count(F.lit(1)).alias("days"),
        F.min_by("price", "trade_date").alias("first"),
        F.max_by("price", "trade_date").alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max("loss").alias("loss"),
        F.count("gain").alias("gains"),
        F.coalesce(F.avg("gain"), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop("gain"), F.lit(0.0)).alias("variance"),
    )
    order = Window.partitionBy("ticker").orderBy("stretch")
    earlier = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = stretches.withColumns({"step": F.col("first") / F.lag("last").over(order) - 1, "loss": F.greatest("loss", 1 - F.col("low") / earlier)})
    # the return from one stretch into the next counts beside those inside
    rows = stretches.withColumn("all_gains", F.sum(F.col("gains") + F.col("step").isNotNull().cast("int")).over(Window.partitionBy("ticker")))
    centre = F.sum(F.col("gains") * F.col("mean") + F.coalesce("step", F.lit(0.0))).over(Window.partitionBy("ticker")) / F.nullif("all_gains", F.lit(0))
    rows = rows.withColumn("centre", centre)
    squares = F.col("gains") * (F.col("variance") + F.pow(F.col("mean") - F.col("centre"), 2)) + F.coalesce(F.pow(F.col("step") - F.col("centre"), 2), F.lit(0.0))
    total = rows.groupBy("ticker").agg(
        F.sum("days").alias("days"),
        (F.max_by("last", "stretch") / F.min_by("first", "stretch") - 1).alias("total_return"),
        F.sum(squares).alias("squares"),
        F.first("all_gains").alias("all_gains"),
        F.max("loss").alias("max_drawdown"),
    )
    volatility = F.when(F.col("all_gains") > 1, F.sqrt(F.col("squares") / (F.col("all_gains") - 1)))
    return total.select("ticker", "days", "total_return", volatility.alias("volatility"), "max_drawdown")


def price_filters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prints the table's dimensions and the first days that closed below 500, and returns the falls."""
    quotes = quotes_table(spark, base_dir)
    falls = price_filters(quotes)
    print(falls.figures())
    closes_below(quotes).show()
    return falls.rows


def lookup_equal_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup_equal(quotes_table(spark, base_dir))


def yearly_average_close_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_average_close(quotes_table(spark, base_dir))


def ticker_yearly_average_close_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticker_yearly_average_close(quotes_table(spark, base_dir))


def date_day_of_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return day_of_month(quotes_table(spark, base_dir))


def monthly_quote_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_quote_summary(quotes_table(spark, base_dir))


def ticker_risk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticker_risk(quotes_table(spark, base_dir))


# ------------------------------------------------ reference SQL (DuckDB dialect)

PRICE_FILTERS_SQL = "SELECT * FROM daily_quotes WHERE close_price < 200 AND open_price > 200"
LOOKUP_EQUAL_SQL = "SELECT ticker, trade_date, volume FROM daily_quotes WHERE low_price = 197.16::DOUBLE"
YEARLY_AVERAGE_CLOSE_SQL = """
SELECT CAST(year(trade_date) AS INTEGER) AS year,
       format('{:,.2f}', avg(close_price)) AS average_closing_price
FROM daily_quotes GROUP BY 1 ORDER BY 1
"""
TICKER_YEARLY_AVERAGE_CLOSE_SQL = """
SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, avg(close_price) AS avg_close,
       format('{:,.2f}', avg(close_price)) AS avg_close_text
FROM daily_quotes GROUP BY 1, 2
"""
DATE_DAY_OF_MONTH_SQL = """
SELECT ticker, trade_date, CAST(dayofmonth(trade_date) AS INTEGER) AS day_of_month FROM daily_quotes
"""
MONTHLY_QUOTE_SUMMARY_SQL = """
SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
       count(DISTINCT trade_date) AS trading_days, avg(close_price) AS mean_close,
       max(high_price) AS max_high, min(low_price) AS min_low, sum(volume)::BIGINT AS total_volume
FROM (SELECT DISTINCT * FROM daily_quotes) GROUP BY 1, 2, 3
"""
TICKER_RISK_SQL = """
WITH daily AS (SELECT ticker, trade_date, max(adj_close) AS price FROM daily_quotes WHERE adj_close > 0 AND NOT isnan(adj_close) GROUP BY ALL),
     steps AS (SELECT *, price / lag(price) OVER w - 1 AS gain, 1 - price / max(price) OVER w AS loss
               FROM daily WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
SELECT ticker, count(*) AS days, arg_max(price, trade_date) / arg_min(price, trade_date) - 1 AS total_return,
       stddev_samp(gain) AS volatility, max(loss) AS max_drawdown
FROM steps GROUP BY ticker
"""
