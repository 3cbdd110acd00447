"""Which tickers move together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans.quotes import daily_prices, quotes_table

#: Tickers of a block; a task compares two blocks.
BLOCK = 256
BEST = "ticker string, other_ticker string, correlation double, common_days long"


def _matrix(histories: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by ticker and day, 0 where there is none, and where there is one."""
    gains, present = np.zeros((len(histories), len(days))), np.zeros((len(histories), len(days)))
    for row, (dates, values) in enumerate(zip(histories["days"], histories["gains"], strict=True)):
        at = np.searchsorted(days, dates)
        gains[row, at], present[row, at] = values, 1
    return gains, present


def correlations(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every row of ``one`` with every row of ``other`` on their common days, and the number of these.

    Minus infinity where there are fewer than ``least_days`` or a side doesn't vary on them.
    """
    (x, in_x), (y, in_y) = one, other
    centred = lambda v, known: (v - v.sum(1, keepdims=True) / np.maximum(known.sum(1, keepdims=True), 1)) * known
    a, b = centred(x, in_x), centred(y, in_y)
    n = in_x @ in_y.T
    size = np.maximum(n, 1)
    sum_a, sum_b, squares_a, squares_b = a @ in_y.T, in_x @ b.T, a**2 @ in_y.T, in_x @ (b**2).T
    spread_a, spread_b = squares_a - sum_a**2 / size, squares_b - sum_b**2 / size
    with np.errstate(divide="ignore", invalid="ignore"):
        result = (a @ b.T - sum_a * sum_b / size) / np.sqrt(spread_a * spread_b)
    # little is left of the sums: take these pairs one by one
    for i, j in zip(*np.nonzero((n >= least_days) & ~((spread_a > 1e-6 * squares_a) & (spread_b > 1e-6 * squares_b))), strict=True):
        common = (in_x[i] * in_y[j]) > 0
        p, q = x[i, common], y[j, common]
        result[i, j] = np.corrcoef(p, q)[0, 1] if np.ptp(p) and np.ptp(q) else -np.inf
    return np.where((n >= least_days) & np.isfinite(result), np.round(result, 9), -np.inf), n.astype(np.int64)


def most_correlated(quotes: DataFrame, least_days: int = 250, block: int = BLOCK) -> DataFrame:
    """For every ticker with a price, the other one whose daily returns correlate most with its own, and on how many common days.

    Prices and returns are those of ``quotes.ticker_risk``. Only pairs with ``least_days`` common days on which both vary count; a ticker without such a
    partner gets nulls, and equal correlations go to the first ticker in binary order.

    All pairs are compared, block by block: tickers are dealt into blocks, and a task multiplies the returns of two blocks. A day's
    tickers are never joined with each other, and each task hands on one row per ticker.
    """
    daily = daily_prices(quotes)
    gain = F.col("price") / F.lag("price").over(Window.partitionBy("ticker").orderBy("trade_date")) - 1
    steps = daily.withColumn("step", F.struct(F.unix_date("trade_date").alias("day"), gain.alias("gain")))
    steps = steps.groupBy("ticker").agg(F.array_sort(F.collect_list(F.when(F.col("step.gain").isNotNull(), F.col("step")))).alias("steps"))
    blocks = max(1, -(-quotes.select("ticker").distinct().count() // block))
    dealt = steps.select("ticker", F.col("steps.day").alias("days"), F.col("steps.gain").alias("gains"), F.pmod(F.xxhash64("ticker"), F.lit(blocks)).alias("block"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def best(mine: pd.DataFrame, others: pd.DataFrame, found: np.ndarray, common: np.ndarray) -> Iterator[tuple]:
        found = np.where(mine["ticker"].to_numpy()[:, None] == others["ticker"].to_numpy(), -np.inf, found)
        for row, at in enumerate(found.argmax(1)):
            counts = found[row, at] > -np.inf
            yield (mine["ticker"].iloc[row], *((others["ticker"].iloc[at], found[row, at], common[row, at]) if counts else (None, None, None)))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ticker", key=lambda names: names.str.encode("utf-8"))
        days = np.unique(np.concatenate(rows["days"].to_list()))
        low, high = (rows[rows["block"] == k] for k in key)
        if low.empty or high.empty:
            return pd.DataFrame([(t, None, None, None) for t in rows["ticker"]], columns=["ticker", "other_ticker", "correlation", "common_days"])
        found, common = correlations(_matrix(low, days), _matrix(high, days), least_days)
        result = [*best(low, high, found, common), *(best(high, low, found.T, common.T) if key[0] != key[1] else ())]
        return pd.DataFrame(result, columns=["ticker", "other_ticker", "correlation", "common_days"]).astype({"common_days": "Int64", "correlation": "Float64"})

    pairs = dealt.groupBy("low", "high").applyInPandas(compare, BEST)
    order = F.when(F.col("other_ticker").isNotNull(), F.struct(-F.col("correlation"), F.col("other_ticker")))
    return pairs.groupBy("ticker").agg(*(F.min_by(name, order).alias(name) for name in ("other_ticker", "correlation", "common_days")))


def most_correlated_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_correlated(quotes_table(spark, base_dir))


MOST_CORRELATED_SQL = """
WITH daily AS (SELECT ticker, trade_date, max(adj_close) AS price FROM daily_quotes WHERE adj_close > 0 AND NOT isnan(adj_close) GROUP BY ALL),
     gains AS (SELECT ticker, trade_date, price / lag(price) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS gain FROM daily),
     pairs AS (SELECT a.ticker, b.ticker AS other_ticker, round(corr(a.gain, b.gain), 9) AS correlation, count(*) AS common_days
               FROM gains a JOIN gains b ON a.trade_date = b.trade_date AND a.ticker <> b.ticker AND a.gain IS NOT NULL AND b.gain IS NOT NULL
               GROUP BY ALL HAVING count(*) >= 250 AND min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain)),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, other_ticker) AS place FROM pairs)
SELECT t.ticker, other_ticker, correlation, common_days
FROM (SELECT DISTINCT ticker FROM daily) t LEFT JOIN ranked r ON r.ticker = t.ticker AND place = 1
"""
