"""Grouped aggregates over every numeric measure, or chosen by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# Aggregates that can be chosen by name.
AGGREGATES = {
    "sum": F.sum,
    "max": F.max,
    "min": F.min,
    "avg": F.avg,
    "mean": F.avg,
    "count": F.count,
}


def numeric_measures(df: DataFrame, keys: Sequence[str] = ()) -> list[str]:
    """Numeric columns that are not grouping keys (keys are never averaged)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in keys]


def aggregate_by_name(name: str, column: str) -> Column:
    try:
        return AGGREGATES[name.lower()](column)
    except KeyError:
        raise ValueError(f"unknown aggregate {name!r}; choose from {sorted(AGGREGATES)}") from None


def group_measures(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One aggregate applied to every numeric measure per key, named ``<name>_<column>``."""
    measures = numeric_measures(df, keys)
    return df.groupBy(*keys).agg(*[aggregate_by_name(name, m).alias(f"{name}_{m}") for m in measures])


def global_aggregates(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Whole-table aggregates of ``column``, one output row per requested name.

    All aggregates are computed in one pass and then turned into rows with ``stack``.
    """
    one = df.agg(*[aggregate_by_name(n, column).cast("double").alias(f"v{i}") for i, n in enumerate(names)])
    pairs = ", ".join(f"'{n}', v{i}" for i, n in enumerate(names))
    return one.selectExpr(f"stack({len(names)}, {pairs}) AS (aggregate, value)")


def group_aggregate_by_name(df: DataFrame, keys: Sequence[str], mapping: Mapping[str, str]) -> DataFrame:
    """Per-key aggregates chosen by name, ``{column: aggregate}``.

    A single mapping produces one ``value`` column; several produce
    ``<aggregate>_<column>`` columns. Values are doubles.
    """
    exprs = [aggregate_by_name(a, c).cast("double").alias(f"{a}_{c}") for c, a in mapping.items()]
    out = df.groupBy(*keys).agg(*exprs)
    if len(exprs) == 1:
        (c, a), = mapping.items()
        out = out.withColumnRenamed(f"{a}_{c}", "value")
    return out


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, one row per column.

    Mean and stddev are null for text columns; min and max are returned as text
    (binary order for text). One aggregation pass covers every column.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    aggs, rows = [], []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        numeric = isinstance(f.dataType, _NUMERIC)
        aggs += [
            F.count(c).alias(f"n{i}"),
            (F.avg(c) if numeric else F.lit(None).cast("double")).alias(f"m{i}"),
            (F.stddev_samp(c) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
        ]
        rows.append(f"'{f.name}', n{i}, m{i}, s{i}, lo{i}, hi{i}")
    one = df.agg(*aggs)
    return one.selectExpr(
        f"stack({len(fields)}, {', '.join(rows)}) AS (column_name, non_null, mean, stddev, min_value, max_value)"
    )
