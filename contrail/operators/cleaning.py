"""Missing-value handling.

A value is missing when it is null, or NaN in a floating-point column; empty or
blank text is a value. These follow Spark's ``na`` functions, which already
treat NaN as missing, and add mean imputation that stays lazy and distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import is_present

_FLOATING = (T.FloatType, T.DoubleType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def drop_missing(
    df: DataFrame,
    how: str = "any",
    thresh: int | None = None,
    subset: Sequence[str] | None = None,
) -> DataFrame:
    """Drop rows by missing values: ``any`` or ``all`` of ``subset`` missing, or
    fewer than ``thresh`` present (``thresh`` counts present values and overrides ``how``)."""
    return df.dropna(how=how, thresh=thresh, subset=list(subset) if subset else None)


def fill_missing(df: DataFrame, value, subset: Sequence[str] | None = None) -> DataFrame:
    """Fill missing values in columns of the value's kind (text or number), or only in ``subset``."""
    return df.fillna(value, subset=list(subset) if subset else None)


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing values of numeric ``columns`` by the column's mean over present values.

    The means are one scalar subquery (a single-row aggregate), so the plan stays
    lazy and nothing but those scalars reaches the driver. Results are doubles;
    a column with no present value is left as it is.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for name in columns:
        dtype = kinds[name]
        if not isinstance(dtype, _NUMERIC):
            raise TypeError(f"{name} is not numeric")
        col = F.col(name)
        present = is_present(col) if isinstance(dtype, _FLOATING) else col.isNotNull()
        mean = df.select(F.avg(F.when(present, col)).alias("m")).scalar()
        out[name] = F.when(present, col.cast("double")).otherwise(
            F.coalesce(mean, col.cast("double"))
        )
    return df.withColumns(out)
