"""Ordered-sequence operators that stay balanced when one key is very large.

Sessionisation and neighbour lookups need each key's rows in order. A plain
window ``partitionBy(key).orderBy(t)`` puts all rows of a key into one task,
and one airframe (a fixed ground beacon) can hold a tenth of all states. Here
rows are windowed within (key, time bucket) instead. With distinct
(key, second) rows and day buckets a window partition holds at most 86,400
rows. The first and last rows of every bucket are then
carried across buckets through a small per-(key, bucket) table whose window
per key has one row per bucket.

Input rows must be unique on (key, order). Each operator reads its input in
two branches (the rows and the per-bucket edges); when the input is itself an
expensive aggregation, checkpoint it first (``contrail.session.checkpoint_lineage``)
so both branches read the materialised rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _bucket(order: str, bucket: int) -> Column:
    return F.floor(F.col(order) / F.lit(bucket)).cast("bigint")


def with_neighbours(
    df: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str] = (),
    bucket: int = DAY_SECONDS,
    directions: Sequence[str] = ("prev", "next"),
) -> DataFrame:
    """Adds ``prev_<c>`` / ``next_<c>`` for ``order`` and each of ``columns``:
    the values of the row before / after in ``order`` within the same ``key``,
    null at the ends. Rows of neighbouring buckets count as neighbours."""
    cols = [order, *columns]
    x = df.withColumn("_b", _bucket(order, bucket))
    w = Window.partitionBy(key, "_b").orderBy(order)
    local = {}
    for d in directions:
        fn = F.lag if d == "prev" else F.lead
        local.update({f"_l{d}_{c}": fn(c).over(w) for c in cols})
    windowed = x.withColumns(local)

    # Bucket edges come straight from the input rows (a partial aggregation),
    # not from the windowed rows, so the windows are computed once.
    row = F.struct(*cols)
    wb = Window.partitionBy(key).orderBy("_b")
    edges = x.groupBy(key, "_b").agg(
        F.min_by(row, F.col(order)).alias("_first"), F.max_by(row, F.col(order)).alias("_last")
    )
    carried = [key, "_b"]
    if "prev" in directions:
        carried.append(F.lag("_last").over(wb).alias("_before"))
    if "next" in directions:
        carried.append(F.lead("_first").over(wb).alias("_after"))
    edges = edges.select(*carried)

    x = windowed.join(edges, [key, "_b"], "left")
    out = {}
    for d, edge in (("prev", "_before"), ("next", "_after")):
        if d not in directions:
            continue
        inside = F.col(f"_l{d}_{order}").isNotNull()
        for c in cols:
            out[f"{d}_{c}"] = F.when(inside, F.col(f"_l{d}_{c}")).otherwise(F.col(f"{edge}.{c}"))
    x = x.withColumns(out)
    return x.drop("_b", "_before", "_after", *local.keys())


def segment_starts(
    df: DataFrame,
    key: str,
    order: str,
    is_start: str,
    bucket: int = DAY_SECONDS,
) -> DataFrame:
    """Adds ``segment_start``: the ``order`` value of the latest row at or before
    this one (same key) whose boolean column ``is_start`` is true."""
    x = df.withColumn("_b", _bucket(order, bucket))
    w = Window.partitionBy(key, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start_time = F.when(F.col(is_start), F.col(order))
    x = x.withColumn("_run", F.max(start_time).over(w))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        x.groupBy(key, "_b")
        .agg(F.max(start_time).alias("_last_start"))
        .select(key, "_b", F.max("_last_start").over(wb).alias("_carried"))
    )
    x = x.join(carried, [key, "_b"], "left")
    return x.withColumn("segment_start", F.coalesce("_run", "_carried")).drop("_b", "_run", "_carried")
