"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a word budget. Whole passes over the source come first; the
rest of the budget is drawn by Efraimidis-Spirakis sampling: every document gets
an exponential key divided by its quality weight, and documents are taken in key
order until the budget is spent. The document at the boundary is cut to fit.

The running totals never need a whole source in one task: keys are dealt into
ordered buckets, the buckets' totals are summed, and only the bucket in which a
source's budget ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_lineage, read_table

#: Words mixed in all, as a share of the words there are, and most passes over one source.
TOTAL_SHARE = 1.5
MOST_PASSES = 2.0
#: Weights dealt to the sources in order of name, repeating; null comes last.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
BUCKET_ROWS = 4096


def text_words(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """``sizes`` (one row per ``source``, with ``source_size``) and each source's ``target``.

    Words are shared by weight; no source gets more than MOST_PASSES times its size, and what
    it can't take is shared among the others by weight. The sources that reach that limit are those
    with the least size per weight, so one ordered pass finds where the level settles.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("_weight", weight).withColumn("_limit", MOST_PASSES * F.col("source_size"))
    first = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").isNull(), "source")
    before = first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    rows = (
        rows.withColumn("_total", TOTAL_SHARE * F.sum("source_size").over(everything))
        .withColumn("_left", F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.col("_open"))
        .withColumn("_full", F.col("_level") * F.col("_weight") >= F.col("_limit"))
        .withColumn("_level", F.min(F.when(~F.col("_full"), F.struct(F.col("_limit") / F.col("_weight"), "_level"))).over(everything)["_level"])
    )
    target = F.when(F.col("_full"), F.col("_limit")).otherwise(F.least(F.col("_limit"), F.col("_level") * F.col("_weight")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(documents: DataFrame, seed: int = 17) -> DataFrame:
    """Every row of ``documents`` with ``size``, ``source_size``, ``target`` and ``taken``.

    ``documents`` needs ``doc_id``, ``source`` and ``size`` (words); ``weight`` (quality, above 0) is
    optional, and rows where it is missing or not above 0 count as 1. ``taken`` is the number of words the mix takes from the
    document, repeats counted. Keys depend on ``seed``, ``doc_id`` and ``size`` only, so reruns agree.
    Null sources form one source; empty documents are taken 0 times; repeated rows are drawn together.
    Further columns are kept, except those named like the results.
    """
    documents = documents.drop("source_size", "target", "taken")
    weight = F.coalesce(F.when(F.col("weight") > 0, F.col("weight")), F.lit(1.0)) if "weight" in documents.columns else F.lit(1.0)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 0.5) / float(1 << 53)
    keyed = documents.withColumn("_key", -F.log(uniform) / weight)
    draws = keyed.groupBy(F.col("source").alias("_source"), "_key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    draws = checkpoint_lineage(draws)
    budgets = _budgets(draws)
    rows = keyed.join(budgets, keyed["source"].eqNullSafe(budgets["_source"]))
    drawn = F.when(F.col("_key") < F.col("cut_key"), F.col("size")).when(F.col("_key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(0)
    return rows.withColumn("taken", (F.col("passes") * F.col("size") + drawn).cast("long")).select(*documents.columns, "source_size", "target", "taken")


def _budgets(draws: DataFrame) -> DataFrame:
    """Per source its size and target, the whole passes, and the key at which the last pass ends.

    ``draws`` has ``_source``, ``_key``, the ``words`` and number of ``rows`` drawn with this key. Of the rows at ``cut_key``,
    each gives ``cut_words``.
    """
    stats = draws.groupBy("_source").agg(F.sum("words").alias("source_size"), F.count(F.lit(1)).alias("_draws"), F.avg("_key").alias("_mean_key"))
    stats = checkpoint_lineage(stats)
    targets = source_targets(stats.select(F.col("_source").alias("source"), "source_size"))
    targets = targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    targets = checkpoint_lineage(targets.withColumn("budget", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")))
    named = stats.withColumnRenamed("_source", "_s").drop("source_size")
    # key / (mean + key) grows with the key and spreads the draws over 0 to 1 whatever the weights
    bucket = F.floor(F.col("_key") / (F.col("_mean_key") + F.col("_key")) * F.ceil(F.col("_draws") / BUCKET_ROWS))
    placed = draws.join(named, draws["_source"].eqNullSafe(named["_s"])).select("_source", "_key", "words", "rows", bucket.alias("_bucket"))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_source", "_bucket").agg(F.sum("words").alias("_words"))
    totals = totals.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    totals = totals.join(targets, totals["_source"].eqNullSafe(targets["source"]))
    # only the bucket in which a source's budget ends has to be ordered
    last = totals.where("_before < budget AND _before + _words >= budget").select(F.col("_source").alias("_s"), F.col("_bucket").alias("_b"), (F.col("budget") - F.col("_before")).alias("_left"))
    ending = placed.join(last, placed["_source"].eqNullSafe(last["_s"]) & (placed["_bucket"] == last["_b"]))
    within = Window.partitionBy("_source").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_left") - F.coalesce(F.sum("words").over(within), F.lit(0))
    cut = ending.withColumn("_left", left).where("_left > 0 AND _left <= words")
    cut = cut.select(F.col("_source").alias("_c"), F.col("_key").alias("cut_key"), F.ceil(F.col("_left") / F.col("rows")).alias("cut_words"))
    return checkpoint_lineage(targets.join(cut, targets["source"].eqNullSafe(cut["_c"]), "left").drop("_c").withColumnRenamed("source", "_source"))


def quality_weight(size: str = "size", text: str = "text") -> Column:
    """Sampling weight of a document from the length of its words: prose of ordinary words counts fully,
    text of very short or very long words (lists of symbols, encoded data) a quarter."""
    length = F.char_length(text) / F.greatest(F.col(size), F.lit(1))
    return F.when(length.between(4, 11), 1.0).otherwise(0.25)


def source_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words the mix takes from each document."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "source", text_words().alias("size"), "text")
    sized = checkpoint_lineage(documents.select("doc_id", "source", "size", quality_weight().alias("weight")))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "source")
