"""Benchmark decontamination with spaced seeds.

A spaced seed is a fixed mask over consecutive words that hashes some positions
and ignores the others, so a replaced word under an ignored position changes
nothing. The masks here find every 13-word passage, and every whole item of 10 to 12 words, in which any
two words were replaced; shorter items are found as exact copies. Hashes of the benchmark and of the documents are joined, and around every
hit the two texts are aligned and compared word by word.

Only DataFrame functions run. Before anything is shuffled, a filter of fixed size drops
the document positions whose hash can't be in the benchmark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import checkpoint_lineage, read_table

PASSAGE_WORDS = 13
MOST_REPLACED = 2
#: Items of fewer words are found as exact copies only.
REPLACED_FROM = 10
#: Shorter items are reported, but don't remove documents.
FEWEST_WORDS = 5
#: Masks by the fewest words of the items they are for: hashed positions, counted from the first word. Each is tried wherever it fits.
MASKS = {n: ((*range(n),),) for n in range(1, REPLACED_FROM)} | {
    REPLACED_FROM: ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7)),
    PASSAGE_WORDS: ((0, 3, 5, 6, 7, 8), (0, 1, 3, 4, 7, 9)),
}
#: Slots of the filters that are broadcast: at most so many rows of one number each.
FILTER_SLOTS = 1 << 20


def word_hashes(text: str) -> Column:
    """Hashes of the lower-case words (runs of letters and digits) of a text; empty for null."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _masked_hash(words: str, mask: tuple[int, ...]) -> Column:
    """Hash of the words under ``mask`` from each position on; null where it reaches past the text."""
    name, size = F.lit(sum(1 << o for o in mask)), F.size(words)
    return F.transform(words, lambda w, i: F.when(i + mask[-1] < size, F.xxhash64(name, w, *(F.get(words, i + o) for o in mask[1:]))))


def seed_positions(rows: DataFrame, masks: list[tuple[int, ...]], *keys: str) -> DataFrame:
    """``keys``, ``seed`` and the word position ``at`` of every seed of ``words``: the hash of each mask wherever it fits."""
    count = F.greatest(F.size("words"), F.lit(1))
    exploded = rows.select(*keys, count.alias("_n"), F.posexplode(F.concat(*(_masked_hash("words", m) for m in masks))).alias("_i", "seed"))
    return exploded.where("seed IS NOT NULL").select(*keys, "seed", (F.col("_i") % F.col("_n")).alias("at"))


def _item_seeds(items: DataFrame) -> tuple[DataFrame, list[tuple[int, ...]]]:
    """Seeds of all items, each under the masks for its length, and the masks that were used."""
    kind = F.least(F.size("words"), F.lit(PASSAGE_WORDS))
    kind = F.when(kind.between(REPLACED_FROM, PASSAGE_WORDS - 1), REPLACED_FROM).otherwise(kind)
    kinds = sorted(r["kind"] for r in items.select(kind.alias("kind")).distinct().collect() if r["kind"]) or [PASSAGE_WORDS]
    seeds = [seed_positions(items.where(kind == k), MASKS[k], "item_key") for k in kinds]
    return reduce(DataFrame.union, seeds), [m for k in kinds for m in MASKS[k]]


def _slot(column: str) -> Column:
    return F.col(column).bitwiseAND(F.lit(FILTER_SLOTS - 1))


def keep_possible(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` whose long ``column`` may occur in ``wanted``: none that does is lost.

    What is broadcast is at most FILTER_SLOTS numbers, however large ``wanted`` is.
    """
    slots = wanted.select(_slot(column).alias("_slot")).distinct()
    return rows.join(F.broadcast(slots), _slot(column) == F.col("_slot"), "left_semi")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in documents: one row per pair of ``doc_id`` and ``item_id``.

    A document leaks an item if PASSAGE_WORDS consecutive words of the item (all words of a shorter one)
    stand in it with at most MOST_REPLACED words replaced, or none if the item has fewer than REPLACED_FROM words. An item
    of one or two common words is therefore found in every document that has them. ``matched`` is the number of the item's words found in place,
    ``at`` the document's word where the item would begin, ``text_key`` tells rows of one ``doc_id`` with different texts apart.
    Null and empty texts match nothing. Repeated rows give one result.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    items = benchmark.select("item_id", F.xxhash64("item_id", "text").alias("item_key"), word_hashes("text").alias("words")).distinct()
    items = checkpoint_lineage(items)
    seeds, masks = _item_seeds(items)
    known = checkpoint_lineage(seeds.withColumnRenamed("at", "item_at"))
    found = keep_possible(seed_positions(documents.select("text_key", word_hashes("text").alias("words")), masks, "text_key"), "seed", known)
    # an item that is found as an exact copy needs one hit only, however often its words stand in a text
    shift = F.col("at") - F.col("item_at")
    known = known.join(items.select("item_key", (F.size("words") < REPLACED_FROM).alias("exact")), "item_key")
    hits = found.join(known, "seed").groupBy("text_key", "item_key", F.when(~F.col("exact"), shift).alias("_each")).agg(F.max(shift).alias("shift")).drop("_each")
    hits = checkpoint_lineage(hits)
    suspects = keep_possible(documents, "text_key", hits).dropDuplicates(["text_key"])
    suspects = suspects.select("doc_id", "text_key", word_hashes("text").alias("words"))
    pairs = hits.join(suspects, "text_key").join(items.withColumnRenamed("words", "item_words"), "item_key")
    same = F.transform("item_words", lambda w, i: F.when((i + F.col("shift") >= 0) & (F.get("words", F.greatest(i + F.col("shift"), F.lit(0))) == w), 1).otherwise(0))
    window = F.least(F.size("same"), F.lit(PASSAGE_WORDS))
    replaced = F.when(F.size("same") < REPLACED_FROM, 0).otherwise(MOST_REPLACED)
    total = lambda values: F.aggregate(values, F.lit(0), lambda a, b: a + b)
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("same") - window + 1), lambda i: total(F.slice("same", i, window))))
    leaks = pairs.withColumn("same", same).where(best >= window - replaced)
    leaks = leaks.select("doc_id", "item_id", "text_key", F.struct(total("same").alias("matched"), F.col("shift").alias("at")).alias("hit"))
    return leaks.groupBy("doc_id", "item_id", "text_key").agg(F.max("hit").alias("hit")).select("doc_id", "item_id", "hit.matched", "hit.at", "text_key")


def drop_leaking(documents: DataFrame, benchmark: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark passage, with all their columns.

    Only items of at least ``fewest_words`` words remove documents: a shorter one, such as a single common word, stands in many texts by chance.
    Rows with null or empty texts stay, repeated rows stay or go together, and an empty benchmark removes nothing.
    """
    leaking = find_leaks(documents, benchmark.where(F.size(word_hashes("text")) >= fewest_words)).select(F.col("text_key").alias("_leak")).distinct()
    return documents.join(leaking, F.xxhash64("doc_id", "text") == F.col("_leak"), "left_anti")


def benchmark_leaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")).drop("text_key")
