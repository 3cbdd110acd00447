"""Language identification with bit-sliced Bloom filters over letter n-grams.

Every language has a Bloom filter of the n-grams typical for it. The filters
lie bit-sliced in one table: slot ``p`` holds one bit per language, so reading
an n-gram's slots and combining them with AND gives all languages whose filter
contains it. A text's n-grams are counted per language, the counts are
corrected for each filter's false-positive rate, and the largest one decides.

N-grams are counted over all training rows with Spark; the filter table has a
fixed number of slots, whatever the size of the corpus.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrow_text import Tally, add_columns, code_points, mix, row_sums, slices
from contrail.session import checkpoint_lineage, read_table

GRAM = 4
SLOTS = 1 << 21
PROBES = 3
#: An n-gram is typical for a language if its rate there is at least this share of its highest rate in any.
TYPICAL_SHARE = 0.25
MIN_COUNT = 3
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-case letters, runs of anything else standing as one gap.

    Returns the hashes, the offsets of each text in them, and each text's number of letters.
    """
    codes, offsets = code_points(pc.utf8_lower(pc.binary_join_element_wise(" ", pc.fill_null(text, ""), " ", "")))
    is_letter = _letters().take(codes)
    n_letters = row_sums(is_letter, offsets)
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    keep[offsets[:-1]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    codes = np.where(is_letter, codes, 0)[keep].astype(np.uint64)
    if len(codes) < GRAM:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), n_letters
    last = len(codes) - GRAM + 1
    hashes = codes[:last].copy()
    for i in range(1, GRAM):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= codes[i : i + last]
    starts = np.minimum(kept, last)
    inside = np.ones(last, bool)
    for i in range(1, GRAM):  # n-grams that would reach into the next text
        crossing = kept[1:] - i
        inside[crossing[(crossing >= 0) & (crossing < last)]] = False
    return mix(hashes[inside]), np.concatenate([[0], np.cumsum(inside)])[starts], n_letters


def _slots(hashes: np.ndarray, probe: int) -> np.ndarray:
    return ((hashes + np.uint64(probe) * ((hashes >> np.uint64(32)) | np.uint64(1))) % np.uint64(SLOTS)).astype(np.int64)


def count_grams(labelled: DataFrame) -> DataFrame:
    """``lang``, ``gram`` (hash) and ``n`` over all rows of ``text`` and ``lang``."""

    def count(batches):
        tallies: dict[str, Tally] = {}
        for batch in slices(batches):
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                grams, _, _ = letter_grams(batch.column("text").filter(pc.equal(langs, lang)))
                tallies.setdefault(lang, Tally()).add(grams)
        for lang, tally in tallies.items():
            grams, counts = tally.merged()
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams.view(np.int64), "n": counts})

    parts = labelled.select("text", "lang").where("lang IS NOT NULL").mapInArrow(count, "lang string, gram long, n long")
    return parts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageFilters:
    """The learned filters: languages, slot table and false-positive rates."""

    def __init__(self, languages: list[str], table: np.ndarray, default: int) -> None:
        self.languages, self.table, self.default = languages, table, default
        filled = np.unpackbits(table, axis=1, bitorder="little")[:, : len(languages)].mean(0)
        self.false_rate = np.minimum(filled**PROBES, 0.99)

    def predict(self, text: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and share of the languages' corrected counts it holds, per text."""
        grams, offsets, letters = letter_grams(text)
        found = self.table.take(_slots(grams, 0), 0)
        for probe in range(1, PROBES):
            found &= self.table.take(_slots(grams, probe), 0)
        counts = np.empty((len(text), len(self.languages)))
        for i in range(len(self.languages)):
            counts[:, i] = row_sums((found[:, i // 8] >> np.uint8(i % 8)) & np.uint8(1), offsets)
        n = np.diff(offsets)[:, None]
        counts = np.maximum(0, (counts - self.false_rate * n) / (1 - self.false_rate))
        best, total = counts.argmax(1), counts.sum(1)
        best[total == 0] = self.default
        score = np.divide(counts[np.arange(len(best)), best], total, out=np.zeros(len(best)), where=total > 0)
        names = [self.languages[i] if n else UNDETERMINED for i, n in zip(best, letters, strict=True)]
        return names, np.where(letters > 0, score, 0.0)


def learn_filters(labelled: DataFrame) -> LanguageFilters | None:
    """Learn the filters from all rows of ``text`` and ``lang``; None without a usable row."""
    counts = checkpoint_lineage(count_grams(labelled))
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return None
    languages = sorted(totals)
    number = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    total = F.create_map(*[F.lit(x) for lang in languages for x in (lang, float(totals[lang]))])
    rated = counts.select("gram", "n", number[F.col("lang")].alias("i"), (F.col("n") / total[F.col("lang")]).alias("rate"))
    typical = (
        rated.groupBy("gram")
        .agg(F.max("rate").alias("top"), F.collect_list(F.struct("i", "n", "rate")).alias("langs"))
        .select("gram", F.explode(F.filter("langs", lambda x: (x["rate"] >= TYPICAL_SHARE * F.col("top")) & (x["n"] >= MIN_COUNT))).alias("x"))
        .select("gram", (F.col("x.i") / 8).cast("int").alias("byte"), F.expr("shiftleft(1, x.i % 8)").alias("bit"))
    )

    def place(batches):
        for batch in batches:
            grams = batch.column("gram").to_numpy().view(np.uint64)
            for probe in range(PROBES):
                yield pa.RecordBatch.from_arrays([pa.array(_slots(grams, probe)), batch.column("byte"), batch.column("bit")], ["slot", "byte", "bit"])

    bits = typical.mapInArrow(place, "slot long, byte int, bit int").groupBy("slot", "byte").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros((SLOTS, (len(languages) + 7) // 8), np.uint8)
    table[bits["slot"].to_numpy(), bits["byte"].to_numpy()] = bits["bits"].to_numpy()
    return LanguageFilters(languages, table, languages.index(max(languages, key=lambda x: totals[x])))


def identify_languages(documents: DataFrame, filters: LanguageFilters | None) -> DataFrame:
    """Every row's ``doc_id`` and further columns but ``text``, with ``lang_pred`` and ``score``.

    ``lang_pred`` is ``und`` (score 0) for null texts, texts without a letter, and all texts
    if ``filters`` is None. A text whose n-grams no filter knows gets the commonest language
    with score 0; equal counts go to the first language by name. Repeated rows are
    scored one by one. Input columns named like the results are replaced.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(filters)

    def score(batch):
        if shipped.value is None:
            names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
        else:
            names, scores = shipped.value.predict(batch.column("text"))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return add_columns(documents, T.StructType().add("lang_pred", "string").add("score", "double"), score, leave_out=("text",))


def document_languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the others."""
    documents = read_table(spark, base_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    filters = learn_filters(documents.where(~F.col("held_out")))
    return identify_languages(documents.select("doc_id", "text", "held_out"), filters)
