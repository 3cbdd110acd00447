"""Ranked search for texts by the words they share, with exact results.

Documents are reduced to the terms that the queries hold. Each task takes a shard of them and keeps, per term, the list of documents
that have it. Such a list is ordered by similarity, so that documents of one kind stand together, and cut into blocks. A block's summary
is the coordinatewise maximum of its documents, which bounds the score of each of them for any query. A query goes through the lists of its terms,
strongest first, and skips a block only if this bound lies below the worst of the best documents found so far. It stops when the terms
that are left can't lift a document over that score. The shards' best documents are then ranked together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.arrow_text import find_words, row_sums, slices
from contrail.session import new_work_dir, read_table

BEST = 10
#: Queries that are searched for in one pass over the documents.
QUERIES = 2048
#: Documents of a list under one summary.
BLOCK = 32
#: Coordinates of a summary; terms that share one are bounded by the larger of them.
COORDINATES = 128
#: Documents that the others of a shard are compared with to put similar ones together.
PIVOTS = 64
#: Blocks that are scored before the rest is compared with the new worst score.
SCORED = 16

#: Bytes between terms: all of ASCII but letters and digits.
_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _index(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and the numbers and counts of those in ``terms``, a sorted array of hashes."""

    def run(batches):
        for batch in slices(batches):
            found = find_words(batch.column("text"), _APART)
            place = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(found.offsets))
            known = terms[place] == found.hashes
            both, counts = np.unique(owner[known] * len(terms) + place[known], return_counts=True)
            offsets = pa.array(np.searchsorted(both, np.arange(batch.num_rows + 1) * len(terms)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (both % len(terms), counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(found.offsets), pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


class Shard:
    """Documents with their terms' values, and per term the blocks of documents that have it."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.offsets, self.terms, self.values = ids, offsets, terms, values
        owner = np.repeat(np.arange(len(ids)), np.diff(offsets))
        folded = np.zeros((len(ids), COORDINATES), np.int64)
        np.maximum.at(folded, (owner, terms % COORDINATES), values)
        pivots = folded[:: max(1, len(ids) // PIVOTS)].astype(np.float64)
        pivots /= np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1)
        kind = (folded @ pivots.T).argmax(1)
        order = np.lexsort((kind[owner], terms))
        self.listed, term = owner[order], terms[order]
        self.known, first = np.unique(term, return_index=True)
        sizes = np.diff(first, append=len(term))
        blocks = -(-sizes // BLOCK)
        self.blocks = np.concatenate([[0], np.cumsum(blocks)])
        within = np.arange(self.blocks[-1]) - np.repeat(self.blocks[:-1], blocks)
        self.starts = np.append(np.repeat(first, blocks) + within * BLOCK, len(term))
        self.summaries = np.zeros((self.blocks[-1], COORDINATES), np.int64)
        for at in range(0, self.blocks[-1], 1024):
            starts = self.starts[at : min(at + 1024, self.blocks[-1]) + 1]
            self.summaries[at : at + 1024] = np.maximum.reduceat(folded[self.listed[starts[0] : starts[-1]]], starts[:-1] - starts[0])
        self.highest = np.maximum.reduceat(values[order], first) if len(term) else np.zeros(0, np.int64)

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``weights`` tells how often the query has each term."""
        sizes = self.offsets[docs + 1] - self.offsets[docs]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(ends[-1]) + np.repeat(self.offsets[docs] - ends[:-1], sizes)
        return row_sums(weights[self.terms[at]] * self.values[at], ends)

    def search(self, terms: np.ndarray, times: np.ndarray, weights: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``best`` documents for a query of distinct ``terms``; equal scores by id."""
        place = np.searchsorted(self.known, terms)
        here = (place < len(self.known)) & (self.known[np.minimum(place, len(self.known) - 1)] == terms)
        place, terms, times = place[here], terms[here], times[here]
        most = self.highest[place] * times
        order = np.argsort(-most, kind="stable")
        left = np.cumsum(most[order][::-1])[::-1]
        docs, scores, worst = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        seen = np.zeros(len(self.ids), bool)
        for i, reach in zip(order, left, strict=True):
            if reach < worst:
                break
            blocks = np.arange(self.blocks[place[i]], self.blocks[place[i] + 1])
            bounds = self.summaries[np.ix_(blocks, terms % COORDINATES)] @ times
            strongest = np.argsort(-bounds, kind="stable")
            for at in range(0, len(blocks), SCORED):
                some = strongest[at : at + SCORED]
                some = blocks[some[bounds[some] >= worst]]
                if not len(some):
                    break
                new = np.concatenate([self.listed[self.starts[b] : self.starts[b + 1]] for b in some])
                new = new[~seen[new]]
                seen[new] = True
                docs, scores = np.concatenate([docs, new]), np.concatenate([scores, self.scores(new, weights)])
                top = np.lexsort((self.ids[docs], -scores))[:best]
                docs, scores = docs[top], scores[top]
                if len(docs) == best:
                    worst = max(1, int(scores[-1]))
        return self.ids[docs], scores


def _search(index: DataFrame, words: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], n_terms: int, best: int) -> DataFrame:
    """The ``best`` documents of each shard for each query of numbered terms and how often it has them."""
    totals = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("length")).first()
    total, length = int(totals["docs"]), max(1, int(totals["length"]))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total + 2) / (2 * F.col("count") + 1))).cast("long")
    weight_of = np.zeros(n_terms, np.int64)
    for row in words.select("term", weight.alias("weight")).toLocalIterator():
        weight_of[row["term"]] = row["weight"]

    def run(batches):
        for batch in batches:
            offsets = batch.column("terms").offsets.to_numpy().astype(np.int64)
            terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            # lengths times the number of documents outgrow 64 bits only for texts of over 10**17 / documents terms
            sizes = 25 + 75 * batch.column("n").to_numpy() * total // length
            values = weight_of[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(sizes, np.diff(offsets))))
            shard = Shard(batch.column("doc_id").to_numpy(), offsets - offsets[0], terms, values)
            weights = np.zeros(n_terms, np.int64)
            for number, asked, times in queries:
                weights[asked] = times
                docs, scores = shard.search(asked, times, weights, best)
                weights[asked] = 0
                if len(docs):
                    yield pa.RecordBatch.from_pydict({"query": np.full(len(docs), number), "doc_id": docs, "score": scores})

    return index.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(run, "query long, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """For each row of ``queries`` (``item_id``, ``text``) the ``best`` rows of ``documents`` (``doc_id``, ``text``) by score: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters outside ASCII, A-Z lower-cased. Rare terms count more, further occurrences in a
    document less and less, and long documents are held back. Equal scores are ranked by ``doc_id``; documents that share no term aren't
    returned, so null and empty texts neither find nor are found. Repeated rows of ``documents`` are documents of their own, equal rows of ``queries``
    count once. Documents without id count in the statistics but aren't returned. Further columns are ignored.
    """
    spark = documents.sparkSession
    asked = queries.select("item_id", "text").distinct().where("text IS NOT NULL")
    schema = queries.select("item_id").schema
    found, waiting = [], []

    def search(rows):
        words = find_words(pa.array([r["text"] for r in rows], pa.string()), _APART)
        terms = np.unique(words.hashes)
        if not len(terms):
            return
        numbers = np.searchsorted(terms, words.hashes)
        parts = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]
        folder = new_work_dir(spark, "terms")
        _index(documents, terms).write.parquet(folder)
        index = spark.read.parquet(folder)
        counts = index.select(F.explode("terms").alias("term")).groupBy("term").count()
        hits = _search(index, counts, [(i, *part) for i, part in enumerate(parts)], len(terms), best)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query long, item_id {schema[0].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        found.append(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))

    for row in asked.toLocalIterator():
        waiting.append(row)
        if len(waiting) == QUERIES:
            search(waiting)
            waiting = []
    if waiting:
        search(waiting)
    result = spark.createDataFrame([], f"item_id {schema[0].dataType.simpleString()}, rank int, doc_id long, score long")
    for part in found:
        result = result.union(part)
    return result


def ranked_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for every item of the benchmark."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
