"""Document quality from weak labels.

Heuristic labellers each vote good, bad or nothing on a document. Expectation-maximisation estimates how accurate each
labeller is from how they agree over the whole corpus, without any true label; the votes then give each document a
posterior probability of being good. A linear scorer over hashed words and text shapes is trained on these posteriors, so
it can judge documents on which the labellers say little.

There are only 3^6 patterns of votes, so the estimation needs the number of documents per pattern and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrow_text import add_columns, code_points, distinct, find_words, row_sums, slices, spread_passages
from contrail.session import checkpoint_lineage, read_table

LABELLERS = ("repetition", "word length", "letters", "sentence ends", "line starts", "length")
FEATURES = 1 << 16
#: Documents the linear scorer is trained on, at most, and how many characters of each.
SAMPLE = 6000
SAMPLE_CHARS = 10_000
ROUNDS = 100


def _measures(text: pa.Array) -> np.ndarray:
    """Per text: share of repeated words, letters per word, share of letters, words per sentence end, share of lines that start like list items, words."""
    words = find_words(text)
    codes, at = code_points(text)
    n = np.maximum(np.diff(words.offsets), 1)
    owner = np.repeat(np.arange(len(text)), np.diff(words.offsets)).astype(np.uint64)
    same_as_last = np.zeros(len(words.hashes), bool)
    same_as_last[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    letters = (codes > 127) | ((codes | 32) >= 97) & ((codes | 32) <= 122)
    stops = np.isin(codes, [33, 46, 63])
    breaks = codes == 10
    after = np.concatenate([[False], breaks[:-1]]) if len(codes) else breaks
    marked = after & np.isin(codes, [35, 42, 43, 45, 124, *range(48, 58)])
    pipes = np.isin(codes, [124, 123, 125, 60, 62, 92, 95])
    size = np.maximum(np.diff(at), 1)
    return np.stack(
        [
            row_sums(same_as_last, words.offsets) / n,
            row_sums(letters, at) / n,
            row_sums(letters, at) / size,
            n / (row_sums(stops, at) + 0.5),
            (row_sums(marked, at) + row_sums(pipes, at)) / n,
            np.diff(words.offsets),
        ],
        1,
    )


#: A measure up to the first or from the last bound is a vote for bad; between the middle two it is a vote for good.
BOUNDS = np.array(
    [
        [-1, -1, 0.02, 0.05],
        [2.5, 3.5, 9, 12],
        [0.55, 0.7, 0.95, 1.01],
        [1.5, 3, 30, 60],
        [-1, -1, 0.02, 0.05],
        [5, 20, 1e5, 1e9],
    ]
)


def votes(text: pa.Array) -> np.ndarray:
    """+1 (good), -1 (bad) or 0 of every labeller on every text."""
    measured = _measures(text)
    bad = (measured <= BOUNDS[:, 0]) | (measured >= BOUNDS[:, 3])
    good = (measured >= BOUNDS[:, 1]) & (measured <= BOUNDS[:, 2])
    return np.where(bad, -1, np.where(good, 1, 0)).astype(np.int8)


class LabelModel:
    """How often each labeller votes good, bad or nothing on good and on bad documents."""

    def __init__(self, patterns: np.ndarray, counts: np.ndarray) -> None:
        share = counts / counts.sum()
        one_hot = (patterns[:, :, None] == np.array([-1, 0, 1])).astype(float)
        good = np.where((patterns < 0).any(1), 0.3, 0.95)  # where the search starts: any complaint is a doubt
        for _ in range(ROUNDS):
            sides = np.stack([1 - good, good]) * share
            self.prior = sides.sum(1)
            self.rates = (np.einsum("sp,plv->slv", sides, one_hot) + 1e-4) / (self.prior[:, None, None] + 3e-4)
            good = self.posterior(patterns)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that a document with these votes is good."""
        logs = np.log(self.rates[:, np.arange(patterns.shape[1]), patterns + 1]).sum(2) + np.log(self.prior + 1e-9)[:, None]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def _features(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed distinct words of each text with their offsets, and its measures on a common scale."""
    words = find_words(text)
    owner = np.repeat(np.arange(len(text)), np.diff(words.offsets))
    keys = distinct(owner * FEATURES + (words.hashes % np.uint64(FEATURES)).astype(np.int64))
    offsets = np.searchsorted(keys, np.arange(len(text) + 1) * FEATURES)
    measured = _measures(text)
    return keys % FEATURES, offsets, np.concatenate([np.log1p(measured), measured[:, [0, 2, 4]], np.ones((len(text), 1))], 1)


def _by_slices(text: pa.Array, compute: Callable[[pa.Array], tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """Results of ``compute`` for all texts; its working memory is that of a slice."""
    parts = [compute(part.column("text")) for part in slices([pa.RecordBatch.from_arrays([text], ["text"])])]
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def _training_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``_features``, but with the number of words of each text instead of offsets."""
    slots, offsets, dense = _features(text)
    return slots.astype(np.int32), np.diff(offsets), dense


class LinearScorer:
    """Logistic regression on hashed words and measures, trained on probabilities instead of labels."""

    def __init__(self, text: pa.Array, target: np.ndarray, epochs: int = 40) -> None:
        slots, sizes, dense = _by_slices(text, _training_features)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.lowest, self.highest = dense.min(0), dense.max(0)
        self.centre, self.scale = dense.mean(0), dense.std(0) + 1e-6
        self.centre[-1], self.scale[-1] = 0, 1
        dense = (dense - self.centre) / self.scale
        self.words, self.dense = np.zeros(FEATURES), np.zeros(dense.shape[1])
        each = 1 / np.sqrt(np.maximum(np.diff(offsets), 1))
        owner = np.repeat(np.arange(len(text)), np.diff(offsets))
        squares, dense_squares = np.full(FEATURES, 1e-8), np.full(dense.shape[1], 1e-8)
        for _ in range(epochs):
            error = (self._chance(slots, offsets, dense) - target) / len(target)
            grad = np.bincount(slots, (error * each)[owner], FEATURES) + 1e-6 * self.words
            dense_grad = error @ dense
            squares += grad**2
            dense_squares += dense_grad**2
            self.words -= 0.1 * grad / np.sqrt(squares)
            self.dense -= 0.3 * dense_grad / np.sqrt(dense_squares)

    def _chance(self, slots: np.ndarray, offsets: np.ndarray, dense: np.ndarray) -> np.ndarray:
        sums = row_sums(self.words[slots], offsets) / np.sqrt(np.maximum(np.diff(offsets), 1))
        return 1 / (1 + np.exp(-np.clip(sums + dense @ self.dense, -30, 30)))

    def score(self, text: pa.Array) -> np.ndarray:
        slots, offsets, dense = _features(text)
        dense = np.clip(dense, self.lowest, self.highest)  # nothing was learned beyond, such as about longer texts
        return self._chance(slots, offsets, (dense - self.centre) / self.scale)


VOTES = T.StructType().add("votes", T.ArrayType(T.ByteType()))


def _sample_texts(documents: DataFrame) -> pa.Array:
    """At most SAMPLE different texts, those with the lowest hashes, long ones in passages; only hashes are compared among all documents."""
    texts = documents.where("text != ''").select(F.xxhash64("text").alias("h"), "text")
    last = texts.select("h").distinct().orderBy("h").limit(SAMPLE).agg(F.max("h")).first()[0]
    return texts.where(F.col("h") <= F.lit(last)).select("h", spread_passages("text", SAMPLE_CHARS)).distinct().orderBy("h", "text").limit(SAMPLE).toArrow()["text"].combine_chunks()


def score_quality(documents: DataFrame) -> DataFrame:
    """``documents`` with ``votes`` (one per labeller), ``posterior`` (of the votes alone), ``score`` (of the trained scorer, 0 to 1)
    and ``good`` (score of a half or more).

    Votes are counted over all documents. Null and empty texts get votes like any other text and score 0. Repeated
    rows are scored one by one, and input columns named like the results are replaced. An empty table stays empty.
    """
    documents = documents.drop("votes", "posterior", "score", "good")
    voted = add_columns(documents, VOTES, lambda batch: [pa.array(list(votes(batch.column("text"))), pa.list_(pa.int8()))])
    counts = checkpoint_lineage(voted.groupBy("votes").count()).toPandas()
    result = T.StructType([*VOTES.fields]).add("posterior", "double").add("score", "double").add("good", "boolean")
    if counts.empty:
        return add_columns(documents, result, lambda batch: [pa.nulls(0, t) for t in (pa.list_(pa.int8()), pa.float64(), pa.float64(), pa.bool_())])
    labels = LabelModel(np.array(counts["votes"].tolist(), np.int8), counts["count"].to_numpy(float))
    text = _sample_texts(documents)
    scorer = LinearScorer(text, labels.posterior(*_by_slices(text, lambda part: (votes(part),)))) if len(text) else None
    shipped = documents.sparkSession.sparkContext.broadcast((labels, scorer))

    def run(batch):
        labels, scorer = shipped.value
        text = batch.column("text")
        given = votes(text)
        scores = scorer.score(text) if scorer else np.zeros(len(text))
        scores = np.where(np.diff(find_words(text).offsets) > 0, scores, 0.0)
        return [pa.array(list(given), pa.list_(pa.int8())), pa.array(labels.posterior(given)), pa.array(scores), pa.array(scores >= 0.5)]

    return add_columns(documents, result, run)


def document_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned without labels."""
    return score_quality(read_table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")
