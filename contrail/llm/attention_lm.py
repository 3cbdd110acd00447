"""Language-model scores of whole documents from causal self-attention over subword ids.

A small attention model predicts the class of the next subword from the subwords before it; each subword's share
of its class completes the probability. How often subwords occur and follow each other is counted over all training
documents, in tables of fixed size. The attention weights are fitted on all of them too: in each round, slices of a share of the documents
start from the same weights and train side by side, and the next round starts from their mean. For all this, the texts are encoded once. They are cut
into windows that overlap, so that every subword is scored once and with context, many windows at a time.

Beside it stands a word-frequency score. Its counts cover all training documents and are never held in one place:
slices of documents list their distinct words, the lists are dealt out by hash and summed, and the counts
travel back to the slices.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from copy import copy
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.arrow_text import Words, equal_rows, find_words, row_sums, slices
from contrail.session import new_work_dir, read_table

#: Rounds of training; each takes the documents whose hash, modulo the last number, lies before its bound and not before the last round's.
ROUNDS = (1, 2, 4, 8)
#: Training goes over few documents several times, until it has made about so many steps.
STEPS = 800
#: What one stands for where fractions are added up as whole numbers.
SCALE = 1 << 48
CLASSES = 32
SINGLE = 19
KNOWN = 2047
WINDOW = 24
CONTEXT = 6
WIDTH = 8
#: Positions of a window whose attention is computed together.
BLOCK = 8
BATCH = 160
#: Windows of each training step.
TRAINED = 320
SHARD_ROWS = 4096
#: Larger slices repeat fewer words.
COUNTED_BYTES = 4 << 20
#: Counts handed to Spark at a time.
COUNTED_ROWS = 1 << 16
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The byte-level vocabulary in a rank file, and the length of each of its subwords in bytes."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, file)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(word) for word in ranks]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


class WordEncoder:
    """Subword ids of words, each as it stands after a space; words met before aren't encoded again."""

    MOST_WORDS = 1 << 20

    def __init__(self, path: str) -> None:
        self.encoding, self.lengths = load_encoding(path)
        self.end = len(self.lengths)
        self.keys, self.starts, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        if len(self.keys) > self.MOST_WORDS:
            self.keys, self.starts, self.sizes, self.ids = (x[:0] for x in (self.keys, self.starts, self.sizes, self.ids))
        ids = np.array(self.encoding.encode_ordinary((b" " + b" ".join(pieces)).decode("utf-8", "replace")), np.int32)
        begins = np.cumsum([0, *(len(p) + 1 for p in pieces)])
        at = np.searchsorted(np.cumsum(self.lengths[ids]) - self.lengths[ids], begins)
        order = np.argsort(all_keys := np.concatenate([self.keys, keys]), kind="stable")
        self.keys = all_keys[order]
        self.starts = np.concatenate([self.starts, at[:-1] + len(self.ids)])[order]
        self.sizes = np.concatenate([self.sizes, np.diff(at)])[order]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, words: Words, keys: np.ndarray, first: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subword ids of all texts, each followed by one end, and each text's offsets in them.

        ``keys`` are the distinct hashes of ``words``, ``first`` where each occurs first and ``place`` each word's number among them.
        """
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            data, stops = words.data.tobytes(), np.append(words.starts[1:], len(words.data))[first[new]]
            self._learn(keys[new], [data[a:b].split(None, 1)[0] for a, b in zip(words.starts[first[new]].tolist(), stops.tolist(), strict=True)])
            if len(self.keys) < len(keys) or (self.keys[np.searchsorted(self.keys, keys) % len(self.keys)] != keys).any():
                return self.encode(words, keys, first, place)
            at = np.searchsorted(self.keys, keys)
        number, start = self.sizes[at].take(place), self.starts[at].take(place)
        text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))  # room for one end after each text
        ends = np.cumsum(number)
        out = np.full(int(number.sum()) + len(words.offsets) - 1, self.end, np.int32)
        inside = np.arange(int(number.sum()))
        out[inside + np.repeat(text, number)] = self.ids.take(inside + np.repeat(start - ends + number, number))
        return out, np.concatenate([[0], ends])[words.offsets] + np.arange(len(words.offsets))


def frequent_subwords(count: np.ndarray) -> np.ndarray:
    """The KNOWN most frequent subwords, in order; the end, which has the last id, is always one of them."""
    frequent = np.argsort(-count, kind="stable")[:KNOWN]
    if len(count) - 1 not in frequent:
        frequent[-1] = len(count) - 1
    return frequent


def table_rows(count: np.ndarray) -> np.ndarray:
    """Each subword's row in the model's tables; rare subwords share the last one."""
    number = np.full(len(count), KNOWN, np.int32)
    number[frequent_subwords(count)] = np.arange(KNOWN)
    return number


def count_pairs(ids: np.ndarray, offsets: np.ndarray, number: np.ndarray) -> np.ndarray:
    """How often each row of the tables follows each other one; texts begin after an end."""
    before = np.roll(ids, 1)
    before[offsets[:-1]] = len(number) - 1
    return np.bincount(number[before].astype(np.int64) * (KNOWN + 1) + number[ids], minlength=(KNOWN + 1) ** 2)


class AttentionModel:
    """Classes of subwords, next-class frequencies and one layer of causal attention.

    The attention weights are fitted on the texts in ``ids``; ``learn`` goes on with others. ``count`` and ``pairs`` are the frequencies of subwords and of
    pairs of table rows; without them, those of the same texts are taken.
    """

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, vocabulary: int, seed: int = 3, count: np.ndarray | None = None, pairs: np.ndarray | None = None) -> None:
        count = np.bincount(ids, minlength=vocabulary) if count is None else count
        frequent, self.number = frequent_subwords(count), table_rows(count)
        pairs = (count_pairs(ids, offsets, self.number) if pairs is None else pairs).reshape(KNOWN + 1, -1)
        self.classes = self._group(pairs, count, frequent)
        weight = count + 0.1
        self.rare_share = self._share(weight).astype(np.float32)
        # chance of each subword after each other one, smoothed towards its overall frequency
        weight = np.bincount(self.number, weight, KNOWN + 1)
        seen = (pairs > 0).sum(1, keepdims=True) + 1
        pairs = (pairs + seen * (weight / weight.sum())) / (pairs.sum(1, keepdims=True) + seen)
        row_class = np.full(KNOWN + 1, CLASSES - 1)
        row_class[:KNOWN] = self.classes[frequent]
        follow = np.stack([pairs[:, row_class == c].sum(1) for c in range(CLASSES)], 1) + 1e-9
        self.follow = np.log(follow).astype(np.float32)
        self.inside = np.log(pairs / follow[:, row_class]).astype(np.float32)
        random = np.random.default_rng(seed)
        shapes = {"query": (KNOWN + 1, WIDTH), "key": (KNOWN + 1, WIDTH), "value": (KNOWN + 1, WIDTH), "query_at": (WINDOW, WIDTH), "key_at": (WINDOW, WIDTH), "out": (WIDTH, CLASSES)}
        self.weights = {k: random.normal(0, 0.2, shape).astype(np.float32) for k, shape in shapes.items()}
        self.mask = np.tri(WINDOW, dtype=np.float32)
        self.squares = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.weights["out"][:] = 0  # without any text, the frequencies alone make the model
        self.learn(ids, offsets, -(-STEPS * TRAINED * WINDOW // max(1, len(ids))))

    def _share(self, weight: np.ndarray) -> np.ndarray:
        """log of each rare subword's part of all rare ones; 0 for the others, which have tables of their own."""
        rare = self.number == KNOWN
        return np.where(rare, np.log(weight / weight[rare].sum()), 0)

    @staticmethod
    def _group(pairs: np.ndarray, count: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        """Frequent subwords stand alone; the others are grouped by what follows them."""
        classes = np.full(len(count), CLASSES - 1, np.int32)  # rare subwords
        classes[frequent[:SINGLE]] = np.arange(SINGLE)
        classes[-1] = SINGLE
        rows = SINGLE + np.flatnonzero(frequent[SINGLE:] != len(count) - 1)
        rest = frequent[rows]
        if len(rest) > 1:
            column = np.append(np.minimum(classes[frequent], SINGLE + 1), SINGLE + 1)
            table = np.stack([pairs[rows][:, column == c].sum(1) for c in range(SINGLE + 2)], 1)
            rates = np.sqrt((table + 0.5) / (table.sum(1, keepdims=True) + 0.5))
            rates -= rates.mean(0)
            order = rest[np.argsort(rates @ np.linalg.svd(rates, full_matrices=False)[2][0], kind="stable")]
            groups = CLASSES - SINGLE - 2
            classes[order] = SINGLE + 1 + np.minimum(np.cumsum(count[order]) * groups // (count[order].sum() + 1), groups - 1)
        return classes

    def _windows(self, offsets: np.ndarray, context: int = CONTEXT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First target of each window, the text's end behind it, and how many of its targets the one before scores."""
        counts, fresh = np.diff(offsets), WINDOW - context
        number = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // fresh)), 0)
        text = np.repeat(np.arange(len(counts)), number)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
        return offsets[text] + turn * fresh, offsets[text + 1], np.where(turn > 0, context, 0)

    def _attend(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """What every position gathers from those up to it, and how; ``rows`` are (window, position)."""
        w = self.weights
        query, key, value = w["query"].take(rows, 0) + w["query_at"], w["key"].take(rows, 0) + w["key_at"], w["value"].take(rows, 0)
        focus = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
        np.clip(focus, -60, 60, out=focus)  # exponentials of more don't fit single precision
        for stop in range(BLOCK, WINDOW + BLOCK, BLOCK):  # no position looks at later ones
            part = focus[:, stop - BLOCK : stop, :stop]
            np.exp(part, out=part)
        focus *= self.mask
        total = focus @ np.ones((WINDOW, 1), np.float32)  # faster than a sum over short rows
        return (focus @ value) / total, total, focus, query, key, value

    def _class_chances(self, pooled: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Log-chance of each class, up to a constant, after positions with these rows."""
        logits = pooled @ self.weights["out"]
        logits += self.follow.take(rows, 0)
        return np.clip(logits, -80, 80, out=logits)

    def _inputs(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the subwords before each target (an end before a text's first), and the targets; -1 past the text."""
        at = starts[:, None] + np.arange(WINDOW)
        inside = at < ends[:, None]
        targets = np.where(inside, ids.take(np.where(inside, at, 0)), -1)
        return self.number.take(ids.take(np.where(inside & (at > 0), at - 1, len(ids) - 1))), targets

    def learn(self, ids: np.ndarray, offsets: np.ndarray, passes: int = 1) -> None:
        """Fit the attention weights to all windows of the texts, ``passes`` times in random order."""
        starts, ends, _ = self._windows(offsets, context=0)
        if not len(starts):
            return
        random = np.random.default_rng(len(ids))
        order = np.concatenate([random.permutation(len(starts)) for _ in range(passes)])
        for part in np.split(order, range(TRAINED, len(order), TRAINED)):
            rows, targets = self._inputs(ids, starts[part], ends[part])
            pooled, total, focus, query, key, value = self._attend(rows)
            focus /= total
            error = self._class_chances(pooled.reshape(-1, WIDTH), rows.ravel())
            np.exp(error, out=error)
            targets = targets.ravel()
            inside = targets >= 0
            error *= (inside / (error @ np.ones(CLASSES, np.float32) * len(error)))[:, None]
            error[np.arange(len(error)), self.classes[targets]] -= inside.astype(np.float32) / len(error)
            back = (error @ self.weights["out"].T).reshape(pooled.shape)
            # what a position pulls on its focus, less the mean under that focus
            to_focus = back @ np.ascontiguousarray(value.transpose(0, 2, 1))
            to_focus -= (back * pooled) @ np.ones((WIDTH, 1), np.float32)
            to_focus *= focus
            to = {"query": to_focus @ key, "key": to_focus.transpose(0, 2, 1) @ query, "value": focus.transpose(0, 2, 1) @ back}
            grads = {"out": pooled.reshape(-1, WIDTH).T @ error, "query_at": to["query"].sum(0), "key_at": to["key"].sum(0)}
            order = np.argsort(rows.ravel().astype(np.int16), kind="stable")
            found = rows.ravel()[order]
            begins = np.flatnonzero(np.diff(found, prepend=-1))
            # only the rows that occur have changed
            sums = np.add.reduceat(np.concatenate([x.reshape(-1, WIDTH) for x in to.values()], 1).take(order, 0), begins, axis=0)
            steps = [(name, slice(None), grad) for name, grad in grads.items()]
            steps += [(name, found[begins], grad) for name, grad in zip(to, np.split(sums, len(to), 1), strict=True)]
            for name, at, grad in steps:
                self.squares[name][at] += grad**2
                self.weights[name][at] -= 0.1 * grad / (np.sqrt(self.squares[name][at]) + 1e-8)

    def state(self) -> np.ndarray:
        """The attention weights and what steers their steps, in one row."""
        return np.concatenate([x.ravel() for part in (self.weights, self.squares) for x in part.values()])

    def at_state(self, state: np.ndarray) -> AttentionModel:
        """A copy with another state; the frequencies are shared."""
        other, parts = copy(self), iter(np.split(state.astype(np.float32), np.cumsum([x.size for x in self.weights.values()] * 2)[:-1]))
        other.weights, other.squares = ({k: next(parts).reshape(v.shape).copy() for k, v in self.weights.items()} for _ in range(2))
        return other

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """log10 of each text's probability: all its subwords and the end."""
        starts, ends, known = self._windows(offsets)
        chance = self.rare_share[ids].astype(np.float64)
        for at in range(0, len(starts), BATCH):
            part = slice(at, at + BATCH)
            rows, targets = self._inputs(ids, starts[part], ends[part])
            fresh = np.flatnonzero((targets >= 0) & (np.arange(WINDOW) >= known[part, None]))
            before, targets = rows.ravel().take(fresh), targets.ravel().take(fresh)
            logits = self._class_chances(self._attend(rows)[0].reshape(-1, WIDTH).take(fresh, 0), before)
            hit = logits.ravel().take(np.arange(0, logits.size, CLASSES) + self.classes.take(targets))
            total = np.log(np.exp(logits, out=logits) @ np.ones(CLASSES, np.float32))
            inside = self.inside.ravel().take(before * (KNOWN + 1) + self.number.take(targets))
            place = (starts[part, None] + np.arange(WINDOW)).ravel().take(fresh)
            chance[place] += hit + inside - total
        return row_sums(chance, offsets) / np.log(10)


def _encoded(text: pa.Array, encoder: WordEncoder) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words = find_words(text)
    keys, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    return words, keys, place, *encoder.encode(words, keys, first, place)


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the ``subwords`` of every text, its end included, as the bytes of their ids; kept in a folder, to be read many times."""
    kind = _id_type(path)

    def run(batches):
        encoder = WordEncoder(path)
        for batch in slices(batches, limit=COUNTED_BYTES):
            ids, offsets = _encoded(batch.column("text"), encoder)[3:]
            bounds = pa.array(offsets * kind.itemsize, pa.int32())
            subwords = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, bounds.buffers()[1], pa.py_buffer(ids.astype(kind))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), subwords], ["doc_id", "subwords"])

    folder = new_work_dir(documents.sparkSession, "subwords")
    documents.select("doc_id", "text").mapInArrow(run, "doc_id long, subwords binary").write.option("compression", "zstd").parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _id_type(path: str) -> np.dtype:
    """The smallest type that holds every subword id and the end."""
    return np.min_scalar_type(len(load_encoding(path)[1]))


def _count_all(encoded: DataFrame, path: str, size: int, count: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all encoded texts of ``count``, which makes ``size`` numbers of the subword ids and offsets of some of them."""
    kind = _id_type(path)

    def run(batches):
        total = np.zeros(size, np.int64)
        for batch in slices(batches, "subwords", COUNTED_BYTES):
            subwords = batch.column("subwords")
            bounds = np.frombuffer(subwords.buffers()[1], np.int32)[subwords.offset : subwords.offset + len(subwords) + 1] // kind.itemsize
            ids = np.frombuffer(subwords.buffers()[2], kind)[bounds[0] : bounds[-1]].astype(np.int32)
            total += count(ids, (bounds - bounds[0]).astype(np.int64))
        for places in np.split(found := np.flatnonzero(total), range(COUNTED_ROWS, len(found), COUNTED_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), pa.array(total[places])], ["place", "n"])

    sums = encoded.select("subwords").mapInArrow(run, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, np.int64)
    total[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return total


def train_model(documents: DataFrame, path: str) -> AttentionModel | None:
    """A model with the frequencies of all texts, its attention weights fitted on all of them; None without any."""
    vocabulary = len(load_encoding(path)[1]) + 1
    encoded = encode_documents(documents, path)
    count = _count_all(encoded, path, vocabulary, lambda ids, offsets: np.bincount(ids, minlength=vocabulary))
    if not count[:-1].any():
        return None
    number = table_rows(count)
    pairs = _count_all(encoded, path, (KNOWN + 1) ** 2, lambda ids, offsets: count_pairs(ids, offsets, number))
    model = AttentionModel(np.zeros(0, np.int32), np.zeros(1, np.int64), vocabulary, count=count, pairs=pairs)
    passes = int(-(-STEPS * TRAINED * WINDOW // count.sum()))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS[-1]))
    shipped, state = documents.sparkSession.sparkContext.broadcast(model), model.state()
    for first, stop in zip((0, *ROUNDS), ROUNDS, strict=False):
        state = _train_round(encoded.where((share >= first) & (share < stop)), path, shipped, state, passes, int(count.sum()))
    shipped.destroy()
    return model.at_state(state)


def _train_round(encoded: DataFrame, path: str, model: Broadcast[AttentionModel], state: np.ndarray, passes: int, subwords: int) -> np.ndarray:
    """The mean of the states that slices of the documents reach from ``state``, weighted by their ``subwords``."""

    def train(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        learner = model.value.at_state(state)
        learner.learn(ids, offsets, passes)
        # whole numbers add up to the same sum in any order
        return np.rint(np.append(learner.state(), 1).astype(np.float64) * (len(ids) / subwords * SCALE)).astype(np.int64)

    total = _count_all(encoded, path, len(state) + 1, train)
    return (total[:-1] / total[-1]).astype(np.float32) if total[-1] else state


PART = "slice string, shard int, keys binary, counts binary, doc_ids array<long>, held_out array<boolean>, offsets array<int>, place binary, scores array<double>"


def _write_slices(documents: DataFrame, model: AttentionModel | None, path: str, shards: int, folder: str) -> DataFrame:
    """Each slice's documents with their model scores, and its distinct words by shard, written to ``folder``."""
    shipped = documents.sparkSession.sparkContext.broadcast(model)
    types = pa.schema([("slice", pa.string()), ("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("offsets", pa.list_(pa.int32())), ("place", pa.binary()), ("scores", pa.list_(pa.float64()))])

    def run(batches):
        encoder = WordEncoder(path)
        for batch in slices(batches, limit=COUNTED_BYTES):
            words, keys, place, ids, starts = _encoded(batch.column("text"), encoder)
            scores = shipped.value.score(ids, starts) if shipped.value else np.zeros(batch.num_rows)
            held_out = batch.column("held_out").to_numpy(zero_copy_only=False)
            train = np.repeat(~held_out, np.diff(words.offsets))
            counts = np.bincount(place[train], minlength=len(keys))
            name = os.urandom(16).hex()
            rows = [{"slice": name, "shard": -1, "doc_ids": batch.column("doc_id").to_pylist(), "held_out": held_out, "offsets": words.offsets, "place": place.astype(np.int32).tobytes(), "scores": scores}]
            bounds = np.searchsorted(keys, np.array([(i << 64) // shards for i in range(1, shards)], np.uint64))
            for shard, (k, c) in enumerate(zip(np.split(keys, bounds), np.split(counts, bounds), strict=True)):
                if len(k):
                    rows.append({"slice": name, "shard": shard, "keys": k.tobytes(), "counts": c.astype(np.int32).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, types)

    documents.mapInArrow(run, PART).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _count_words(parts: DataFrame) -> DataFrame:
    """For each slice and shard, the training count of every word the slice listed; row ``slice`` null has the shard's totals."""

    def run(batches):
        for group in equal_rows(batches, ["shard"]):
            keys = [np.frombuffer(k, np.uint64) for k in group.column("keys").to_pylist()]
            counts = np.concatenate([np.frombuffer(c, np.int32) for c in group.column("counts").to_pylist()])
            _, place = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(place, counts).astype(np.int64)
            split = np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])
            shard = group.column("shard")[0].as_py()
            yield pa.RecordBatch.from_pydict(
                {
                    "slice": pa.array([*group.column("slice").to_pylist(), None], pa.string()),
                    "shard": pa.array([shard] * (len(keys) + 1), pa.int32()),
                    "counts": pa.array([*(c.tobytes() for c in split), None], pa.binary()),
                    "tokens": pa.array([None] * len(keys) + [int(total.sum())], pa.int64()),
                    "distinct": pa.array([None] * len(keys) + [int((total > 0).sum())], pa.int64()),
                }
            )

    dealt = parts.where("shard >= 0").select("slice", "shard", "keys", "counts").repartition("shard").sortWithinPartitions("shard")
    return dealt.mapInArrow(run, "slice string, shard int, counts binary, tokens long, distinct long")


def score_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Model and word-frequency scores for every row of ``doc_id``, ``text`` and ``held_out``.

    Both learn from all rows that aren't ``held_out`` (null counts as held out). Words are split at white space, A-Z
    lower-cased, and each text closes with an end that counts as a token, so null and empty texts are one token long. ``score`` is the
    attention model's log10 probability of the text, 0 if there was nothing to learn from; ``base_score`` adds up
    log10((c + 1) / (N + V + 1)) with a token's count c, all N tokens and V distinct ones in training texts. ``n_known`` counts the
    tokens with c > 0. Repeated rows count as often as they occur. Further columns are ignored.
    ``path`` is a rank file of a byte-level vocabulary, by default the one in the folder TOKENIZER_DIR names.
    """
    spark = documents.sparkSession
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    size = documents.groupBy("held_out").count().collect()
    ends = sum(r["count"] for r in size if not r["held_out"])
    shards = 1 + sum(r["count"] for r in size) // SHARD_ROWS
    folder = new_work_dir(spark, "word-counts")
    parts = _write_slices(documents, train_model(documents.where("NOT held_out"), path), path, shards, f"{folder}/slices")
    _count_words(parts).write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    totals = counted.agg(F.sum("tokens").alias("n"), F.sum("distinct").alias("v")).first()
    tokens, distinct = (totals["n"] or 0) + ends, (totals["v"] or 0) + (ends > 0)
    each = np.log10(tokens + distinct + 1)

    def finish(batches):
        for group in equal_rows(batches, ["slice"]):
            group = group.sort_by("shard")
            counts = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(c, np.int64) for c in group.column("counts").to_pylist()[1:])])
            doc_ids, held_out, offsets, place, scores = (group.column(x)[0].as_py() for x in ("doc_ids", "held_out", "offsets", "place", "scores"))
            counts, offsets = counts[np.frombuffer(place, np.int32)], np.array(offsets)
            n_tokens = np.diff(offsets) + 1
            base = row_sums(np.log10(counts + 1), offsets) + np.log10(ends + 1) - n_tokens * each
            known = row_sums(counts > 0, offsets) + (ends > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(held_out, pa.bool_()), pa.array(n_tokens), pa.array(known), pa.array([tokens] * len(base), pa.int64()), pa.array(base), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    texts = parts.where("shard = -1").select("slice", "shard", F.lit(None).cast("binary").alias("counts"), "doc_ids", "held_out", "offsets", "place", "scores")
    back = texts.unionByName(counted.where("slice IS NOT NULL").select("slice", "shard", "counts"), allowMissingColumns=True)
    back = back.repartition("slice").sortWithinPartitions("slice")
    return back.mapInArrow(finish, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them."""
    documents = read_table(spark, base_dir, "documents")
    return score_documents(documents.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 7 == 2).alias("held_out")))
