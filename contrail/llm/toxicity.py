"""Toxicity scores from a bidirectional gated recurrent network over windows of words.

Every word enters the network with two kinds of evidence learned from labelled documents: how much more often the
word itself, and the strongest letter sequence in it, occurs in toxic documents. The letters catch spellings and
endings never seen before. The network reads each window in both directions, attention pools
its states, and the highest window score is the document's, so one insult in a long text counts.

The network is trained in numpy on a bounded sample of labelled documents; scoring runs over all
overlapping windows of all texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrow_text import BASE, SLICE_BYTES, Words, add_columns, distinct, find_words, mix, slices, spread_passages
from contrail.session import read_table

#: Labelled clean and toxic documents to learn from, at most, the longest that are taken whole, and how many characters longer ones give.
SAMPLE = (2400, 700)
SAMPLE_CHARS = 5_000
PASSAGE_CHARS = 2_000
SLOTS = 1 << 23
LETTERS = 5
WINDOW = 24
STRIDE = 18
HIDDEN = 6
TOXIC = 0.3
BATCH = 2048
#: Evidence is kept in steps of 1/16.
STEPS = 16


def _letter_slots(words: Words) -> np.ndarray:
    """Table slot of the letters (bytes, the space before a word included) that end at each byte."""
    slots = np.empty(len(words.data), np.int32)
    for at in range(0, len(slots), SLICE_BYTES):
        first = max(0, at - LETTERS + 1)
        data = words.data[first : at + SLICE_BYTES].astype(np.uint64)
        hashes = np.zeros(len(data), np.uint64)
        for back in range(LETTERS):
            hashes[back:] *= BASE
            hashes[back:] += data[: len(data) - back]
        slots[at : at + SLICE_BYTES] = (mix(hashes) % np.uint64(SLOTS))[at - first :]
    return slots


def _words_by_slices(texts: pa.Array) -> Words:
    """``find_words`` of many texts, taken slice by slice so that its working memory stays small."""
    parts = [find_words(batch.column("text")) for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])])]
    data, starts, hashes, offsets = [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in parts:
        starts.append(part.starts + sum(map(len, data)))
        offsets.append(part.offsets[1:] + sum(map(len, hashes)))
        data.append(part.data)
        hashes.append(part.hashes)
    return Words(*map(np.concatenate, (data, starts, hashes, offsets)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.clip(x, -30, 30, out=x)
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class ToxicityModel:
    """Evidence tables and network weights."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, odds: float = 1.0, seed: int = 5) -> None:
        words = _words_by_slices(texts)
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(words.offsets))
        # bytes before the first word count as the first text's
        byte_owner = np.repeat(owner, np.diff(np.concatenate([[0], words.starts[1:], [len(words.data)]]))) if len(owner) else owner
        word_slots, letter_slots = (words.hashes % np.uint64(SLOTS)).astype(np.int32), _letter_slots(words)
        inputs = np.zeros((len(owner) + 1, 4), np.float32)
        side = np.zeros(len(texts), np.int8)  # half of either kind
        for kind in (toxic, ~toxic):
            side[np.flatnonzero(kind)[::2]] = 1
        for half in (0, 1, None):  # the network sees each half with the other half's evidence, as it will see new texts
            of_word, of_byte = (slice(None), slice(None)) if half is None else (side[owner] != half, side[byte_owner] != half)
            self.word_table = self._evidence(word_slots[of_word], owner[of_word], toxic)
            self.letter_table = self._evidence(letter_slots[of_byte], byte_owner[of_byte], toxic)
            if half is not None:
                inputs[:-1][side[owner] == half] = self.inputs(words)[:-1][side[owner] == half]
        random = np.random.default_rng(seed)
        self.weights = {
            name: random.normal(0, 0.3, shape).astype(np.float32)
            for name, shape in {"in": (2, 3 * HIDDEN, 4), "state": (2, 3 * HIDDEN, HIDDEN), "attend": (2 * HIDDEN,), "out": (2 * HIDDEN + 1,)}.items()
        }
        self._fit(inputs, words.offsets, toxic, random)
        self.slope, self.shift = 1.0, 0.0
        self._calibrate(self._strongest(inputs, words.offsets), toxic)
        self.shift += float(np.log(odds * max((~toxic).sum(), 1) / max(toxic.sum(), 1)))  # toxic texts are rarer outside the sample

    @staticmethod
    def _evidence(slots: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """log of how much more often a slot occurs in toxic documents, each document counted once."""
        found = np.zeros((2, SLOTS), np.int32)
        start = 0
        while start < len(owner):  # some whole documents at a time
            end = int(np.searchsorted(owner, owner[min(start + SLICE_BYTES, len(owner)) - 1], "right"))
            seen = distinct(owner[start:end].astype(np.int64) * SLOTS + slots[start:end])
            np.add.at(found, (toxic[seen // SLOTS].astype(np.int64), seen % SLOTS), 1)
            start = end
        slot = np.flatnonzero(found.any(0))
        clean_count, bad_count = found[:, slot]
        share = max(toxic.sum(), 1) / max(len(toxic) - toxic.sum(), 1)
        doubt = 1 + toxic.sum() / 200
        table = np.zeros(SLOTS, np.int8)
        table[slot] = (np.log((bad_count + doubt) / (clean_count * share + doubt)) * STEPS).round()
        return table

    def inputs(self, words: Words) -> np.ndarray:
        """Evidence of each word: of itself, of its strongest letters, a constant, and of all its letters on average; a last row of padding."""
        out = np.zeros((len(words.hashes) + 1, 4), np.float32)
        if len(words.hashes):
            out[:-1, 0] = self.word_table.take((words.hashes % np.uint64(SLOTS)).astype(np.int32))
            letters = self.letter_table.take(_letter_slots(words))
            out[:-1, 1] = np.maximum.reduceat(letters, words.starts)
            out[:-1, 3] = np.add.reduceat(letters, words.starts, dtype=np.int32) / (STEPS * np.diff(words.starts, append=len(letters)))
            out[:-1, :2] /= STEPS
            out[:-1, 2] = 1
        return out

    @staticmethod
    def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word of each window and its text; together they cover all words, each next one overlapping the last."""
        counts = np.diff(offsets)
        number = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
        text = np.repeat(np.arange(len(counts)), number)
        return offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * STRIDE, text

    def _gather(self, inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Inputs by position in the window, kind and window."""
        at = starts + np.arange(WINDOW)[:, None]
        at = np.where(at < ends, at, len(inputs) - 1)
        return np.stack([column.take(at) for column in np.ascontiguousarray(inputs.T)], 1)

    def _forward(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Logit of each window."""
        w, n = self.weights, x.shape[2]
        states = np.empty((WINDOW, 2 * HIDDEN, n), np.float32)
        steps = {}
        for side in (0, 1):
            state = np.zeros((HIDDEN, n), np.float32)
            for t in range(WINDOW) if side == 0 else range(WINDOW - 1, -1, -1):
                drive, pull = w["in"][side] @ x[t], w["state"][side] @ state
                gates = _sigmoid(drive[: 2 * HIDDEN] + pull[: 2 * HIDDEN])
                update, reset = gates[:HIDDEN], gates[HIDDEN:]
                new = 2 * _sigmoid(2 * (drive[2 * HIDDEN :] + reset * pull[2 * HIDDEN :])) - 1
                if keep:
                    steps[side, t] = state, pull[2 * HIDDEN :], update, reset, new
                state = new + update * (state - new)
                states[t, side * HIDDEN : (side + 1) * HIDDEN] = state
        focus = w["attend"] @ states
        focus[x[:, 2] == 0] = -30
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = (states * focus[:, None]).sum(0)
        return w["out"][:-1] @ pooled + w["out"][-1], {"steps": steps, "states": states, "focus": focus, "pooled": pooled} if keep else {}

    def _gradients(self, x: np.ndarray, error: np.ndarray, kept: dict) -> dict[str, np.ndarray]:
        w = self.weights
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"][:-1], grads["out"][-1] = kept["pooled"] @ error, error.sum()
        to_pool = w["out"][:-1, None] * error
        states, focus = kept["states"], kept["focus"]
        to_focus = (states * to_pool).sum(1)
        to_focus = focus * (to_focus - (focus * to_focus).sum(0))
        grads["attend"] = (states * to_focus[:, None]).sum((0, 2))
        to_states = focus[:, None] * to_pool + to_focus[:, None] * w["attend"][:, None]
        for side in (0, 1):
            back = np.zeros((HIDDEN, x.shape[2]), np.float32)
            for t in range(WINDOW - 1, -1, -1) if side == 0 else range(WINDOW):
                state, pull, update, reset, new = kept["steps"][side, t]
                back = back + to_states[t, side * HIDDEN : (side + 1) * HIDDEN]
                to_new = back * (1 - update) * (1 - new**2)
                to_gates = np.concatenate([back * (state - new) * update * (1 - update), to_new * pull * reset * (1 - reset), to_new])
                grads["in"][side] += to_gates @ x[t].T
                to_gates[2 * HIDDEN :] *= reset
                grads["state"][side] += to_gates @ state.T
                back = back * update + w["state"][side].T @ to_gates
        return grads

    def _fit(self, inputs: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, random: np.random.Generator, steps: int = 400) -> None:
        """Learn from the window with the strongest evidence of each document and the next four of each clean one."""
        starts, text = self.windows(offsets)
        if not len(starts):
            return
        x = self._gather(inputs, starts, offsets[text + 1])
        strength = x[:, :2].max((0, 1))
        order = np.lexsort((-strength, text))
        first = np.searchsorted(text[order], text[order])
        turn = np.arange(len(order)) - first
        chosen = order[(turn == 0) | (turn < 5) & ~toxic[text[order]]]
        x, target = x[:, :, chosen], toxic[text[chosen]].astype(np.float32)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step = 0
        while step < steps:
            shuffled = random.permutation(len(chosen))
            for at in range(0, len(chosen), 128):
                part, step = shuffled[at : at + 128], step + 1
                logit, kept = self._forward(x[:, :, part], keep=True)
                error = (_sigmoid(logit.copy()) - target[part]) / len(part)
                for name, grad in self._gradients(x[:, :, part], error, kept).items():
                    first, second = moments[name]
                    first += 0.1 * (grad - first)
                    second += 0.01 * (grad**2 - second)
                    self.weights[name] -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)

    def _strongest(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Highest logit of any window per text; minus infinity for texts without words."""
        starts, text = self.windows(offsets)
        best = np.full(len(offsets) - 1, -np.inf)
        for at in range(0, len(starts), BATCH):
            part = text[at : at + BATCH]
            np.maximum.at(best, part, self._forward(self._gather(inputs, starts[at : at + BATCH], offsets[part + 1]))[0])
        return best

    def _calibrate(self, best: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic curve from a text's strongest window to the chance that the text is toxic."""
        best, toxic = best[np.isfinite(best)], toxic[np.isfinite(best)]
        for _ in range(2000):
            error = _sigmoid(self.slope * best + self.shift) - toxic
            self.slope = max(0.1, self.slope - 0.02 * float((error * best).mean()))
            self.shift -= 0.2 * float(error.mean())

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance that each text is toxic; 0 for texts without words."""
        words = find_words(texts)
        best = self._strongest(self.inputs(words), words.offsets)
        return np.where(np.isfinite(best), _sigmoid(self.slope * np.maximum(best, -1e3) + self.shift), 0.0)


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit a model to at most SAMPLE documents of either ``toxic`` label; None unless both occur.

    Texts over SAMPLE_CHARS give passages spread over them. One that is toxic somewhere may be clean in all of these,
    so long toxic texts are used only where short ones don't fill the sample.
    """
    number = {r["toxic"]: r["count"] for r in labels.where("toxic IN (0, 1)").groupBy("toxic").count().collect()}
    if len(number) < 2:
        return None
    order = F.xxhash64(F.lit(1), "doc_id")
    texts = documents.where("text IS NOT NULL").select("doc_id", "text")
    usable = texts.select("doc_id", (F.char_length("text") > SAMPLE_CHARS).alias("long")).join(labels.select("doc_id", "toxic"), "doc_id")
    usable = usable.groupBy("doc_id", "toxic").agg(F.min("long").alias("long"))
    clean = usable.where("toxic = 0").orderBy(order, "doc_id").limit(SAMPLE[0])
    toxic = usable.where("toxic = 1").orderBy("long", order, "doc_id").limit(SAMPLE[1])
    sample = texts.join(F.broadcast(clean.union(toxic).drop("long")), "doc_id").select("doc_id", spread_passages("text", SAMPLE_CHARS, PASSAGE_CHARS), "toxic")
    sample = sample.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    toxic = sample["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return None
    return ToxicityModel(sample["text"].combine_chunks(), toxic, number[1] / number[0])


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from TOXIC on, else 0).

    Null and empty texts score 0, and so do all without a model. Whole texts are read, whatever their length;
    repeated rows are scored one by one; input columns named like the results are replaced.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    def run(batch):
        scores = shipped.value.score(batch.column("text")) if shipped.value else np.zeros(batch.num_rows)
        return [pa.array(scores), pa.array((scores >= TOXIC).astype(np.int32))]

    return add_columns(documents, T.StructType().add("score", "double").add("predicted", "integer"), run)


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that a model learned from ``labels`` doesn't find toxic, with all their columns."""
    named = documents.withColumnsRenamed({"score": "_score", "predicted": "_predicted"})
    kept = score_toxicity(named, learn_toxicity(documents, labels)).where("predicted = 0").drop("score", "predicted")
    return kept.withColumnsRenamed({"_score": "score", "_predicted": "predicted"})


def document_toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = learn_toxicity(documents, read_table(spark, base_dir, "labels").where(~held_out))
    return score_toxicity(documents, model).drop("text")
