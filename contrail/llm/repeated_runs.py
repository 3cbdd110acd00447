"""Passages of a text that repeat periodically, such as a looping sentence, and texts without the repeats.

A run is a stretch of consecutive words with smallest period q, in which words q apart are the same, that is at least MIN_REPEATS
periods and MIN_WORDS words long and can't be extended. Runs are searched at scales that double. At each scale the words are cut into
blocks, and a block's exact copies among the following words are where the sum of squared differences is 0. That sum
is computed for all distances at once by convolution, exactly, with a number-theoretic transform. Every copy is compared word by word and
extended both ways. A run with a period from B up to 2B always holds a whole block of B words and its copy one period later.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.arrow_text import mix, slices

MIN_WORDS = 24
MIN_REPEATS = 3
FIRST_BLOCK = 8
#: A prime whose predecessor is divisible by 2**23, and a generator of its multiplicative group.
PRIME, GENERATOR = 998_244_353, 3
#: Numbers that are transformed at a time.
BATCH = 1 << 18

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The powers 0 to ``size`` - 1 of a root of unity of order 2 * ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * size), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(size, np.int64)
    at = 1
    while at < size:
        powers[at : 2 * at] = powers[:at] * pow(root, at, PRIME) % PRIME
        at *= 2
    return powers


def correlate(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each row the sums of blocks[i] * windows[i + d] modulo PRIME, for every d below the number of columns of ``blocks``.

    Windows have a power of two of columns, twice as many as blocks.
    """
    rows, size = windows.shape
    backwards = np.zeros_like(windows)
    backwards[:, 0], backwards[:, : size // 2 : -1] = blocks[:, 0], blocks[:, 1:]
    both = np.concatenate([backwards, windows])
    half = size // 2
    while half:
        both = both.reshape(2 * rows, -1, 2, half)
        low, high = both[:, :, 0], both[:, :, 1]
        both = np.stack([(low + high) % PRIME, (low - high) % PRIME * _roots(half, False) % PRIME], 2)
        half //= 2
    both = both.reshape(2, rows, size)
    out, half = both[0] * both[1] % PRIME, 1
    while half < size:
        out = out.reshape(rows, -1, 2, half)
        low, high = out[:, :, 0], out[:, :, 1] * _roots(half, True) % PRIME
        out = np.stack([(low + high) % PRIME, (low - high) % PRIME], 2)
        half *= 2
    return out.reshape(rows, size)[:, : size // 2] * pow(size, -1, PRIME) % PRIME


def block_copies(values: np.ndarray, starts: np.ndarray, block: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and distances, from ``distance`` on below ``distance`` + ``block``, at which blocks have no mismatch."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    step = max(1, BATCH // block)
    for at in range(0, len(starts), step):
        some = starts[at : at + step]
        blocks = values[some[:, None] + np.arange(block)]
        windows = values[some[:, None] + distance + np.arange(2 * block)]
        squares = np.concatenate([np.zeros((len(some), 1), np.int64), np.cumsum(windows * windows % PRIME, 1)], 1)
        squares = (squares[:, block : 2 * block] - squares[:, :block] + (blocks * blocks % PRIME).sum(1, keepdims=True)) % PRIME
        row, far = np.nonzero((squares - 2 * correlate(blocks, windows)) % PRIME == 0)
        found.append((some[row], far + distance))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _reach(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on, in the direction of ``step``, equal those ``distance`` later."""
    count, size = 0, 64
    while True:
        first = at + step * count
        some = np.arange(first, min(first + size, len(words) - distance)) if step > 0 else np.arange(first, max(first - size, -1), -1)
        if not len(some):
            return count
        differ = words[some] != words[some + distance]
        if differ.any():
            return count + int(differ.argmax())
        count, size = count + len(some), 2 * size


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of each run, in order, among numbered ``words``; none is longer than ``longest``."""
    n, block = len(words), FIRST_BLOCK
    # what lies behind the end has numbers of its own
    values = (mix(np.arange(n + 4 * max(longest, MIN_WORDS), dtype=np.uint64) + np.uint64(1 << 40)) % np.uint64(PRIME)).astype(np.int64)
    values[:n] = (mix(words.astype(np.uint64)) % np.uint64(PRIME)).astype(np.int64)
    order = np.argsort(words, kind="stable")
    back = np.full(n, 4 * n + 4 * MIN_WORDS)  # words until the same one comes again
    again = words[order[1:]] == words[order[:-1]]
    back[order[:-1][again]] = (order[1:] - order[:-1])[again]
    runs: dict[tuple[int, int], int] = {}
    while max(MIN_REPEATS * block, MIN_WORDS) <= longest or block == FIRST_BLOCK:
        # only a block whose words all come again soon enough can have a copy, and inside a known run there is nothing new
        whole = back[: n // block * block].reshape(-1, block)
        starts = np.flatnonzero(whole.max(1) < 2 * block) * block
        ends = np.zeros(n + 1, np.int64)
        for start, end in runs:
            ends[start] = max(ends[start], end)
        ends = np.maximum.accumulate(ends)
        starts = starts[ends[starts] < np.minimum(starts + 3 * block, n)]
        seeds = [block_copies(values, starts, block, d) for d in ((0, block) if block == FIRST_BLOCK else (block,))]
        start, distance = (np.concatenate(x) for x in zip(*seeds, strict=True))
        new = (distance > 0) & (ends[start] < start + block + distance)
        start, distance = start[new], distance[new]
        order = np.lexsort((start, distance))
        start, distance = start[order], distance[order]
        firsts = np.flatnonzero(np.diff(distance, prepend=0))
        for d, places in zip(distance[firsts].tolist(), np.split(start, firsts[1:]), strict=False):
            at = 0
            while at < len(places):
                s = int(places[at])
                after = s + _reach(words, s, d, 1)
                before = s - _reach(words, s - 1, d, -1)
                if after - before + d >= max(MIN_WORDS, MIN_REPEATS * d):
                    runs.setdefault((before, after + d), d)  # distances ascend, so a multiple of the period comes too late
                at = max(at + 1, int(np.searchsorted(places, after - block, "right")))
        block *= 2
    return np.array(sorted((a, b - a, d) for (a, b), d in runs.items()), np.int64).reshape(-1, 3)


def find_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of its text by start and period, and ``collapsed``, the text without the repeats.

    Words stand between ASCII white space; upper and lower case differ. ``start`` is the number of a word, counted from 0. A word is dropped if a
    run holds it after the run's first period; the others are joined by single spaces. Null texts and texts without words have no runs and an
    empty ``collapsed``. Repeated rows stay repeated; further columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches):
        for batch in slices(batches):
            texts = [_WORD.findall(text or "") for text in batch.column("text").to_pylist()]
            sizes = np.array([len(words) for words in texts])
            # every text ends with a word of its own, so no run reaches into the next one
            firsts = np.concatenate([[0], np.cumsum(sizes + 1)])
            numbers = np.empty(firsts[-1], np.int64)
            inside = np.ones(len(numbers), bool)
            inside[firsts[1:] - 1] = False
            numbers[inside] = pa.array([word for words in texts for word in words], pa.string()).dictionary_encode().indices.to_numpy()
            numbers[~inside] = len(numbers) + np.arange(len(texts))
            runs = find_runs(numbers, int(sizes.max()))
            owner = np.searchsorted(firsts, runs[:, 0], "right") - 1
            found, collapsed = [[] for _ in texts], []
            for i, (start, length, period) in zip(owner.tolist(), runs.tolist(), strict=True):
                found[i].append({"start": start - int(firsts[i]), "length": length, "period": period})
            for words, own in zip(texts, found, strict=True):
                if own:
                    change = np.zeros(len(words) + 1, np.int64)
                    for r in own:
                        change[r["start"] + r["period"]] += 1
                        change[r["start"] + r["length"]] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                collapsed.append(" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return documents.mapInArrow(run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(repeats: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most repeats (nulls without any), and digests of all runs and the collapsed text."""
    # a has more repeats than b if a.length / a.period > b.length / b.period, in whole numbers
    more = lambda a, b: a["length"].cast("decimal(19,0)") * b["period"] > b["length"].cast("decimal(19,0)") * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(more(b, a), b).otherwise(a))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return repeats.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
