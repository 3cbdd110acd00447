"""Arrow and numpy helpers shared by the text operators.

Operators run inside ``mapInArrow``: Spark hands over record batches of
documents, and these helpers cut them into slices of bounded text size, so a
task's memory depends on the slice, not on the number or length of documents
in a batch. One very long document forms a slice of its own and is processed whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive pieces of the batches holding about ``limit`` bytes of ``column`` each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = int(ends[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def add_columns(documents: DataFrame, added: T.StructType, compute: Callable[[pa.RecordBatch], list[pa.Array]], leave_out: tuple[str, ...] = ()) -> DataFrame:
    """``documents`` with the columns ``added``, which ``compute`` returns for each slice of rows.

    Columns named in ``leave_out`` aren't returned; columns named like an added one are replaced.
    """
    documents = documents.drop(*added.names)
    kept = [f for f in documents.schema if f.name not in leave_out]

    def run(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *compute(batch)], [*(f.name for f in kept), *added.names])

    return documents.mapInArrow(run, T.StructType([*kept, *added.fields]))


def spread_passages(text: str, longest: int, kept: int | None = None, passages: int = 5) -> Column:
    """Column ``text`` to learn from: itself up to ``longest`` characters; a longer text gives equal passages from its start to its end.

    The passages have ``kept`` characters in all, by default ``longest``.
    """
    size, each = F.char_length(text), (kept or longest) // passages
    start = lambda i: F.floor(i * (size - each) / (passages - 1)).cast("int") + 1
    parts = F.transform(F.sequence(F.lit(0), F.lit(passages - 1)), lambda i: F.substring(text, start(i), F.lit(each)))
    return F.when(size > longest, F.array_join(parts, " ")).otherwise(F.col(text)).alias(text)


class Words(NamedTuple):
    """The words of some texts: the texts' bytes, where words start in them, the words' hashes, and each text's offsets in the words."""

    data: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def find_words(text: pa.Array, apart: np.ndarray = _SPACE) -> Words:
    """Words between ASCII white space, A-Z lower-cased. Null texts have none.

    ``apart`` tells for each of the 256 bytes whether it stands between words instead.
    """
    text = pc.ascii_lower(pc.fill_null(text, ""))
    bounds = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    if bounds[0] == bounds[-1]:
        return Words(np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    data = np.frombuffer(text.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds -= bounds[0]
    space = apart[data]
    first = np.concatenate([[True], space[:-1]])
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & ~space)
    if not len(starts):
        return Words(data, starts, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    # sum of byte * base^position over each word, shifted back to position 0
    powers = _powers(int(BASE), len(data))
    values = np.where(space, np.uint64(0), data + np.uint64(1))
    values *= powers
    hashes = mix(np.add.reduceat(values, starts) * _powers(pow(int(BASE), -1, 1 << 64), len(data))[starts])
    return Words(data, starts, hashes, np.searchsorted(starts, bounds))


_KEPT_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 to base^(n-1) modulo 2^64, kept for the next slice."""
    if len(_KEPT_POWERS.get(base, ())) < n:
        powers = np.full(max(n, SLICE_BYTES), np.uint64(base))
        powers[0] = 1
        _KEPT_POWERS[base] = np.multiply.accumulate(powers)
    return _KEPT_POWERS[base][:n]


def code_points(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts in one array, and the offsets of each text in it."""
    text = pc.fill_null(text, "")
    offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(text).to_numpy(zero_copy_only=False), dtype=np.int64)])
    if not offsets[-1]:
        return np.zeros(0, np.uint32), offsets
    bounds = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1]
    data = memoryview(text.buffers()[2])[bounds[0] : bounds[-1]]
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32), offsets


def equal_rows(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows with equal keys, from batches ordered by them."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
            change[0] |= bool(waiting) and waiting[-1].column(key)[-1].as_py() != values[0]
        start = 0
        for end in np.flatnonzero(change):
            if end > start:
                waiting.append(batch.slice(start, end - start))
            yield pa.Table.from_batches(waiting)
            waiting, start = [], end
        waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorts, which is faster than hashing for many integers."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; rows without values get 0."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a multiply and xor-shift finaliser)."""
    hashes = hashes * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(32)
    return hashes


class Tally:
    """Counts per 64-bit key, merged whenever many parts have piled up."""

    def __init__(self) -> None:
        self.keys, self.counts, self.waiting = [], [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        if counts is None:
            keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.waiting += len(keys)
        if self.waiting > 2_000_000:
            keys, counts = self.merged()
            self.keys, self.counts, self.waiting = [keys], [counts], len(keys) // 2

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.keys:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys, place = np.unique(np.concatenate(self.keys), return_inverse=True)
        return keys, np.bincount(place, np.concatenate(self.counts), len(keys)).astype(np.int64)
