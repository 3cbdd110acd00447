"""Byte-level byte-pair encoding and decoding with a public vocabulary.

Texts are split into pieces, and a task encodes each distinct piece once: the bytes of all new pieces of a slice of documents are merged
side by side, in the order of the vocabulary's ranks. The ids then go to the places where the piece stands. Nothing is shuffled, and no
document needs another one.
"""

from __future__ import annotations

import base64
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.arrow_text import slices
from contrail.session import read_table

#: The pattern that the vocabulary's ranks were made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Pieces whose ids a task keeps for the next documents, about.
KEPT_PIECES = 1 << 18
#: Stands behind all ranks, where neighbours form nothing known.
NOTHING = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a file with one base64 string and one number a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class PieceEncoder:
    """Token ids of pieces, each encoded as a whole. ``ranks`` must hold all single bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        halves = ((ranks.get(whole[:cut]), ranks.get(whole[cut:]), rank) for whole, rank in ranks.items() for cut in range(1, len(whole)))
        pairs = np.array([(left << 32 | right, rank) for left, right, rank in halves if left is not None and right is not None], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0])]
        # the last one stands behind all pairs
        self.pairs, self.ranks = np.append(pairs[:, 0], np.iinfo(np.int64).max), np.append(pairs[:, 1], NOTHING).astype(np.int32)

    def _formed(self, tokens: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What the tokens at ``at`` form with the next one of their piece."""
        after = np.minimum(at + 1, len(tokens) - 1)
        pairs = tokens[at].astype(np.int64) << 32 | tokens[after]
        found = np.searchsorted(self.pairs, pairs)
        return np.where((self.pairs[found] == pairs) & (piece[at] == piece[after]) & (after > at), self.ranks[found], NOTHING)

    def encode(self, pieces: pa.StringArray) -> pa.ListArray:
        """Each step merges, in every piece, the neighbours that form the lowest rank, wherever they stand; pieces without any are done."""
        sizes = np.diff(np.frombuffer(pieces.buffers()[1], np.int32)[: len(pieces) + 1])
        tokens = self.bytes[np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[: sizes.sum()]]
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        formed = self._formed(tokens, piece, np.arange(len(tokens)))
        done = [(piece[:0], tokens[:0])]
        while len(tokens):
            starts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            lowest = np.repeat(np.minimum.reduceat(formed, starts), np.diff(np.append(starts, len(tokens))))
            more = lowest < NOTHING
            done.append((piece[~more], tokens[~more]))
            tokens, piece, formed, lowest = tokens[more], piece[more], formed[more], lowest[more]
            at = np.flatnonzero(formed == lowest)
            # of pairs that overlap, as in "aaa", every other one is merged
            turn = np.arange(len(at))
            begins = np.diff(at - turn, prepend=-1) > 0
            at = at[(turn - np.maximum.accumulate(np.where(begins, turn, 0))) % 2 == 0]
            tokens[at] = formed[at]
            kept = np.ones(len(tokens), bool)
            kept[at + 1] = False
            tokens, piece, formed = tokens[kept], piece[kept], formed[kept]
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            formed[changed] = self._formed(tokens, piece, changed)
        piece, tokens = map(np.concatenate, zip(*done, strict=True))
        offsets = np.concatenate([[0], np.cumsum(np.bincount(piece, minlength=len(pieces)))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens[np.argsort(piece, kind="stable")]))


def encode_texts(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and token ``ids`` of every row of ``doc_id`` and ``text``.

    Whole texts are encoded, without special tokens: their strings are ordinary text. Null and empty texts have no ids.
    Repeated rows stay repeated; further columns are ignored. ``ranks`` must hold all single bytes.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(PieceEncoder(ranks))

    def run(batches):
        split = regex.compile(SPLIT)
        known, encoded = {}, pa.array([], pa.list_(pa.int32()))
        for batch in slices(batches):
            found = [split.findall(text) for text in batch.column("text").fill_null("").to_pylist()]
            if len(known) > KEPT_PIECES:
                known, encoded = {}, encoded[:0]
            new = list(set(chain.from_iterable(found)).difference(known))
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            encoded = pa.concat_arrays([encoded, shipped.value.encode(pa.array(new, pa.string()))])
            ids = encoded.take(pa.array(map(known.__getitem__, chain.from_iterable(found)), pa.int32()))
            tokens = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(), dtype=np.int64)])
            offsets = tokens[np.cumsum([0, *map(len, found)])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.flatten())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(ids: str, ranks: dict[bytes, int]) -> Column:
    """The bytes that the tokens in column ``ids`` stand for, one after the other; null for null, an error for an unknown id."""
    names = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        names[rank] = piece.hex()
    table = F.split(F.lit(",".join(names)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.element_at(table, i + 1)), ""))


def token_digests(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number of tokens, and digests of the ids and of the text read back from them."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_ids("ids", ranks), 256).alias("decoded_sha256"),
    )


def document_tokens_job(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token digests of every document; ``vocabulary`` is a rank file, by default the one in the folder that TOKENIZER_DIR names."""
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return token_digests(encode_texts(read_table(spark, base_dir, "documents"), ranks), ranks)
