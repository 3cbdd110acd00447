"""Conversations as training text, with token ids and a loss mask over assistant turns.

A whole conversation is rendered into one text and encoded once, with the offsets of every
token. The turns' spans and the tokens' spans are both in order, so binary search tells which
tokens belong to assistant texts. The template's marks are control tokens of their own, so no
token ever reaches from a mark into a text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
#: A rendered conversation longer than this continues in another part, cut between turns.
PART_CHARS = 1 << 20
ROWS_PER_BATCH = 256


def escape(text: str) -> str:
    """Text in which no mark can be read: ``<|`` gets a backslash, and so does one that has some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """The tokenizer in the JSON file ``path`` with the template's marks as control tokens.

    By default it is the byte-level one in the folder that TOKENIZER_DIR names.
    """
    tokenizer = Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of ``(role, text)`` turns, and where the assistant's texts stand in it."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, END]
        length += len(head) + len(body) + len(END)
    return "".join(parts), spans


def in_spans(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens (rows of start and end, in order) lie in one of the ordered ``spans``."""
    if not spans:
        return np.zeros(len(offsets), bool)
    starts, ends = np.array(spans).T
    at = np.searchsorted(starts, offsets[:, 0], "right") - 1
    return (at >= 0) & (offsets[:, 1] <= ends[at])


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, int, list[tuple[str, str]]]]:
    """Id, number of the part and turns of each conversation, from rows in order."""
    current, part, turns, length = object(), 0, [], 0
    for batch in batches:
        for conv, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "text")), strict=True):
            if conv != current or length > PART_CHARS:
                if turns:
                    yield current, part, turns
                current, part, turns, length = conv, (part + 1 if conv == current else 0), [], 0
            turns.append((role or "", text or ""))
            length += len(turns[-1][1])
    if turns:
        yield current, part, turns


FORMATTED = "conv_id long, part int, formatted string, token_ids array<int>, loss array<boolean>, offsets array<int>"


def format_conversations(conversations: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One row per conversation: ``formatted`` text, ``token_ids``, their ``offsets`` (each token's start and
    end, as one flat list of code points) and the ``loss`` mask over assistant texts.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role``, ``text``. Turns go by ``turn``, equal ones
    by role, then text; repeated rows are repeated turns. Null roles and texts count as empty, rows without ``conv_id``
    form one conversation. A conversation of more than PART_CHARS characters goes on in the next ``part``, in order
    in the same partition, so that memory stays bounded; marks separate turns, so its tokens are the same.
    Further columns are ignored.
    """

    def encode(batches):
        tokenizer = load_tokenizer(tokenizer_path)
        rows = []
        for conv, part, turns in _conversations(batches):
            text, spans = render(turns)
            encoded = tokenizer.encode(text, add_special_tokens=False)
            offsets = np.array(encoded.offsets, np.int32).reshape(-1, 2)
            rows.append((conv, part, text, encoded.ids, in_spans(offsets, spans), offsets.ravel()))
            if len(rows) >= ROWS_PER_BATCH or len(text) > PART_CHARS // 4:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    ordered = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(encode, FORMATTED)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.list_(pa.int32()))
    names = ("conv_id", "part", "formatted", "token_ids", "loss", "offsets")
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns a formatted text was made of."""
    return [(unescape(role), unescape(text)) for role, text in TURNS.findall(formatted)]


def loss_texts(formatted: str, offsets: np.ndarray, loss: np.ndarray) -> list[str]:
    """The unescaped texts under the loss mask: one per run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], loss.astype(np.int8), [0]])))
    return [unescape(formatted[offsets[2 * a] : offsets[2 * b - 1]]) for a, b in edges.reshape(-1, 2)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says, read back from its text, tokens and mask.

    Per ``conv_id``: turns, digest of all roles and texts, characters and digest of the texts under the loss mask,
    and length of the formatted text. Takes the result of ``format_conversations`` as it is: parts of a
    conversation follow each other in one partition.
    """

    def digest(batches):
        current, rows = None, []
        for batch in batches:
            columns = [batch.column(x) for x in ("conv_id", "part", "formatted", "offsets", "loss")]
            for i in range(batch.num_rows):
                conv, part, text = (c[i].as_py() for c in columns[:3])
                offsets, loss = (c[i].values.to_numpy(zero_copy_only=False) for c in columns[3:])
                if part == 0:
                    if current:
                        rows.append(current)
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text):
                    current[1] += 1
                    current[2].update(f"{role}\n{said}\n".encode())
                for said in loss_texts(text, offsets, loss):
                    current[3] += len(said)
                    current[4].update(said.encode())
                current[5] += len(text)
            yield _digest_batch(rows)
            rows = []
        yield _digest_batch([current] if current else [])

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest_batch(rows: list[list]) -> pa.RecordBatch:
    columns = list(zip(*((r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]) for r in rows), strict=True)) or [()] * 6
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
