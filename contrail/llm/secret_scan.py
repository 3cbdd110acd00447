"""Secret scanning: fixed credential formats plus a guess-cost estimate of password-like values.

Three formats are matched everywhere: assignments to credential names, access
key ids and long hexadecimal runs. Values that follow a credential word in
looser prose ("the password is ...") are judged by how many guesses they would
cost an attacker: dynamic programming finds the cheapest way to build the value
from common words, dates, repeats, keyboard walks and brute-force characters,
and only values that stay expensive count as secrets.
"""

from __future__ import annotations

import json
import math
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.arrow_text import add_columns, slices
from contrail.session import read_table

KINDS = ("assign", "access", "hex", "guess")
CREDENTIAL = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGN = re.compile(rf"""({CREDENTIAL})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A credential word, up to three spaces, quotes, signs or "is", and the value up to white space or a quote.
CONTEXT_WORD = r"(?i:password|passwd|passphrase|passcode|pwd|secret|token|api[_-]?key|credentials?)"
CONTEXT = re.compile(rf"""{CONTEXT_WORD}["']?\s{{0,3}}(?:[:=]+|(?i:is)\s)\s{{0,3}}["']?([^\s"']+)""", re.ASCII)
#: The same formats for a linear-time scan that finds the texts worth a closer look.
ANY = rf"""{CREDENTIAL}["']? *[:=] *["']?[A-Za-z0-9+/_.=-]{{6}}|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}|{CONTEXT_WORD}["']?\s{{0,3}}(?:[:=]+|(?i:is)\s)"""

#: log10 of the guesses from which a value counts as a secret.
MIN_LOG_GUESSES = 10.0
KEYBOARD = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:(?:19|20)?\d\d)")
LOG_DATES = math.log10(365 * 100)
REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)
LONGEST_WORD = 20


def common_words(vocabulary: str | None = None) -> dict[str, int]:
    """Whole words of a tokenizer's vocabulary file and their rank, frequent words first.

    ``vocabulary`` is a JSON tokenizer file whose word ends are marked ``</w>``; by default
    the one in the folder named by TOKENIZER_DIR. It is read once, where the job is built.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocab = json.load(file)["model"]["vocab"]
    ranked = sorted((i, w[:-4]) for w, i in vocab.items() if w.endswith("</w>") and len(w) > 6 and w[:-4].isalpha())
    return {w: rank for rank, (_, w) in enumerate(ranked, 1)}


def _brute_force(char: str) -> float:
    return math.log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def log_guesses(value: str, words: dict[str, int]) -> float:
    """log10 of the guesses for the cheapest segmentation of ``value``; 0 for an empty one."""
    lower, n = value.lower(), len(value)
    segments: list[list[tuple[int, float]]] = [[] for _ in range(n)]  # by start: end and cost
    for i in range(n):
        segments[i].append((i + 1, _brute_force(value[i])))
        for j in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            if rank := words.get(lower[i:j]):
                segments[i].append((j, math.log10(rank + 1) + (0.3 if value[i:j] != lower[i:j] else 0)))
        if match := DATE.match(value, i):
            segments[i].append((match.end(), LOG_DATES))
        if match := REPEAT.match(value, i):
            block = match[1]
            segments[i].append((match.end(), sum(map(_brute_force, block)) + math.log10(len(match[0]) // len(block))))
        for row in KEYBOARD:
            for line in (row, row[::-1]):
                at, end = line.find(lower[i]), i + 1
                while at >= 0 and end < n and at + end - i < len(line) and line[at + end - i] == lower[end]:
                    end += 1
                if end - i >= 3:
                    segments[i].append((end, math.log10(2 * len(line) * (end - i))))
    cost = [0.0] + [math.inf] * n
    for i in range(n):
        for end, price in segments[i]:
            cost[end] = min(cost[end], cost[i] + price)
    return cost[n]


def find_secrets(text: str, words: dict[str, int], min_log_guesses: float = MIN_LOG_GUESSES) -> list[tuple[str, int, int, int, int]]:
    """Kind, start and end of each match and of the secret value in it, ordered by start, then kind."""
    found = [("assign", *m.span(), *m.span(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), *m.span()) for m in HEX.finditer(text)]
    known = {(s, e) for _, _, _, s, e in found}
    for m in CONTEXT.finditer(text):
        value = m[1].rstrip(".,;:!?)]}>")
        start = m.start(1)
        if (start, start + len(value)) not in known and log_guesses(value, words) >= min_log_guesses:
            found.append(("guess", start, start + len(value), start, start + len(value)))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _suspects(text: pa.Array) -> pa.BooleanArray:
    """Which texts may hold secrets."""
    return pc.fill_null(pc.match_substring_regex(text, ANY), False)


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), *(T.StructField(x, T.LongType()) for x in ("start", "end", "value_start", "value_end"))]))


def scan_secrets(documents: DataFrame, words: dict[str, int], min_log_guesses: float = MIN_LOG_GUESSES) -> DataFrame:
    """All columns of ``documents`` and ``secrets``, the spans found in each ``text``.

    Offsets are code points, ends exclusive. Null and empty texts have no spans; repeated
    rows are scanned one by one; an input column named ``secrets`` is replaced.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(words)
    offsets = ("start", "end", "value_start", "value_end")
    kind = pa.list_(pa.struct([("kind", pa.string()), *((x, pa.int64()) for x in offsets)]))

    def scan(batch):
        spans: list[list] = [[] for _ in range(batch.num_rows)]
        text = batch.column("text")
        for i in np.flatnonzero(_suspects(text).to_numpy(zero_copy_only=False)):
            spans[i] = [dict(zip(("kind", *offsets), x, strict=True)) for x in find_secrets(text[int(i)].as_py(), shipped.value, min_log_guesses)]
        return [pa.array(spans, kind)]

    return add_columns(documents, T.StructType([T.StructField("secrets", SPANS)]), scan)


def _redacted(text: str, found: list[tuple[str, int, int, int, int]], mark: str) -> str:
    parts, done = [], 0
    for start, end in sorted(span[3:] for span in found):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_secrets(documents: DataFrame, words: dict[str, int], mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret value in ``text`` replaced by ``mark``; texts without one stay as they are.

    Overlapping values are replaced as one. Rows, columns and null texts are kept.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(words)

    def redact(batches):
        for batch in slices(batches):
            text = batch.column("text")
            suspect = _suspects(text)
            old = text.filter(suspect).to_pylist()
            new = [_redacted(x, find_secrets(x, shipped.value), mark) for x in old]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pc.replace_with_mask(text, suspect, pa.array(new, text.type)))

    return documents.mapInArrow(redact, documents.schema)


def document_secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document: matches per fixed format, and all spans as ``kind:start:end``."""
    found = scan_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"), common_words())
    base = F.filter("secrets", lambda x: x["kind"] != "guess")
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(written(base), 256).alias("base_sha256"), written("secrets").alias("spans"))
