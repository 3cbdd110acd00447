"""Byte pairs against the tokenizer's own library, and periodic runs against a search over all periods."""

import hashlib
import os
import random
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from contrail.llm import byte_pairs, repeated_runs

TEXTS = "doc_id long, text string, ids string, runs int"


def table(spark, texts):
    """Made-up documents, with further columns whose names clash with the results'."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], TEXTS)


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))


def test_tokens_equal_the_library(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    draw = lambda letters, most: "".join(rng.choice(letters) for _ in range(rng.randrange(1, most)))
    texts = [None, "", "   ", "a" * 50_000, " \n\n x", "don't <|endoftext|> été 日本語 🎉🎉 \0\x1c\x85", "don't <|endoftext|> été 日本語 🎉🎉 \0\x1c\x85"]
    texts += [draw("aab", 60) for _ in range(150)] + [draw("etaoinshr .,'\n1", 200) for _ in range(150)] + [draw("=-_./ ", 90) for _ in range(80)] + [draw("abcdefghijklmnopqrstuvwxyz", 2000)]
    encoded = byte_pairs.encode_texts(table(spark, texts), ranks)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    assert got == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for r in byte_pairs.token_digests(encoded, ranks).collect():
        ids = got[r.doc_id]
        assert r[1:] == (len(ids), sha(" ".join(map(str, ids)).encode()), sha((texts[r.doc_id] or "").encode()))
    assert byte_pairs.encode_texts(table(spark, texts).limit(0), ranks).count() == 0


def plain_runs(words):
    """All runs by trying every period."""
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        at = 0
        while at < n - q:
            end = at
            while end < n - q and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(24, 3 * q):
                found.setdefault((at, end + q - at), q)
            at = end + 1
    return sorted((a, length, q) for (a, length), q in found.items())


def test_runs_equal_a_search_over_all_periods(spark):
    # made-up texts: loops of all kinds, some inside others or side by side
    rng, texts = random.Random(7), [None, "", "  \n", "the " * 30_000, "The the " * 40, "once upon a time"]
    for _ in range(250):
        words = []
        while len(words) < rng.choice([20, 200, 600]):
            unit = [rng.choice("abcdefgh" if rng.random() < 0.5 else "ab") for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 15, 16, 17, 40, 90]))]
            words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 400)]
        texts.append(" ".join(words))
    texts.append(" ".join(f"w{i % 4001}" for i in range(12_100)))
    got = {r.doc_id: r for r in repeated_runs.find_repeats(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 10_000 else {3: [(0, 30_000, 1)]}.get(i, [(0, 12_100, 4001)])
        assert [tuple(r) for r in got[i].runs] == runs
        spare = {j for start, length, q in runs for j in range(start + q, start + length)}
        assert got[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in spare)
    assert sum(len(r.runs) for r in got.values()) > 300
    digests = {r.doc_id: r for r in repeated_runs.run_digests(repeated_runs.find_repeats(table(spark, texts))).collect()}
    assert digests[0][1:6] == (0, None, None, None, None) and digests[3][1:6] == (1, 0, 30_000, 1, 30_000_000)
    for i, r in digests.items():
        best = max(got[i].runs, key=lambda x: (x.length / x.period, -x.start, -x.period), default=None)
        assert best is None or r[2:5] == tuple(best)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in got[i].runs).encode()).hexdigest()
    assert repeated_runs.find_repeats(table(spark, texts).where(F.lit(False))).count() == 0


def test_correlation_by_transform():
    rng = np.random.default_rng(0)
    x, y = rng.integers(0, repeated_runs.PRIME, (5, 16)), rng.integers(0, repeated_runs.PRIME, (5, 32))
    plain = [[sum(int(a) * int(b) for a, b in zip(x[r], y[r, d:], strict=False)) % repeated_runs.PRIME for d in range(16)] for r in range(5)]
    assert repeated_runs.correlate(x, y).tolist() == plain


def test_one_very_long_word(spark, ranks):
    # a made-up word: a step for each of its letters over all of them would take minutes
    word = "".join(map(chr, np.random.default_rng(5).integers(97, 123, 30_000)))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    started = time.monotonic()
    assert byte_pairs.encode_texts(table(spark, [word]), ranks).first().ids == library.encode_ordinary(word)
    assert time.monotonic() - started < 60
