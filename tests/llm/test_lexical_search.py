"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from contrail.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(docs, items):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: TERM.findall((text or "").translate(lower))
    counts = [(i, Counter(terms(t))) for i, t in docs]
    number, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = {}
    for item, text in items:
        found = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * number // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0 and doc is not None:
                found.append((-score, doc))
        out[item] = [(r + 1, doc, -score) for r, (score, doc) in enumerate(sorted(found)[:10])]
    return {k: v for k, v in out.items() if v}


@pytest.mark.parametrize("queries", [7, 2048])
def test_ranking_equals_scoring_everything(spark, monkeypatch, queries):
    # made-up texts: topics with words of their own, copies that tie, accents, signs and capitals, very long and empty ones
    monkeypatch.setattr(lexical_search, "QUERIES", queries)
    rng = random.Random(3)
    word = lambda topic: f"t{topic}w{int(rng.paretovariate(0.6)) % 300}" if rng.random() < 0.7 else f"Common{int(rng.paretovariate(0.8)) % 50}"
    texts = [" ".join(word(i % 9) for _ in range(rng.randrange(1, 120))) for i in range(2500)]
    texts += [texts[5]] * 30 + [None, "", "?!", "Été-ÉTÉ été", "common1 " * 50_000]
    docs = [(7 * i % 10_007, t) for i, t in enumerate(texts)] + [(None, texts[5])]
    items = [(i, texts[rng.randrange(2500)][:300]) for i in range(20)] + [(20, texts[5]), (21, "Été, common1!"), (22, None), (23, "unknown"), (24, "")]
    got: dict[int, list] = {}
    found = lexical_search.rank_documents(
        spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, terms string"),
        spark.createDataFrame([(*i, 1) for i in [*items, items[0]]], "item_id long, text string, score int"),
    )
    for r in found.collect():
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    assert {k: sorted(v) for k, v in got.items()} == plain_ranking(docs, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.rank_documents(none, one).collect() == []
    assert lexical_search.rank_documents(one.withColumnRenamed("item_id", "doc_id"), one.limit(0)).collect() == []
