"""Learning toxicity from a full sample of documents fits into little memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from contrail.llm import toxicity
from contrail.llm.arrow_text import find_words


def test_evidence_is_gathered_in_little_memory(monkeypatch):
    monkeypatch.setattr(toxicity.ToxicityModel, "_fit", lambda *_: None)
    monkeypatch.setattr("contrail.llm.arrow_text._KEPT_POWERS", {})
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(900)) for i in range(1200)])
    tracemalloc.start()
    toxicity.ToxicityModel(texts, np.arange(len(texts)) % 4 == 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250e6, peak


def test_words_by_slices_are_the_words_of_the_texts():
    texts = pa.array(["", "  one Two", None, "three " * 200_000, " ", "four"])
    for got, expected in zip(toxicity._words_by_slices(texts), find_words(texts), strict=True):
        assert np.array_equal(got, expected)
