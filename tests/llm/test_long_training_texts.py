"""Models learn from long texts as well as from short ones."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contrail.llm import attention_lm, quality_labels, secret_scan, toxicity
from contrail.llm.arrow_text import spread_passages


def test_passages_are_spread_over_the_text(spark):
    texts = ["short", "é" * 10, "0123456789" * 10, "", None]
    got = [r.text for r in spark.createDataFrame([(t,) for t in texts], "text string").select(spread_passages("text", 10)).collect()]
    assert got == ["short", "é" * 10, "01 45 90 34 89", "", None]


@pytest.mark.parametrize("words", [60, 2500])
def test_toxicity_of_any_length(spark, words):
    # made-up texts: toxic ones have a word in ten that clean ones lack
    rng = np.random.default_rng(1)
    text = lambda bad: " ".join(f"vile{rng.integers(5)}" if bad and i % 10 == 0 else f"word{rng.integers(300)}" for i in range(words))
    rows = [(i, text(i % 2), i % 2) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.select("doc_id", "text"), table.where("doc_id < 160").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 160"), model)
    assert scored.where("predicted = toxic").count() >= 78


@pytest.mark.parametrize("sentences", [12, 400])
def test_quality_of_any_length(spark, sentences):
    # made-up texts: prose, and lists of repeated codes
    rng = np.random.default_rng(2)
    prose = lambda: " ".join("The " + " ".join(f"{'abcdefgh'[rng.integers(8)]}{'lmnop'[rng.integers(5)]}ther" for _ in range(9)) + "." for _ in range(sentences))
    codes = lambda: "\n".join(f"* {rng.integers(99)} {rng.integers(9)} | x x x {{ }}" for _ in range(sentences * 3))
    rows = [(i, codes() if i % 4 == 0 else prose()) for i in range(200)]
    scored = quality_labels.score_quality(spark.createDataFrame(rows, "doc_id long, text string"))
    assert scored.where(F.col("good") == (F.col("doc_id") % 4 != 0)).count() >= 196


def test_attention_weights_learn_from_long_texts(spark):
    # made-up texts: what follows "then" depends on the word before it, which frequencies of pairs can't tell
    rng = np.random.default_rng(3)
    phrases = ["red then apple", "blue then river"]
    text = lambda n: " ".join(phrases[i] for i in rng.integers(0, 2, n))
    asked = [(9000, "red then apple blue then river " * 5, True), (9001, "red then river blue then apple " * 5, True)]
    for size, number in ((20, 600), (1500, 30)):
        rows = spark.createDataFrame([(i, text(size), False) for i in range(number)] + asked, "doc_id long, text string, held_out boolean")
        scores = {r.doc_id: r.score for r in attention_lm.score_documents(rows).where("doc_id >= 9000").collect()}
        assert scores[9000] > scores[9001] + 2


def test_attention_weights_learn_from_every_document(spark):
    # made-up texts: only the documents that come last by the hash of their id tell what follows "then"
    rng = np.random.default_rng(4)
    phrases = ["red then apple", "blue then river"]
    ids = [r.id for r in spark.range(3200).orderBy(F.xxhash64("id")).collect()]
    rows = [(i, "stone" if place < 2600 else " ".join(phrases[n] for n in rng.integers(0, 2, 20)), False) for place, i in enumerate(ids)]
    asked = [(9000, "red then apple blue then river " * 5, True), (9001, "red then river blue then apple " * 5, True)]
    scored = attention_lm.score_documents(spark.createDataFrame(rows + asked, "doc_id long, text string, held_out boolean"))
    scores = {r.doc_id: r.score for r in scored.where("doc_id >= 9000").collect()}
    assert scores[9000] > scores[9001] + 2


def test_language_model_reads_texts_twice(spark):
    # once to learn from them and once to score them, however many steps learning has
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        read.add(1)
        return f"the cat sat on mat {i % 9}"

    rows = spark.range(200).select(F.col("id").alias("doc_id"), text("id").alias("text"), F.lit(False).alias("held_out"))
    assert len(attention_lm.score_documents(rows).collect()) == 200
    assert read.value <= 2 * 200


def test_quality_training_needs_little_memory():
    text = pa.array(["some plain words. " * 25_000] * 20)
    tracemalloc.start()
    quality_labels.LinearScorer(text, np.arange(20) % 2, epochs=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


def test_redaction_passes_texts_through_python_once(spark):
    rows = spark.createDataFrame([(1, "clean")], "doc_id long, text string")
    plan = secret_scan.redact_secrets(rows, {})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
