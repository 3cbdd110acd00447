"""Operators across documents: brute force on small rows, skew and odd rows."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from contrail.llm import decontamination, mixing, shingle_join, vector_dedup


def sentence(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_similar_documents_brute_force(spark):
    # made-up texts: copies, near copies of one text in numbers that fill several blocks, and short and empty ones
    rng = random.Random(4)
    base, texts = sentence(rng, 120), []
    for _ in range(700):
        words = list(base)
        words[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(sentence(rng, 60)) for _ in range(40)] + [texts[0]] * 5 + ["One two", "one  TWO", "", None, None, "word " * 40_000]
    got = {r.doc_id: r for r in shingle_join.join_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [sum(1 for j, t in enumerate(sets) if i != j and s and 5 * len(s & t) >= 4 * len(s | t)) for i, s in enumerate(sets)]
    found = [got[i].n_links for i in range(len(texts))]
    assert all(f <= n for f, n in zip(found, links, strict=True)) and sum(found) >= 0.98 * sum(links)
    assert {got[i].class_id for i in range(700)} == {0} and got[745].class_id == got[746].class_id == 745
    assert all(got[i].class_id == i and got[i].n_links == 0 for i in range(747, 751))


def test_texts_that_are_all_alike_arent_searched_again_in_every_bucket(spark, monkeypatch):
    searched, search = [], shingle_join._with_partner
    monkeypatch.setattr(shingle_join, "_with_partner", lambda placed: searched.append(search(placed)) or searched[-1])
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(300)]
    got = shingle_join.join_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, len(texts) - 1)}
    assert searched[0].count() < 8 * len(texts)


@pytest.mark.parametrize("levels, repetitions", [(1, shingle_join.REPETITIONS), (shingle_join.LEVELS, shingle_join.SPLIT_REPETITIONS)])
def test_pairs_at_the_limit_share_a_last_bucket(levels, repetitions):
    rng = np.random.default_rng(6)
    one = rng.integers(1, 1 << 32, (4000, shingle_join.TOKENS), dtype=np.uint32)
    other = np.where(rng.random(one.shape) < 0.8, one, rng.integers(1, 1 << 32, one.shape, dtype=np.uint32))

    def last(tokens):
        found = set()
        for node in shingle_join.root_nodes(range(repetitions)):
            row, nodes = np.arange(len(tokens)), np.full(len(tokens), node)
            for level in range(levels):
                at, nodes = shingle_join.chosen_children(tokens[row], nodes, level)
                row = row[at]
            found |= set(zip(row.tolist(), nodes.tolist(), strict=True))
        return found

    assert len({r for r, _ in last(one) & last(other)}) >= 0.997 * len(one)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = spark.createDataFrame([(5, text, 1), (3, text + " more", 2), (3, text + " more", 2), (9, None, 3), (8, "alone", 4)], "doc_id long, text string, class_id int")
    assert sorted(r[:] for r in shingle_join.keep_one_of_each(rows).select("doc_id", "class_id").collect()) == [(3, 2), (8, 4), (9, 3)]
    assert shingle_join.keep_one_of_each(rows.limit(0)).count() == 0


def test_vector_links_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 32))
    near = np.concatenate([base + rng.normal(size=base.shape) * s for s in (0, 0.05, 0.12, 0.2)]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(near)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, near[0].tolist(), None), (2001, near[0].tolist(), 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in vector_dedup.link_vectors(vectors).collect()}
    usable = [r for r in rows if r[0] < 1000 or r[0] == 2001]
    unit = np.array([r[1] for r in usable], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in usable])
    links = ((unit @ unit.T >= 0.98) & (label[:, None] == label)).sum(1) - 1
    found = np.array([got[r[0]].n_links for r in usable])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum() > 100
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in [*range(1000, 1006), 2000])
    assert vector_dedup.link_vectors(vectors.limit(0)).count() == 0


def test_vector_links_with_a_common_direction(spark):
    rng = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    base = unit(unit(rng.normal(size=(6000, 64))) * 0.53 + np.eye(64)[0] * 0.85)
    side = rng.normal(size=base.shape)
    side = unit(side - (side * base).sum(1, keepdims=True) * base)
    rows = np.concatenate([base, 0.982 * base + np.sqrt(1 - 0.982**2) * side])
    vectors = spark.createDataFrame([(i, v.tolist(), i % 6000) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    linked = vector_dedup.link_vectors(vectors).where("n_links = 1").count()
    assert linked >= 0.997 * len(rows)


def test_vector_links_with_an_odd_length_first(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 32))
    near = np.concatenate([base, base + rng.normal(size=base.shape) * 0.1])
    first = spark.range(1000, 100_000).orderBy(F.xxhash64("id")).first().id
    rows = [(i, v.tolist(), 0) for i, v in enumerate(near)]
    vectors = spark.createDataFrame([*rows, (first, [1.0], 0)], "vec_id long, embedding array<double>, label int")
    widths = []
    learn = vector_dedup.learn_rotation
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vector_dedup, "learn_rotation", lambda v, seed: widths.append(v.shape[1]) or learn(v, seed))
        assert vector_dedup.link_vectors(vectors).where("n_links > 0").count() >= 598
    assert set(widths) == {32}


def test_mix_meets_targets(spark):
    rows = [(i, None if i % 9 == 0 else f"s{i % 4}", 1 + i * i % 700) for i in range(3000)] + [(5000, "empty", 0), (5001, "s1", 40), (5001, "s1", 40)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("target", F.lit("mine"))
    first, again = (mixing.mix_sources(d).toPandas() for d in (documents, documents.repartition(7)))
    key = ["doc_id", "taken"]
    assert sorted(map(tuple, first[key].to_numpy())) == sorted(map(tuple, again[key].to_numpy()))
    assert (first.taken <= 2 * first["size"]).all()
    sums = first.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert ((sums.taken - sums.target).abs() <= 2).all() and abs(sums.target.sum() - 1.5 * sums["size"].sum()) < 1e-3
    # sharing by weight again and again until no source is above its limit
    names = sorted((n for n in sums.index if isinstance(n, str))) + [n for n in sums.index if not isinstance(n, str)]
    sizes, weights = sums["size"].loc[names].to_numpy(float), np.array([(5, 2, 1)[i % 3] for i in range(len(names))], float)
    target, left = np.zeros(len(names)), 1.5 * sizes.sum()
    while left > 1e-6:
        open_ = target < 2 * sizes - 1e-9
        target = np.minimum(2 * sizes, target + left * weights * open_ / (weights * open_).sum())
        left = 1.5 * sizes.sum() - target.sum()
    assert np.allclose(target, sums.target.loc[names], atol=1e-3)
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_corpus_keeps_only_what_the_mix_takes(spark):
    rows = [(i, f"s{i % 4}", " ".join(["word"] * (1 + i % 50))) for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = corpus_pipeline.mix(spark, documents, "").toPandas()
    assert 0 < len(mixed) < 2000 and mixed.taken.min() > 0
    assert abs(mixed.taken.sum() - 1.5 * sum(1 + i % 50 for i in range(2000))) <= 8


@pytest.mark.parametrize("changed", [(), (2, 9), (5, 6), (0, 12)])
def test_leaks_with_replaced_words(spark, changed):
    rng = random.Random(7)
    item = sentence(rng, 13)
    leaked = [f"new{i}" if i in changed else w for i, w in enumerate(item)]
    texts = [" ".join(sentence(rng, 30) + leaked + sentence(rng, 5)).upper(), " ".join(sentence(rng, 80)), " ".join(item[:6] + sentence(rng, 9)), "", None]
    documents = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(0, texts[0], 0)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(1, ", ".join(item)), (1, ", ".join(item)), (2, "too short"), (3, None), (4, " ".join(sentence(rng, 40)))], "item_id long, text string")
    assert [r[:] for r in decontamination.find_leaks(documents, benchmark).drop("text_key").collect()] == [(0, 1, 13 - len(changed), 30)]
    assert sorted(r.doc_id for r in decontamination.drop_leaking(documents, benchmark).collect()) == [1, 2, 3, 4]
    assert decontamination.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_leaks_of_short_items_and_last_passages(spark):
    # made-up texts: every choice of up to two replaced words, in items of 10 to 12 words and in the last 13 of longer ones
    rng = random.Random(8)
    items = {n: sentence(rng, n) for n in (1, 4, 9, 10, 11, 12, 20)}
    texts, wanted = [], set()
    for n, item in items.items():
        passage = item[-13:]
        for changed in [(), *itertools.combinations(range(len(passage)), 1), *itertools.combinations(range(len(passage)), 2)]:
            if n >= 10 or not changed:
                wanted.add((len(texts), n))
            texts.append(" ".join(["before", *("new" if i in changed else w for i, w in enumerate(passage)), "after"]))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, benchmark).collect()} == wanted


def test_repetitive_texts_and_items_of_one_common_word(spark):
    # made-up rows: one word again and again, and an item that is that word
    items = spark.createDataFrame([(1, "The"), (3, "see the end of it")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "the " * 20_000), (2, "see the end"), (4, None), (5, "nothing"), (6, "SEE the end of it")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id): r.matched for r in decontamination.find_leaks(docs, items).collect()} == {(1, 1): 1, (2, 1): 1, (6, 1): 1, (6, 3): 5}
    assert sorted(r.doc_id for r in decontamination.drop_leaking(docs, items).select("doc_id").collect()) == [1, 2, 4, 5]
