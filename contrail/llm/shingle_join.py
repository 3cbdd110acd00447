"""Similarity join of documents on word shingles by chosen paths.

A document is the set of its five-word shingles, reduced to a fixed number of min-hashed tokens. Every
repetition splits all documents on randomly chosen tokens: a document goes to the bucket of each of its
tokens that the repetition chooses, on average one over the similarity limit, so a pair at the limit
is expected to stay together once per level. Small buckets are compared by brute force, large ones are split again on
further tokens, and repetitions make up for pairs that were separated by chance. Only the documents of a bucket that has to be split take the
next step down.

Documents with equal shingle sets are one class, compared once. A pair that meets in several buckets is compared
in one of them. Buckets hand back link counts and a tree of links, never all pairs. A bucket that stays large after
the last split, because its members really are alike, is compared in blocks by as many tasks as it takes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.arrow_text import BASE, distinct, equal_rows, find_words, mix, slices
from contrail.llm.decontamination import keep_possible
from contrail.operators.graph import component_labels
from contrail.session import checkpoint_lineage, read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = Fraction(4, 5)
TOKENS = 64
#: A pair at the limit shares a bucket of one repetition with chance 0.63, so these find 99.99% of such pairs.
REPETITIONS = 10
#: Splitting a bucket separates some pairs. Over all levels they stay together with chance 0.37 only, so documents
#: of a split bucket go through further repetitions, which again find 99.99%.
SPLIT_REPETITIONS = 20
LEVELS = 3
#: Share of equal tokens from which a pair's full sets are compared.
SKETCH_SIMILARITY = 0.6
BUCKET = 128
BLOCK = 512
COUNTED_ELEMENTS = 1 << 16


def shingle_sets(text: pa.Array) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles. A text of fewer words is one shingle; one without words has none."""
    found = find_words(text)
    words, offsets = found.hashes, found.offsets
    if len(words) >= SHINGLE_WORDS:
        last = len(words) - SHINGLE_WORDS + 1
        shingles = words[:last].copy()
        for i in range(1, SHINGLE_WORDS):
            shingles *= BASE
            shingles += words[i : i + last]
        shingles = mix(shingles)
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        if end - start >= SHINGLE_WORDS:
            sets.append(distinct(shingles[start : end - SHINGLE_WORDS + 1]))
        else:
            short = np.uint64(end - start)
            for word in words[start:end]:
                short = mix(np.array([short]) * BASE + word)[0]
            sets.append(np.array([short] if end > start else [], np.uint64))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of TOKENS hash functions over a non-empty set."""
    factors = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.full(TOKENS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        np.minimum(out, (shingles[at : at + 4096, None] * factors).min(0), out=out)
    return out


def root_nodes(repetitions: range) -> np.ndarray:
    """Where each repetition starts."""
    return mix(np.array(repetitions, np.uint64) + np.uint64(1))


def chosen_children(tokens: np.ndarray, nodes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every branch that leads one level down, for rows of TOKENS tokens that stand at one node each."""
    values = mix(tokens.astype(np.uint64) + np.arange(1, TOKENS + 1, dtype=np.uint64) * BASE)
    chance = np.uint64(int((1 << 64) / (TOKENS * MIN_SIMILARITY)))
    children = mix(values ^ nodes[:, None])
    row, token = np.nonzero(children < chance)
    return row, mix(children[row, token] + np.uint64(level + 1)) | np.uint64(1)


def _document_sets(documents: DataFrame) -> DataFrame:
    """Per row the key of its shingle set (null without words) and the set's tokens, four bytes each."""

    def run(batches):
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"))
            keys = np.array([int(mix(s).sum()) ^ len(s) if len(s) else 0 for s in sets], np.uint64)
            tokens = [(mix(signature(s)) >> np.uint64(32)).astype(np.uint32).tobytes() if len(s) else None for s in sets]
            full = np.array([len(s) > 0 for s in sets])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys.view(np.int64), mask=~full), pa.array(tokens, pa.binary())], ["doc_id", "set_key", "tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, set_key long, tokens binary")


def _one_level_down(rows: DataFrame, level: int, repetitions: range | None = None) -> DataFrame:
    """``set_key`` and ``bucket`` of all branches from the rows' ``bucket``, or from the start of ``repetitions``."""

    def run(batches):
        for batch in slices(batches, "tokens"):
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
            keys = batch.column("set_key").to_numpy()
            for node in root_nodes(repetitions) if repetitions else [None]:
                nodes = batch.column("bucket").to_numpy().view(np.uint64) if node is None else np.full(len(keys), node)
                row, bucket = chosen_children(tokens, nodes, level)
                yield pa.RecordBatch.from_arrays([pa.array(keys[row]), pa.array(bucket.view(np.int64))], ["set_key", "bucket"])

    return rows.mapInArrow(run, "set_key long, bucket long")


def _with_members(branches: DataFrame) -> DataFrame:
    """The branches whose bucket has two or more classes, with their number ``members``; written out."""
    branches = checkpoint_lineage(branches)
    sizes = branches.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return checkpoint_lineage(branches.join(sizes, "bucket"))


def _buckets(classes: DataFrame) -> DataFrame:
    """``set_key``, ``bucket`` and ``members`` for all buckets of two or more classes; those that stay large have been split LEVELS - 1 times."""
    tokens = classes.select("set_key", "tokens")
    rows = _with_members(_one_level_down(tokens, 0, range(REPETITIONS)))
    done, large = [rows.where(F.col("members") <= BUCKET)], rows.where(F.col("members") > BUCKET)
    apart = tokens.join(large.select("set_key").distinct(), "set_key", "left_semi")
    more = _with_members(_one_level_down(apart, 0, range(REPETITIONS, SPLIT_REPETITIONS)))
    done.append(more.where(F.col("members") <= BUCKET))
    large = large.union(more.where(F.col("members") > BUCKET))
    for level in range(1, LEVELS):
        rows = _with_members(_one_level_down(large.join(tokens, "set_key"), level))
        last = level == LEVELS - 1
        done.append(rows if last else rows.where(F.col("members") <= BUCKET))
        large = rows.where(F.col("members") > BUCKET)
    return reduce(DataFrame.union, done)


def own_pairs(meets: list[np.ndarray], bucket: int, apart: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the members that this bucket has to compare.

    ``meets`` has every member's buckets; a pair belongs to the smallest bucket that both are in. With ``apart``
    (True or False per member), only pairs of one member of each kind count.
    """
    a, b = np.triu_indices(len(meets), 1)
    if apart is not None:
        a, b = a[apart[a] != apart[b]], b[apart[a] != apart[b]]
    own = _common(a, b, [m[m < bucket] for m in meets]) == 0
    return a[own], b[own]


def similar_pairs(a: np.ndarray, b: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs whose sets reach MIN_SIMILARITY."""
    sizes = np.array([len(s) for s in sets])
    near = np.minimum(sizes[a], sizes[b]) * MIN_SIMILARITY.denominator >= np.maximum(sizes[a], sizes[b]) * MIN_SIMILARITY.numerator
    a, b = a[near], b[near]
    common = _common(a, b, sets)
    similar = common * MIN_SIMILARITY.denominator >= (sizes[a] + sizes[b] - common) * MIN_SIMILARITY.numerator
    return a[similar], b[similar]


def _common(a: np.ndarray, b: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of the sets ``a[i]`` and ``b[i]``, counted on bitmaps of the elements that occur twice.

    Bitmaps cover COUNTED_ELEMENTS at a time, so their size depends on the number of sets alone.
    """
    values, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1
    width = int(column[-1]) + 1 if len(column) else 0
    common = np.zeros(len(a), np.int64)
    owner, keep = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), counts[place] > 1
    owner, at = owner[keep], column[place[keep]]
    for first in range(0, width, COUNTED_ELEMENTS):
        words = (min(width - first, COUNTED_ELEMENTS) + 63) // 64
        inside = (at >= first) & (at < first + COUNTED_ELEMENTS)
        bit = at[inside] - first
        bits = np.zeros((len(sets), words), np.uint64)
        np.bitwise_or.at(bits, (owner[inside], bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
        step = max(1, (1 << 19) // words)
        for i in range(0, len(a), step):
            common[i : i + step] += np.bitwise_count(bits[a[i : i + step]] & bits[b[i : i + step]]).sum(1, dtype=np.int64)
    return common


def _tree(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member that each one is connected to."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


PLACE = ["bucket", "block_a", "block_b"]


def _members(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that a group of ``placed`` rows has to compare; where ``buckets`` is null all of them."""
    one, two = (group.column(x)[0].as_py() for x in PLACE[1:])
    apart = group.column("block").to_numpy() == one if one != two else None
    meets = group.column("buckets").to_pylist()
    return own_pairs([np.array(x or [], np.int64) for x in meets], group.column("bucket")[0].as_py(), apart)


def _with_partner(placed: DataFrame) -> DataFrame:
    """The rows of ``placed`` that have a partner in their bucket according to a byte of each token.

    A pair at the limit falls below the bound in about one of 30,000 cases.
    """
    names = placed.columns

    def run(batches):
        for group in equal_rows(batches, PLACE):
            a, b = _members(group)
            sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, TOKENS)
            alike = np.zeros(len(sketches), bool)
            for at in range(0, len(a), 1 << 17):
                x, y = a[at : at + (1 << 17)], b[at : at + (1 << 17)]
                near = (sketches.take(x, 0) == sketches.take(y, 0)).sum(1) >= SKETCH_SIMILARITY * TOKENS
                alike[x[near]] = alike[y[near]] = True
            if alike.any():
                yield from group.select(names).filter(pa.array(alike)).combine_chunks().to_batches()

    return _dealt(placed).mapInArrow(run, placed.schema)


def _dealt(placed: DataFrame) -> DataFrame:
    return placed.repartition(*PLACE).sortWithinPartitions(*PLACE, "set_key")


def _compare(placed: DataFrame) -> DataFrame:
    """Links of each class in each bucket (``links``, copies counted) and one other class it is connected to (``root``)."""

    def run(batches):
        for group in equal_rows(batches, PLACE):
            a, b = similar_pairs(*_members(group), [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()])
            if len(a):
                keys, copies = group.column("set_key").to_numpy(), group.column("copies").to_numpy()
                links = np.bincount(a, copies[b], len(keys)) + np.bincount(b, copies[a], len(keys))
                hit = links > 0
                root = keys[_tree(len(keys), a, b)]
                yield pa.RecordBatch.from_pydict({"set_key": keys[hit], "links": links[hit].astype(np.int64), "root": root[hit]})

    return _dealt(placed).mapInArrow(run, "set_key long, links long, root long")


def _sketches(classes: DataFrame) -> DataFrame:
    """One byte of each token."""

    def run(batches):
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
            yield pa.RecordBatch.from_arrays([batch.column("set_key"), pa.array([t.tobytes() for t in (tokens & 255).astype(np.uint8)], pa.binary())], ["set_key", "sketch"])

    return classes.select("set_key", "tokens").mapInArrow(run, "set_key long, sketch binary")


def _likely_partners(classes: DataFrame) -> DataFrame:
    """The classes in each block of a bucket where they have a likely partner.

    Documents that are all alike stay together in dozens of large buckets. Each pair of them is looked at in the smallest
    of its large buckets only, so these rows don't repeat with every bucket.
    """
    found, large = _buckets(classes), F.col("members") > BUCKET
    together = found.where(large).groupBy("set_key").agg(F.collect_set("bucket").alias("together"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = found.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.join(_sketches(classes).join(together, "set_key", "left"), "set_key")
    smaller = F.when(large, F.filter("together", lambda x: x < F.col("bucket")))
    placed = placed.select("set_key", "bucket", "block", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"), "sketch", smaller.alias("buckets"))
    return _with_partner(placed).drop("buckets")


def join_similar(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``doc_id`` and ``text``.

    Documents are linked if their shingle sets have a Jaccard similarity of MIN_SIMILARITY or more. ``n_links`` is the
    number of other rows linked to a row, ``class_id`` the smallest ``doc_id`` that links lead to. Words are
    split at white space, A-Z lower-cased; a text of under five words is one shingle, so it is linked to equal ones. Null texts and
    texts without words link with nothing. Repeated rows count as copies. Further columns are ignored.
    """
    rows = checkpoint_lineage(_document_sets(documents))
    classes = rows.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("tokens").alias("tokens"))
    classes = checkpoint_lineage(classes)
    first = classes.select("set_key", "copies", "first_id")
    placed = checkpoint_lineage(_likely_partners(classes))
    # of the buckets in which a pair meets, only the smallest goes on
    meets = placed.groupBy("set_key").agg(F.collect_set("bucket").alias("buckets"))
    placed = checkpoint_lineage(_with_partner(placed.join(meets, "set_key")).drop("sketch"))
    # shingle sets are read again for the few documents that have a likely partner
    members = _with_shingles(documents, first.join(placed.select("set_key").distinct(), "set_key"))
    links = checkpoint_lineage(_compare(placed.join(members, "set_key")))
    counted = links.groupBy("set_key").agg(F.sum("links").alias("links"))
    labels = component_labels(links.select(F.col("set_key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "set_key")
    found = first.join(counted, "set_key", "left").join(labels, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = found.groupBy("component").agg(F.min("first_id").alias("class_id"))
    found = checkpoint_lineage(found.join(smallest, "component").select("set_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return rows.join(found, "set_key", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _with_shingles(documents: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with the shingle hashes of each class, from its first document."""
    members = checkpoint_lineage(members)

    def run(batches):
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"))
            keys = np.array([int(mix(s).sum()) ^ len(s) if len(s) else 0 for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array([s.tobytes() for s in sets], pa.binary())], ["set_key", "shingles"])

    wanted = keep_possible(documents.select("doc_id", "text"), "doc_id", members.select(F.col("first_id").alias("doc_id")))
    sets = wanted.mapInArrow(run, "set_key long, shingles binary").join(members.select("set_key"), "set_key", "left_semi").dropDuplicates(["set_key"])
    return members.drop("first_id").join(sets, "set_key")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row left of each group of near duplicates: the one with the smallest ``doc_id``.

    Equal rows leave one; different texts under one ``doc_id`` stay or go together.
    """
    spare = join_similar(documents).where("doc_id != class_id").select(F.col("doc_id").alias("_spare")).distinct()
    return documents.join(spare, F.col("doc_id") == F.col("_spare"), "left_anti").dropDuplicates(["doc_id", "text"])


def similar_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return join_similar(read_table(spark, base_dir, "documents"))
