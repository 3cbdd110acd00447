"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Iterative quantisation learns rotations under which the signs of a vector's components form balanced
binary codes that preserve angles. Codes are cut into chunks, one table per chunk; vectors that share
a chunk are candidates, and their cosine, computed from the original vectors, decides.

Chunks get longer as the table grows, so the number of candidates per vector stays level, and there are
as many tables as the wanted recall takes at the similarity limit. Subtracting the mean balances the codes but widens
the angle between vectors that share a direction, so that angle is measured on a sample.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.graph import component_labels
from contrail.session import checkpoint_lineage, read_table

MIN_COSINE = 0.98
RECALL = 0.999
#: The rotations are fitted on at most so many vectors; all vectors are indexed and compared.
SAMPLE = 10_000
ITERATIONS = 30


def learn_rotation(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A rotation that brings centred unit vectors close to the corners of a cube."""
    start = np.random.default_rng(seed).standard_normal((vectors.shape[1],) * 2)
    rotation = np.linalg.qr(start)[0]
    for _ in range(ITERATIONS):
        left, _, right = np.linalg.svd(np.where(vectors @ rotation >= 0, 1.0, -1.0).T @ vectors)
        rotation = (left @ right).T
    return rotation


def _chunk_agreement(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """Chance that a chunk of the codes of each two vectors is equal. A bit differs in a share angle / pi of all rotations."""
    lengths = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
    return (1 - np.arccos(np.clip((a * b).sum(1) / np.maximum(lengths, 1e-300), -1, 1)) / math.pi) ** bits


def plan_tables(unit: np.ndarray, rows: int, min_cosine: float, recall: float = RECALL) -> tuple[int, int, np.ndarray]:
    """Bits per chunk, number of chunks, and what to subtract from unit vectors before they are coded.

    Every sampled vector gets a made-up partner at the similarity limit, and there are as many chunks as it takes for a share ``recall`` of
    these pairs to have one in common. The mean is subtracted unless the pairs then need so many chunks that more is compared in all.
    """
    bits = min(30, max(8, math.ceil(math.log2(max(rows, 2)))))
    side = np.random.default_rng(0).standard_normal(unit.shape)
    side -= (side * unit).sum(1, keepdims=True) * unit
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-300)
    partner = min_cosine * unit + math.sqrt(max(0.0, 1 - min_cosine**2)) * side
    plans = []
    for centre in (unit.mean(0), np.zeros(unit.shape[1])) if len(unit) > unit.shape[1] else (np.zeros(unit.shape[1]),):
        apart, tables = 1 - _chunk_agreement(unit - centre, partner - centre, bits), 1
        while (apart**tables).mean() > 1 - recall:
            tables += 1 + tables // 20
        compared = rows * _chunk_agreement(unit - centre, np.roll(unit, 1, 0) - centre, bits).mean()
        plans.append((tables * (1 + compared), tables, centre))
    _, tables, centre = min(plans, key=lambda plan: plan[0])
    return bits, tables, centre


def _norm(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vec_id``, ``embedding``, ``label``.

    Vectors of one label whose cosine is at least ``min_cosine`` are linked. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest ``vec_id`` reachable. Rows without label, and vectors that are null, empty,
    zero or hold null or non-finite components, link with nothing; so do vectors of different lengths. Equal vectors are
    linked and compared with others only once. ``vec_id`` should be unique: rows that share one count as linked if any is.
    Further columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & finite).withColumn("norm", _norm("embedding")).where("norm > 0")
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("norm").alias("norm"))
    classes = checkpoint_lineage(classes)
    coded = _chunk_codes(classes, min_cosine)
    if coded is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    rows = coded.select("*", F.posexplode("chunks").alias("table", "chunk"))
    a, b = rows.alias("a"), rows.alias("b")
    # a pair that shares several chunks is compared in the first table only
    first = F.array_position(F.zip_with("a.chunks", "b.chunks", lambda x, y: x == y), True) == F.col("a.table") + 1
    same = (F.size("a.embedding") == F.size("b.embedding")) & (_dot(F.col("a.embedding"), F.col("b.embedding")) >= min_cosine * F.col("a.norm") * F.col("b.norm"))
    pairs = a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.table") == F.col("b.table")) & (F.col("a.chunk") == F.col("b.chunk")) & (F.col("a.id") < F.col("b.id")))
    pairs = pairs.where(first).where(same).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.copies").alias("copies_a"), F.col("b.copies").alias("copies_b"))
    pairs = checkpoint_lineage(pairs)
    ends = pairs.select(F.col("a").alias("id"), F.col("copies_b").alias("n")).union(pairs.select("b", "copies_a"))
    found = classes.select("id", "label", "embedding", "copies").join(ends.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
    found = found.join(component_labels(pairs.select("a", "b")).withColumnRenamed("node", "id"), "id", "left")
    found = found.select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = vectors.join(found, ["label", "embedding"], "left")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _chunk_codes(classes: DataFrame, min_cosine: float) -> DataFrame | None:
    """``classes`` with the array ``chunks``; None if there are none."""
    rows = classes.count()
    if not rows:
        return None
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").toArrow().column("embedding").to_pylist()
    width = Counter(map(len, sample)).most_common(1)[0][0]
    fitted = np.array([x for x in sample if len(x) == width], float)
    fitted /= np.linalg.norm(fitted, axis=1, keepdims=True)
    bits, tables, centre = plan_tables(fitted, rows, min_cosine)
    turned = np.hstack([learn_rotation(fitted - centre, seed) for seed in range(math.ceil(bits * tables / width))])[:, : bits * tables]
    powers = 1 << np.arange(bits)

    def encode(batches):
        for batch in batches:
            vectors = batch.column("embedding")
            lengths = np.diff(vectors.offsets.to_numpy())
            unit = np.zeros((batch.num_rows, width))
            for n in np.unique(lengths):  # vectors of another length are cut or padded for the code only
                at = np.flatnonzero(lengths == n)
                unit[at, : min(n, width)] = vectors.take(pa.array(at)).flatten().to_numpy().reshape(-1, n)[:, :width]
            unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-300)
            signs = (unit - centre) @ turned >= 0
            chunks = signs.reshape(batch.num_rows, tables, bits) @ powers
            offsets = np.arange(0, chunks.size + 1, tables, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, chunks.ravel().astype(np.int32))], [*batch.schema.names, "chunks"])

    return classes.mapInArrow(encode, T.StructType([*classes.schema, T.StructField("chunks", T.ArrayType(T.IntegerType()))]))


def vector_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links among all embeddings; one vector of each component is kept."""
    linked = link_vectors(read_table(spark, base_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
