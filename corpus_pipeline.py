"""Cleans and mixes a corpus of documents for training, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.decontamination import drop_leaking
from contrail.llm.mixing import mix_sources, quality_weight, text_words
from contrail.llm.secret_scan import common_words, redact_secrets
from contrail.llm.shingle_join import keep_one_of_each
from contrail.llm.toxicity import drop_toxic
from contrail.session import new_work_dir, read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic documents; the classifier learns from the labelled ones.

    Null and empty texts stay, and so does everything unless there are labels of both kinds. Repeated rows are judged alike.
    """
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its shingles."""
    return keep_one_of_each(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark; null and empty texts stay."""
    return drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secret values in the texts; null texts stay null, and no row goes."""
    return redact_secrets(docs, common_words()).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents of which the mix takes words; ``taken`` tells how many, more than a document has if it repeats.

    Documents without words, null texts included, are never taken. Columns named ``size``, ``source_size``, ``target`` and ``taken`` are replaced, and ``weight`` goes.
    """
    sized = docs.withColumn("size", text_words())
    return mix_sources(sized.withColumn("weight", quality_weight())).where("taken > 0").drop("weight")


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("secrets", secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents, each to what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
