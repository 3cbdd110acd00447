"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_lineage

#: Rows that look up one key are dealt over so many copies of its answer.
SALTS = 16


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node of its component, for every node with a link.

    ``links`` has the columns ``a`` and ``b`` of one orderable type; loops and repeated links don't matter, and
    links with a null end are ignored.

    Each round lets every node choose the neighbour (or itself) that comes first in a random order, replaces
    nodes by their choice and drops repeated links. That about halves a chain and folds a star at once, so the
    number of rounds grows with the logarithm of the number of nodes. Choices are written out every
    round and followed back at the end.
    """
    links = _ordered(links)
    rounds: list[DataFrame] = []
    least = None  # smallest original node that a node of this round stands for
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        chosen = both.groupBy("a").agg(F.min(_rank("b")).alias("best")).select(F.col("a").alias("node"), F.least(_rank("a"), "best")["node"].alias("choice"))
        chosen = chosen.join(least, "node") if least is not None else chosen.withColumn("least", F.col("node"))
        chosen = checkpoint_lineage(chosen)
        rounds.append(chosen)
        least = chosen.groupBy("choice").agg(F.min("least").alias("least")).withColumnRenamed("choice", "node")
        to = chosen.select("node", "choice")
        links = links.join(to.toDF("a", "x"), "a").join(to.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        links = _ordered(links)
    labels = None
    for chosen in reversed(rounds):
        answers = chosen.groupBy("choice").agg(F.min("least").alias("least"))
        if labels is None:
            answers = answers.withColumnRenamed("least", "component")
        else:
            answers = answers.join(labels.withColumnRenamed("node", "choice"), "choice", "left")
            answers = answers.select("choice", F.coalesce("component", "least").alias("component"))
        answers = answers.withColumn("salt", F.explode(F.array(*map(F.lit, range(SALTS)))))
        asked = chosen.select("node", "choice", F.pmod(F.xxhash64("node"), F.lit(SALTS)).cast("int").alias("salt"))
        labels = checkpoint_lineage(asked.join(answers, ["choice", "salt"]).select("node", "component"))
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _rank(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("order"), F.col(node).alias("node"))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, smaller end first, without loops; written out."""
    return checkpoint_lineage(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a IS NOT NULL AND b IS NOT NULL AND a != b").distinct())
