"""Connected components of nodes linked through shared attributes.

Nodes (for example airframes) are linked when they share an attribute value (for example a callsign). The links
are never spelled out as node pairs: attributes are nodes of the graph themselves, so a callsign used by
many airframes costs one link per airframe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.graph import component_labels


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes``: one text column ``node``; ``edges``: text columns ``node`` and ``attr``.

    Returns ``node`` and ``component``, the smallest node of its component.
    """
    # the first letter keeps nodes and attributes apart, and nodes before attributes
    links = edges.select(F.concat(F.lit("n"), "node").alias("a"), F.concat(F.lit("v"), "attr").alias("b"))
    labels = component_labels(links).select(F.substring("node", 2, 1 << 30).alias("node"), F.substring("component", 2, 1 << 30).alias("component"), F.left("node", F.lit(1)).alias("kind"))
    return nodes.distinct().join(labels.where("kind = 'n'").drop("kind"), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
