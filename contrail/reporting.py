"""Figures a job reports next to its result rows.

Jobs attach a Spark ``Observation`` to the rows they return, so the figures are
computed in the same pass that produces the rows, with no second scan. Read
``Reported.figures()`` after an action has consumed all the rows (a write, a
collect); an action that stops early, such as ``show()`` or a ``limit``,
observes only the rows it read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass
class Reported:
    """Result rows plus the figures observed while they are produced."""

    rows: DataFrame
    observations: list[Observation] = field(default_factory=list)
    static: dict = field(default_factory=dict)

    def figures(self) -> dict:
        out = dict(self.static)
        for obs in self.observations:
            out.update(obs.get)
        return out


def observe_rows(df: DataFrame, name: str, **extra: Column) -> Reported:
    """Count the rows flowing through ``df`` (plus any extra aggregates) as they pass."""
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")] + [v.alias(k) for k, v in extra.items()]
    return Reported(df.observe(obs, *metrics), [obs])
