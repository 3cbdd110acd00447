"""Flight legs from arriving telemetry, each reported once it can no longer change.

Files arrive in the order of their hour, and a state may be delivered up to three hours late. So once the files of an hour have been read, nothing
that still comes can lie more than three hours before it, and legs that ended long enough before that are final.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from contrail.functions.columns import hour_of_epoch, strip_text
from contrail.plans.movements import LEG_GAP_SECONDS
from contrail.streaming.sources import state_file_stream

# The state function runs in Python workers; executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LATENESS_SECONDS = 3 * 3600

LEG_SCHEMA = "icao24 string, leg_start bigint, leg_end bigint, states bigint, callsigns bigint"
#: Open legs side by side, and the times since the latest hour that is complete: only these can be delivered again.
STATE_SCHEMA = "starts array<bigint>, ends array<bigint>, states array<bigint>, callsigns array<array<string>>, recent array<bigint>"


def timely(states: DataFrame) -> DataFrame:
    """States that were delivered at most three hours after the hour they belong to."""
    return states.where(F.col("hour") <= hour_of_epoch("time") + LATENESS_SECONDS)


def joined_legs(legs: Iterable[tuple], gap: int) -> list[tuple]:
    """Legs (start, end, states, callsigns) in order, those at most ``gap`` seconds apart made one."""
    out: list[tuple] = []
    for start, end, states, callsigns in sorted(legs, key=lambda leg: leg[0]):
        if out and start - out[-1][1] <= gap:
            first = out.pop()
            start, end, states, callsigns = first[0], max(first[1], end), first[2] + states, first[3] | callsigns
        out.append((start, end, states, callsigns))
    return out


def _follow(gap: int):
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        complete = state.getCurrentWatermarkMs() // 1000
        legs, recent = [], np.zeros(0, np.int64)
        if state.exists:
            starts, ends, states, callsigns, times = state.get
            legs, recent = list(zip(starts, ends, states, map(set, callsigns), strict=True)), np.array(times, np.int64)
        for rows in [] if state.hasTimedOut else batches:
            times, callsigns = rows["time"].to_numpy(), rows["callsign"].to_numpy(object)
            order = np.argsort(times, kind="stable")
            times, callsigns = times[order], callsigns[order]
            fresh = np.diff(times, prepend=times[0] - 1) > 0
            fresh &= ~np.isin(times, recent)
            recent = np.union1d(recent, times[fresh])
            bounds = [0, *(np.flatnonzero(np.diff(times) > gap) + 1).tolist(), len(times)]
            for first, stop in pairwise(bounds):
                named = {c for c in callsigns[first:stop].tolist() if isinstance(c, str)}
                legs.append((int(times[first]), int(times[stop - 1]), int(fresh[first:stop].sum()), named))
            legs = joined_legs(legs, gap)
        final = [leg for leg in legs if leg[1] + gap < complete]
        legs = [leg for leg in legs if leg[1] + gap >= complete]
        if legs:
            starts, ends, states, callsigns = zip(*legs, strict=True)
            state.update((list(starts), list(ends), list(states), [sorted(c) for c in callsigns], recent[recent >= complete].tolist()))
            state.setTimeoutTimestamp((min(ends) + gap) * 1000 + 1)
        elif state.exists:
            state.remove()
        if final:
            yield pd.DataFrame([(key[0], start, end, n, len(c)) for start, end, n, c in final], columns=["icao24", "leg_start", "leg_end", "states", "callsigns"])

    return follow


def start_flight_legs(
    spark: SparkSession,
    watch_dir: str,
    out_dir: str,
    checkpoint: str,
    gap: int = LEG_GAP_SECONDS,
    max_files_per_trigger: int = 64,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Write each leg to the Parquet folder ``out_dir`` when it is final; stop and start again with the same checkpoint to resume.

    The sink logs every committed batch, so a restart neither loses nor repeats a leg. What is kept per airframe is its open legs and the
    times of the last hours; an airframe without open legs has no state.
    """
    states = timely(state_file_stream(spark, watch_dir, max_files_per_trigger))
    rows = states.select("icao24", "time", strip_text("callsign").alias("callsign"), F.timestamp_seconds("hour").alias("delivered"))
    rows = rows.withWatermark("delivered", f"{LATENESS_SECONDS} seconds")
    legs = rows.groupBy("icao24").applyInPandasWithState(_follow(gap), LEG_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    writer = legs.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def with_open_legs(spark: SparkSession, out_dir: str, checkpoint: str) -> DataFrame:
    """All legs once the feed has ended: those written, and those still open in the query's state store.

    Call only after the query has stopped and no more files will arrive.
    """
    kept = spark.read.format("statestore").load(checkpoint).select(F.col("key.*"), F.col("value.groupState.*"))
    leg = F.explode(F.arrays_zip("starts", "ends", "states", "callsigns")).alias("leg")
    still = kept.select("icao24", leg).select("icao24", "leg.starts", "leg.ends", "leg.states", F.size("leg.callsigns").cast("bigint"))
    return spark.read.schema(LEG_SCHEMA).parquet(out_dir).union(still)
