"""Streaming telemetry views: rapid vertical states, hourly traffic, callsign census."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.plans.flights import rapid_vertical
from contrail.streaming.sources import state_file_stream
from contrail.tables import versioned

LATENESS_HOURS = 3


def _start(writer, checkpoint: str, available_now: bool, processing_time: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


# ------------------------------------------------------- rapid vertical states


def start_rapid_vertical(
    spark: SparkSession,
    watch_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 64,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Emit rapid vertical states (icao24, time, callsign, vertrate) as files arrive.

    The Parquet file sink logs every committed batch, so a restart neither
    loses nor repeats a row; read the result with ``spark.read.parquet(out_dir)``.
    """
    rows = state_file_stream(spark, watch_dir, max_files_per_trigger).where(rapid_vertical()).select(
        "icao24", "time", "callsign", "vertrate"
    )
    writer = rows.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time)


# -------------------------------------------------------------- hourly traffic


def hourly_counts(states: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Per hour of state time: all states and surface states, finalised by the watermark."""
    timed = states.withColumn("event_time", F.timestamp_seconds("time")).withWatermark(
        "event_time", f"{lateness_hours} hours"
    )
    return timed.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("states"),
        F.count_if(F.col("onground") == F.lit(True)).alias("on_ground_states"),
    ).select(
        F.unix_seconds(F.col("window.start")).alias("hour_start"), "states", "on_ground_states"
    )


def start_hourly_traffic(
    spark: SparkSession,
    watch_dir: str,
    out_dir: str,
    checkpoint: str,
    lateness_hours: int = LATENESS_HOURS,
    max_files_per_trigger: int = 64,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Emit each hour's counts once the watermark (newest state time minus the
    allowed lateness) has passed the hour's end, so it can no longer change.
    Rows later than the allowed lateness are dropped; state holds only open hours."""
    counts = hourly_counts(state_file_stream(spark, watch_dir, max_files_per_trigger), lateness_hours)
    writer = counts.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time)


def close_open_hours(spark: SparkSession, out_dir: str, checkpoint: str) -> DataFrame:
    """Final counts once the feed has ended: the emitted hours plus the hours still open.

    Hours within the allowed lateness of the newest state cannot be finalised
    by the watermark, as no newer data will push it. Their running counts are
    read from the query's own state store (the checkpoint's ``statestore``
    view), which holds only those open hours, so no input file is read again.
    Call only after the query has stopped and no more files will arrive.
    """
    emitted = spark.read.parquet(out_dir)
    state = spark.read.format("statestore").load(checkpoint)
    buffers = F.col("value").cast("struct<states:bigint,on_ground_states:bigint>")
    open_hours = state.select(
        F.unix_seconds(F.col("key.window.start")).alias("hour_start"), buffers.alias("v")
    ).select("hour_start", "v.states", "v.on_ground_states")
    return emitted.unionByName(open_hours)


# ------------------------------------------------------------ callsign census

_CENSUS_KEYS = ["callsign_is_null", "callsign_key"]


def start_callsign_census(
    spark: SparkSession,
    watch_dir: str,
    counts_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 64,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Keep per-callsign state counts current in the versioned table ``counts_root``.

    The streaming aggregation holds one running count per distinct callsign
    (null included); each micro-batch's changed counts are merged into the
    table by key. A replayed batch merges the same absolute counts again, so
    the table is correct after any restart.
    """
    counts = state_file_stream(spark, watch_dir, max_files_per_trigger).groupBy("callsign").agg(
        F.count(F.lit(1)).alias("states")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select(
            F.col("callsign").isNull().alias("callsign_is_null"),
            F.coalesce("callsign", F.lit("")).alias("callsign_key"),
            "callsign",
            "states",
        )
        if versioned.latest_entry(batch.sparkSession, counts_root) is None:
            versioned.append(batch.sparkSession, counts_root, keyed, {"streamBatchId": str(batch_id)})
        else:
            versioned.merge_by_key(batch.sparkSession, counts_root, keyed, _CENSUS_KEYS, ["states"])

    writer = counts.writeStream.foreachBatch(merge).outputMode("update")
    return _start(writer, checkpoint, available_now, processing_time)


def census_from_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """The current census from the per-callsign counts table."""
    counts = versioned.read_version(spark, counts_root)
    distinct = F.count_if(~F.col("callsign_is_null"))
    return counts.agg(
        F.coalesce(F.sum("states"), F.lit(0)).cast("bigint").alias("total_states"),
        distinct.cast("bigint").alias("distinct_callsigns"),
        (distinct + F.count_if(F.col("callsign_is_null"))).cast("bigint").alias("distinct_callsigns_with_null"),
    )
