"""Continuous ingest of arriving telemetry files into a versioned state table.

Each micro-batch is appended with one commit of the table. The commit records
the stream's name and batch id; when a restarted query replays a batch whose
commit already landed, the batch is skipped. A batch that failed before its
commit left no visible rows (uncommitted data folders are never read), so its
replay lands it exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.streaming.sources import state_file_stream
from contrail.tables import versioned


def last_committed_batch(spark: SparkSession, table_root: str, stream_name: str) -> int:
    """The largest batch id the stream has committed to the table, or -1.

    A stream commits its batches in order, so every id up to this one landed.
    """
    rows = versioned.history_rows(spark, table_root)
    if rows is None:
        return -1
    key = F.col("operation_parameters").getItem("streamName")
    batch = F.col("operation_parameters").getItem("streamBatchId").cast("bigint")
    last = rows.where(key == stream_name).agg(F.max(batch)).first()[0]
    return -1 if last is None else int(last)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream and keeps in its checkpoint; restarts keep it, new checkpoints get another."""
    return spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]


def append_batch_once(table_root: str, checkpoint: str, bloom: bool = True):
    """A ``foreachBatch`` function appending each batch of the stream with this checkpoint to the table exactly once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream_name = stream_id(spark, checkpoint)
        if batch_id <= last_committed_batch(spark, table_root, stream_name):
            return
        versioned.append(
            spark,
            table_root,
            batch,
            parameters={"streamName": stream_name, "streamBatchId": str(batch_id)},
            writer_options=versioned.CALLSIGN_BLOOM_OPTIONS if bloom else {},
        )

    return write


def start_state_ingest(
    spark: SparkSession,
    watch_dir: str,
    table_root: str,
    checkpoint: str,
    stream_name: str = "state_ingest",
    max_files_per_trigger: int = 64,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start ingesting files from ``watch_dir``; stop and start again with the same checkpoint to resume."""
    writer = (
        state_file_stream(spark, watch_dir, max_files_per_trigger)
        .writeStream.foreachBatch(append_batch_once(table_root, checkpoint))
        .option("checkpointLocation", checkpoint)
        .queryName(f"{stream_name}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
