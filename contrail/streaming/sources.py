"""Streaming readers of hourly telemetry files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.schemas import STATE_SCHEMA
from contrail.sources.avro import AVRO_FORMAT

#: The source remembers every file up to this age; hourly files are 8,760 a year.
OLDEST_FILE = "36500d"


def state_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Avro state files appearing below ``folder``, read with the declared 17-column schema.

    Files are taken oldest first (by modification time), ``max_files_per_trigger``
    per micro-batch; the source records which files each batch read in the
    query's checkpoint, so a restarted query resumes after the last batch.
    A file counts however old it is: Spark would skip those dated over a week before
    the newest one, such as files copied with their old dates.
    """
    return (
        spark.readStream.format(AVRO_FORMAT)
        .schema(STATE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.avro")
        .option("maxFileAge", OLDEST_FILE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(folder)
    )
