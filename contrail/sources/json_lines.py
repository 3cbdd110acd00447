"""JSON Lines files: read with an inferred or a declared schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.schemas import PEOPLE_SCHEMA

log = logging.getLogger(__name__)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read JSON Lines; without ``schema`` Spark infers one (an extra pass over the files).

    Inferred columns come in alphabetical order and whole numbers infer as
    bigint. With a declared schema a field of the wrong type reads as null.
    """
    reader = spark.read
    if schema is not None:
        return reader.schema(schema).json(path)
    df = reader.json(path)
    log.info("inferred schema of %s: %s", path, df.schema.simpleString())
    return df


def read_people(spark: SparkSession, path: str, declared: bool = False) -> DataFrame:
    return read_json_lines(spark, path, PEOPLE_SCHEMA if declared else None)


def inferred_schema(spark: SparkSession, path: str) -> str:
    """The schema inference finds, as a DDL-like string, for reporting."""
    return read_json_lines(spark, path).schema.simpleString()
