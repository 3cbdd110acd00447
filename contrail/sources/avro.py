"""Avro container files: read, write, census headers, and ingest into a table.

Spark's Avro support is addressed by its class name, since the short name
``avro`` is not registered in every packaging of Spark.

The header census reads only the first bytes of every file. It runs on the
executors, one task per slice of the file list; no record is decoded.
"""

from __future__ import annotations

import hashlib
import json
import logging
import sys
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.session import listing_tasks
from contrail.tables import versioned

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

log = logging.getLogger(__name__)

# The header reader runs in Python workers; ship this module's code with the
# task so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAGIC = b"Obj\x01"


def read_avro(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """Read Avro files with the schema stored in them, or with a declared ``schema``."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    if isinstance(paths, str):
        return reader.load(paths)
    with listing_tasks(spark, max(1, len(paths) // 32)):
        return reader.load(list(paths))


def write_avro(df: DataFrame, path: str, codec: str = "snappy", mode: str = "errorifexists") -> None:
    df.write.format(AVRO_FORMAT).option("compression", codec).mode(mode).save(path)


def list_files(spark: SparkSession, folder: str, glob: str = "*.avro") -> DataFrame:
    """Paths and sizes of the files below ``folder`` (file contents are not read)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length")
    )


# --------------------------------------------------------------- header parsing


def _read_long(f) -> int:
    """Avro zig-zag variable-length long."""
    shift, acc = 0, 0
    while True:
        b = f.read(1)
        if not b:
            raise EOFError
        byte = b[0]
        acc |= (byte & 0x7F) << shift
        if not byte & 0x80:
            break
        shift += 7
    return (acc >> 1) ^ -(acc & 1)


def _read_bytes(f) -> bytes:
    return f.read(_read_long(f))


def read_header(f) -> tuple[dict[str, bytes], bytes]:
    """Metadata map and sync marker of an Avro container file open at offset 0."""
    if f.read(4) != _MAGIC:
        raise ValueError("not an Avro container file")
    meta: dict[str, bytes] = {}
    while True:
        count = _read_long(f)
        if count == 0:
            break
        if count < 0:
            count = -count
            _read_long(f)  # block size in bytes
        for _ in range(count):
            key = _read_bytes(f).decode("utf-8")
            meta[key] = _read_bytes(f)
    return meta, f.read(16)


def _open(path: str):
    if path.startswith("file:"):
        local = path[5:]
        while local.startswith("//"):
            local = local[1:]
        return open(local, "rb")
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def describe_file(path: str) -> tuple[str, str]:
    """(schema_json, codec) from the header of one Avro file."""
    with _open(path) as f:
        meta, _ = read_header(f)
    return meta.get("avro.schema", b"").decode("utf-8"), meta.get("avro.codec", b"null").decode("utf-8") or "null"


CENSUS_SCHEMA = "path string, schema_json string, codec string"


def _describe_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [(p, *describe_file(p)) for p in pdf["path"]]
        yield pd.DataFrame(rows, columns=["path", "schema_json", "codec"])


def file_headers(spark: SparkSession, paths: DataFrame, files: int | None = None) -> DataFrame:
    """One row per file of ``paths`` (a ``path`` column): stored schema and codec.

    The listing is spread over the cores (or over ``files`` tasks when fewer
    files are known), each task reading the headers of its share of files.
    """
    tasks = spark.sparkContext.defaultParallelism
    if files is not None:
        tasks = min(tasks, files)
    return paths.select("path").repartition(max(1, tasks)).mapInPandas(_describe_batches, CENSUS_SCHEMA)


def schema_census(spark: SparkSession, folder: str) -> DataFrame:
    """Files per distinct (stored schema, codec) below ``folder``, with the smallest path of each group."""
    headers = file_headers(spark, list_files(spark, folder))
    return headers.groupBy("schema_json", "codec").agg(
        F.count(F.lit(1)).alias("file_count"), F.min("path").alias("first_file")
    )


# ------------------------------------------------------------------- ingestion


def qualified(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Absolute ``paths`` as Spark names them: with a scheme, the default file system's if they have none."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/")
    default = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString().rstrip("/")
    full = [default + p if p.startswith("/") else p for p in paths]
    return [p.replace(":///", ":/", 1) for p in full]


def count_rows(spark: SparkSession, paths: Sequence[str]) -> dict[str, int]:
    """Rows of each file, counted by Spark; ``paths`` are qualified."""
    found = read_avro(spark, paths).groupBy(F.col("_metadata.file_path").alias("path")).count().collect()
    counts = {unquote(r["path"]).replace(":///", ":/", 1): r["count"] for r in found}
    return {p: counts.get(p, 0) for p in paths}


def ingest_files(
    spark: SparkSession,
    table_root: str,
    paths: Sequence[str],
    files_per_commit: int = 1,
    exactly_once: bool = False,
    writer_options: dict | None = None,
) -> DataFrame:
    """Append Avro files to the versioned table at ``table_root``, in the order given.

    Every file is an append of its own, with a version and a row in the history. ``files_per_commit`` files are written by one job and
    published together: one is the plain hourly load, the length of the list loads a backlog at once. Every file is read once, with the schema stored in it;
    a file whose column names or types differ from the table's is rejected and
    adds nothing. The table is created by the first accepted file, and a bloom filter on ``callsign`` is written unless other writer options are
    given.

    With ``exactly_once`` the source files already recorded in the table's
    history are skipped, so a stopped run can simply be started again with the
    same list: a commit is all-or-nothing, so an interrupted file is loaded
    again in full and never twice. Without it, loading a file again adds its
    rows again.

    Returns one row per file: path (with its scheme), records (null if skipped or rejected),
    status (``loaded``, ``rejected`` or ``skipped``) and version.
    """
    options = versioned.CALLSIGN_BLOOM_OPTIONS if writer_options is None else writer_options
    paths = qualified(spark, paths)
    if exactly_once:
        paths = list(dict.fromkeys(paths))
    new = versioned.new_source_files(spark, table_root, paths) if exactly_once else set(paths)
    todo = [p for p in paths if p in new]
    report = [(p, None, "skipped", None) for p in paths if p not in new]
    schemas = _stored_schemas(spark, todo) if todo else {}
    for at in range(0, len(todo), files_per_commit):
        entry = versioned.latest_entry(spark, table_root)
        expected = None if entry is None else T.StructType.fromJson(json.loads(entry.schema_json))
        accepted = []
        for p in todo[at : at + files_per_commit]:
            expected = expected or schemas[p]
            if versioned.same_columns(expected, schemas[p]):
                accepted.append(p)
            else:
                log.warning("rejected %s: columns differ from the table", p)
                report.append((p, None, "rejected", None))
        if not accepted:
            continue
        while accepted:
            group = list(dict.fromkeys(accepted))
            for p in group:  # a file that is listed again is loaded again
                accepted.remove(p)
            report += [(p, rows, "loaded", version) for p, (version, rows) in _append_files(spark, table_root, group, options, entry).items()]
            entry = versioned.latest_entry(spark, table_root) if accepted else None
    return spark.createDataFrame(report, "path string, records bigint, status string, version bigint")


def _append_files(spark: SparkSession, table_root: str, paths: Sequence[str], options: dict, entry: Row | None) -> dict[str, tuple[int, int]]:
    """Append different files of one schema, each as a version of its own; version and rows by path."""
    rows = read_avro(spark, paths)
    # Spark's own spelling of a path tells its rows apart
    spelled = {unquote(f).replace(":///", ":/", 1): f.replace(":///", ":/", 1) for f in rows.inputFiles()}
    names = {hashlib.md5(spelled[p].encode()).hexdigest(): p for p in paths}
    rows = rows.withColumn("_file", F.md5(F.regexp_replace("_metadata.file_path", "^([^/]*):///", "$1:/")))
    done = versioned.append_parts(spark, table_root, rows, "_file", names, options, entry)
    log.info("loaded %s", ", ".join(f"{p}: {done[name][1]} rows" for name, p in names.items()))
    return {p: done[name] for name, p in names.items()}


def _stored_schemas(spark: SparkSession, paths: Sequence[str]) -> dict[str, T.StructType]:
    """The schema stored in each file; files are grouped by schema in Spark, so each one is parsed once."""
    listing = spark.createDataFrame([(p,) for p in dict.fromkeys(paths)], "path string")
    groups = file_headers(spark, listing, len(paths)).groupBy("schema_json").agg(F.collect_list("path").alias("paths")).collect()
    out = {}
    for group in groups:
        out |= dict.fromkeys(group.paths, read_avro(spark, group.paths[0]).schema)
    return out
