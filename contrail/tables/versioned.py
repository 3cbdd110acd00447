"""Path-addressed Parquet tables with a change history.

A table is a folder::

    <root>/data/<version>-<id>/   Parquet files written by one change
    <root>/_history/              one Parquet row per committed version

A history row names the data folders that its change added and removed, the
table schema, the operation and its parameters, and the source files it loaded.
Writing the history row is the commit: data folders of an unfinished change
are never listed by any version, so readers see either the old version or the
new one, never part of a change. Old data folders are kept, so readers of an
earlier version keep working while a compaction or update runs.

Limits, stated plainly: one writer at a time per table (no concurrency
control), no time-travel SQL syntax, and superseded data folders are not
removed automatically.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.session import listing_tasks, path_exists
from contrail.sources.parquet import bloom_filter_options

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("operation", T.StringType(), False),
        T.StructField("operation_parameters", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("added", T.ArrayType(T.StringType()), False),
        T.StructField("removed", T.ArrayType(T.StringType()), False),
        T.StructField("schema_json", T.StringType(), False),
        T.StructField("source_files", T.ArrayType(T.StringType()), True),
    ]
)

# Writer options keeping a bloom filter on ``callsign`` sized for one million
# distinct values.
CALLSIGN_BLOOM_OPTIONS = bloom_filter_options({"callsign": 1_000_000})

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


class SchemaMismatch(ValueError):
    """A batch's column names or types differ from the table's."""


def _history_path(root: str) -> str:
    return f"{root.rstrip('/')}/_history"


def _new_data_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/data/{version:08d}-{uuid.uuid4().hex[:12]}"


def history_rows(spark: SparkSession, root: str) -> DataFrame | None:
    if not path_exists(spark, _history_path(root)):
        return None
    return spark.read.schema(HISTORY_SCHEMA).parquet(_history_path(root))


def latest_entry(spark: SparkSession, root: str, version: int | None = None) -> Row | None:
    """The newest committed change (or the one of ``version``) and ``data_paths``, the folders the table then had.

    None for a new table or an unknown version.
    """
    rows = history_rows(spark, root)
    if rows is None:
        return None
    if version is not None:
        rows = rows.where(F.col("version") <= version)
    change = F.struct("version", "timestamp", "operation", "operation_parameters", "schema_json")
    steps = F.array_sort(F.collect_list(F.struct("version", "added")))
    state = rows.agg(
        F.max_by(change, "version").alias("last"),
        F.flatten(F.transform(steps, lambda x: x["added"])).alias("added"),
        F.flatten(F.collect_list("removed")).alias("removed"),
    )
    entry = state.select("last.*", F.array_except("added", "removed").alias("data_paths")).first()
    return entry if entry.version is not None and version in (None, entry.version) else None


def history(spark: SparkSession, root: str) -> DataFrame:
    """The table's changes, newest first: version, timestamp, operation, parameters."""
    rows = history_rows(spark, root)
    if rows is None:
        raise FileNotFoundError(f"no table at {root}")
    return rows.select("version", "timestamp", "operation", "operation_parameters").orderBy(
        F.col("version").desc()
    )


def _read_paths(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    with listing_tasks(spark, spark.sparkContext.defaultParallelism * 4):
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Rows of the latest version, or of ``version``."""
    entry = latest_entry(spark, root, version)
    if entry is None:
        raise FileNotFoundError(f"no version {version if version is not None else ''} at {root}")
    return _read_paths(spark, entry.data_paths, T.StructType.fromJson(json.loads(entry.schema_json)))


def version_diff(spark: SparkSession, root: str, old: int, new: int) -> DataFrame:
    """Distinct rows that two versions don't hold equally often, with their number in each as ``old_copies`` and ``new_copies``.

    Rows are equal if all columns are; null equals null, NaN equals NaN, and 0.0 equals -0.0. A column that only one version has is null in the other.
    Equal rows are counted before they are shuffled, and the versions aren't joined.
    """
    count = lambda version, here, there: read_version(spark, root, version).withColumns({here: F.lit(1), there: F.lit(0)})
    both = count(old, "old_copies", "new_copies").unionByName(count(new, "new_copies", "old_copies"), allowMissingColumns=True)
    columns = [name for name in both.columns if name not in ("old_copies", "new_copies")]
    counted = both.groupBy(*columns).agg(F.sum("old_copies").alias("old_copies"), F.sum("new_copies").alias("new_copies"))
    return counted.where("old_copies <> new_copies")


def table_schema(spark: SparkSession, root: str) -> T.StructType | None:
    entry = latest_entry(spark, root)
    return None if entry is None else T.StructType.fromJson(json.loads(entry.schema_json))


def new_source_files(spark: SparkSession, root: str, paths: Sequence[str]) -> set[str]:
    """Those of ``paths`` that no committed version has loaded."""
    rows = history_rows(spark, root)
    if rows is None or not paths:
        return set(paths)
    asked = spark.createDataFrame([(p,) for p in paths], "path string")
    loaded = rows.select(F.explode("source_files").alias("path"))
    return {r.path for r in asked.join(loaded, "path", "left_anti").collect()}


def same_columns(a: T.StructType, b: T.StructType) -> bool:
    """Equal column names (ignoring case) and types, in order; nullability is ignored."""
    return [(f.name.lower(), f.dataType) for f in a.fields] == [(f.name.lower(), f.dataType) for f in b.fields]


def _commit(
    spark: SparkSession,
    root: str,
    version: int,
    operation: str,
    parameters: Mapping[str, str],
    data_paths: Sequence[str],
    schema: T.StructType,
    source_files: Sequence[str] = (),
    before: Row | None = None,
) -> int:
    """Write the history row that turns the table of the entry ``before`` into one of ``data_paths``."""
    old = set(before.data_paths) if before else set()
    added, removed = [p for p in data_paths if p not in old], sorted(old - set(data_paths))
    _write_history(spark, root, [_history_row(version, operation, parameters, added, removed, schema, source_files)])
    return version


def _history_row(version: int, operation: str, parameters: Mapping[str, str], added: Sequence[str], removed: Sequence[str], schema: T.StructType, source_files: Sequence[str]) -> tuple:
    now = dt.datetime.now(dt.timezone.utc)
    return version, now, operation, {k: str(v) for k, v in parameters.items()}, list(added), list(removed), schema.json(), list(source_files)


def _write_history(spark: SparkSession, root: str, rows: list[tuple]) -> None:
    """Publish the changes ``rows``: one file, so all of them are seen or none."""
    spark.createDataFrame(rows, HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(_history_path(root))


def _write_data(
    df: DataFrame,
    path: str,
    options: Mapping[str, str] | None,
    files: int | None = None,
) -> None:
    writer = (df.repartition(files) if files else df).write.mode("errorifexists")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.parquet(path)


def append(
    spark: SparkSession,
    root: str,
    df: DataFrame,
    parameters: Mapping[str, str] | None = None,
    source_files: Sequence[str] = (),
    writer_options: Mapping[str, str] | None = None,
    entry: Row | None = None,
    expected_rows: int | None = None,
) -> tuple[int, int]:
    """Append ``df`` as a new version, creating the table on first use.

    The batch must have the table's column names and types, or
    ``SchemaMismatch`` is raised and nothing is written. Returns the new
    version and the number of rows appended (observed during the write).
    A caller that has just read the latest history ``entry`` may pass it on.
    If the rows written aren't ``expected_rows``, nothing is committed.
    """
    entry = entry if entry is not None else latest_entry(spark, root)
    if entry is not None:
        current = T.StructType.fromJson(json.loads(entry.schema_json))
        if not same_columns(current, df.schema):
            raise SchemaMismatch(f"batch {df.schema.simpleString()} != table {current.simpleString()}")
        df = df.select(*current.names)
        schema, paths, version = current, list(entry.data_paths), entry.version + 1
    else:
        schema, paths, version = df.schema, [], 0
    obs = Observation(f"append-{uuid.uuid4().hex[:8]}")
    path = _new_data_path(root, version)
    _write_data(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, writer_options)
    rows = obs.get["rows"]
    if expected_rows is not None and rows != expected_rows:
        raise RuntimeError(f"wrote {rows} rows instead of {expected_rows}; nothing was committed")
    params = {"mode": "Append", "numOutputRows": str(rows)}
    if writer_options:
        params["writerOptions"] = json.dumps(dict(writer_options))
    params.update(parameters or {})
    _commit(spark, root, version, "WRITE", params, paths + [path], schema, source_files, before=entry)
    return version, rows


def append_parts(
    spark: SparkSession,
    root: str,
    df: DataFrame,
    part: str,
    sources: Mapping[str, str],
    writer_options: Mapping[str, str] | None = None,
    entry: Row | None = None,
) -> dict[str, tuple[int, int]]:
    """Append each part of ``df`` as a version of its own, all written by one job and published together.

    ``part`` is a text column that isn't stored; ``sources`` gives the source file of each of its values, in the order of the versions. Returns version and
    number of rows by value. Rows are counted by what the written files say, which must agree with the number observed during the write.
    """
    names = [c for c in df.columns if c != part]
    schema = T.StructType([df.schema[c] for c in names])
    if entry is not None:
        current = T.StructType.fromJson(json.loads(entry.schema_json))
        if not same_columns(current, schema):
            raise SchemaMismatch(f"batch {schema.simpleString()} != table {current.simpleString()}")
        schema = current
    first = 0 if entry is None else entry.version + 1
    path = _new_data_path(root, first)
    observed = Observation(f"append-{uuid.uuid4().hex[:8]}")
    rows = df.select(*schema.names, part).observe(observed, F.count(F.lit(1)).alias("rows"))
    rows.write.partitionBy(part).options(**(writer_options or {})).parquet(path)
    counts: dict[str, int] = {}
    if observed.get["rows"]:
        with listing_tasks(spark, spark.sparkContext.defaultParallelism * 4):
            written = spark.read.schema(T.StructType([T.StructField(part, T.StringType())])).parquet(path)
        counts = {r[part]: r["count"] for r in written.groupBy(part).count().collect()}
    if sum(counts.values()) != observed.get["rows"] or not counts.keys() <= sources.keys():
        raise RuntimeError(f"wrote {sum(counts.values())} rows instead of {observed.get['rows']}; nothing was committed")
    done, changes = {}, []
    for version, (value, source) in enumerate(sources.items(), first):
        parameters = {"mode": "Append", "numOutputRows": str(counts.get(value, 0)), "sourceFiles": "1"}
        if writer_options:
            parameters["writerOptions"] = json.dumps(dict(writer_options))
        added = [f"{path}/{part}={value}"] if value in counts else []
        changes.append(_history_row(version, "WRITE", parameters, added, [], schema, [source]))
        done[value] = version, counts.get(value, 0)
    _write_history(spark, root, changes)
    return done


def adopt_folder(
    spark: SparkSession,
    root: str,
    path: str,
    parameters: Mapping[str, str] | None = None,
) -> int:
    """Register a Parquet folder written by another job as the table's next version.

    The folder is added to the latest version's data (or starts the table), so
    a bulk load can be written with any layout and committed in one step.
    """
    with listing_tasks(spark, spark.sparkContext.defaultParallelism * 4):
        schema = spark.read.option("recursiveFileLookup", "true").parquet(path).schema
    df = _read_paths(spark, [path], schema)
    entry = latest_entry(spark, root)
    if entry is None:
        schema, paths, version = df.schema, [], 0
    else:
        schema = T.StructType.fromJson(json.loads(entry.schema_json))
        if not same_columns(schema, df.schema):
            raise SchemaMismatch(f"folder {df.schema.simpleString()} != table {schema.simpleString()}")
        paths, version = list(entry.data_paths), entry.version + 1
    params = {"mode": "Append"}
    params.update(parameters or {})
    return _commit(spark, root, version, "WRITE", params, paths + [path], schema, before=entry)


def data_bytes(spark: SparkSession, root: str) -> tuple[int, int]:
    """Total bytes and number of the latest version's data files."""
    return _file_sizes(spark, latest_entry(spark, root).data_paths)


def _file_sizes(spark: SparkSession, folders: Sequence[str]) -> tuple[int, int]:
    """Total bytes and number of the data files in ``folders``, listed by Spark; no file is opened."""
    with listing_tasks(spark, spark.sparkContext.defaultParallelism * 4):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(list(folders))
    found = files.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"), F.count("length").alias("files")).first()
    return found["bytes"], found["files"]


def table_options(spark: SparkSession, root: str) -> dict[str, str]:
    """The writer options the table was last appended with (such as its bloom filter); every rewrite uses them again."""
    rows = history_rows(spark, root)
    if rows is None:
        return {}
    kept = rows.select("version", F.col("operation_parameters").getItem("writerOptions").alias("options"))
    last = kept.where("options IS NOT NULL").orderBy(F.col("version").desc()).first()
    return json.loads(last["options"]) if last else {}


def compact(spark: SparkSession, root: str, target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int:
    """Rewrite the latest version into files of about ``target_file_bytes``; returns the new version.

    The table then has at most its bytes divided by the target, rounded up, files. A table that
    has no more than that already keeps its files. Either way the history gets its OPTIMIZE row.
    """
    entry = latest_entry(spark, root)
    if entry is None:
        raise FileNotFoundError(f"no table at {root}")
    schema = T.StructType.fromJson(json.loads(entry.schema_json))
    paths = list(entry.data_paths)
    total, before = _file_sizes(spark, paths)
    files = max(1, math.ceil(total / target_file_bytes))
    version = entry.version + 1
    if before > files:
        rows = _read_paths(spark, paths, schema)
        paths = [_new_data_path(root, version)]
        _write_data(rows, paths[0], table_options(spark, root), files=files)
    params = {
        "targetFileBytes": str(target_file_bytes),
        "numFilesBefore": str(before),
        "numFilesAfter": str(min(before, files)),
    }
    return _commit(spark, root, version, "OPTIMIZE", params, paths, schema, before=entry)


def update(
    spark: SparkSession,
    root: str,
    condition: Column | str,
    assignments: Mapping[str, Column | str],
) -> int:
    """Set columns to new expressions where ``condition`` is true, as a new version.

    All assignments see the old row values; rows where the condition is false
    or null keep every value.
    """
    entry = latest_entry(spark, root)
    if entry is None:
        raise FileNotFoundError(f"no table at {root}")
    schema = T.StructType.fromJson(json.loads(entry.schema_json))
    cond = F.expr(condition) if isinstance(condition, str) else condition
    current = _read_paths(spark, entry.data_paths, schema)
    changes = {}
    for name, value in assignments.items():
        target = schema[name].dataType
        new = F.expr(value) if isinstance(value, str) else value
        changes[name] = F.when(cond, new.cast(target)).otherwise(F.col(name))
    obs = Observation(f"update-{uuid.uuid4().hex[:8]}")
    updated = current.withColumns(changes).observe(
        obs, F.count_if(F.coalesce(cond, F.lit(False))).alias("updated")
    )
    version = entry.version + 1
    path = _new_data_path(root, version)
    _write_data(updated, path, table_options(spark, root))
    params = {
        "predicate": str(condition),
        "set": json.dumps({k: str(v) for k, v in assignments.items()}),
        "numUpdatedRows": str(obs.get["updated"]),
    }
    return _commit(spark, root, version, "UPDATE", params, [path], schema, before=entry)


def latest_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """One row per key: the one with the largest ``prefer`` values (in order).

    Rows still tied are ordered by their remaining columns (in stored order,
    nulls lowest), so the choice is deterministic. A ``max_by`` aggregate is
    used rather than a window: it aggregates partially before the shuffle, so
    repeated keys shrink map-side.
    """
    others = [c for c in df.columns if c not in keys]
    order = [*prefer, *[c for c in others if c not in prefer]]
    best = F.max_by(F.struct(*others), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def merge_by_key(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[str],
    range_column: str | None = None,
    range_bucket: int = 86400,
) -> tuple[int, int, int]:
    """Upsert ``batch`` into the table on ``keys`` as a new version.

    Within the batch and within the table, rows with equal keys are first
    reduced to the one with the largest ``prefer`` values. A batch row then
    replaces the table row with its key, new keys are inserted and table keys
    absent from the batch stay. Returns (version, inserted, updated).

    Every merge records that the table is unique on ``keys``. When it already
    is and ``range_column`` (one of the keys, such as the time) is given,
    data folders whose bucket of that column misses the
    batch's range are kept as they are, and of the other folders only rows
    inside the batch's range take part in the join; the rest of those folders
    is written through unchanged, without a join.

    With ``range_column`` the merged rows are written range-partitioned, one
    data folder per ``range_bucket`` of that column (a day of epoch seconds by
    default), so the next merge can keep every folder its batch does not reach.
    """
    entry = latest_entry(spark, root)
    if entry is None:
        raise FileNotFoundError(f"no table at {root}")
    schema = T.StructType.fromJson(json.loads(entry.schema_json))
    if not same_columns(schema, batch.schema):
        raise SchemaMismatch(f"batch {batch.schema.simpleString()} != table {schema.simpleString()}")
    key_text = ",".join(keys)
    layout = f"{range_column}/{range_bucket}"
    unique = (entry.operation_parameters or {}).get("uniqueKeys") == key_text
    current = _read_paths(spark, entry.data_paths, schema)
    incoming = latest_per_key(batch.select(*schema.names), keys, prefer)

    passthrough, keep = None, []
    if unique and range_column is not None:
        if range_column not in keys:
            raise ValueError(f"{range_column} is not one of the keys")
        lo, hi = batch.agg(F.min(range_column), F.max(range_column)).first()
        if lo is None:
            return entry.version, 0, 0
        same_layout = entry.operation_parameters.get("rangeBucket") == layout
        keep = [f for f in entry.data_paths if same_layout and _outside(f, lo // range_bucket, hi // range_bucket)]
        kept = set(keep)
        touched = [f for f in entry.data_paths if f not in kept]
        within = _read_paths(spark, touched, schema) if touched else current.limit(0)
        in_range = F.col(range_column).between(lo, hi)
        target = within.where(in_range)
        passthrough = within.where(~in_range | F.col(range_column).isNull())
    else:
        target = current if unique else latest_per_key(current, keys, prefer)

    others = [c for c in schema.names if c not in keys]
    t = target.select(*keys, F.struct(*others).alias("_t"))
    b = incoming.select(*keys, F.struct(*others).alias("_b"))
    joined = t.join(b, list(keys), "full_outer")
    pick = F.when(F.col("_b").isNotNull(), F.col("_b")).otherwise(F.col("_t"))
    merged = joined.select(
        *keys,
        pick.alias("_row"),
        (F.col("_b").isNotNull() & F.col("_t").isNull()).alias("_inserted"),
        (F.col("_b").isNotNull() & F.col("_t").isNotNull()).alias("_updated"),
    )
    rows = merged.select(
        *[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in schema.names], "_inserted", "_updated"
    )
    if passthrough is not None:
        rows = rows.unionByName(passthrough.withColumns({"_inserted": F.lit(False), "_updated": F.lit(False)}))
    # The observation sits above the range repartition: its sampling pass
    # would otherwise count the rows a second time.
    staged = rows if range_column is None else rows.repartitionByRange(range_column)
    obs = Observation(f"merge-{uuid.uuid4().hex[:8]}")
    out = staged.observe(
        obs, F.count_if("_inserted").alias("inserted"), F.count_if("_updated").alias("updated")
    ).drop("_inserted", "_updated")
    version = entry.version + 1
    path = _new_data_path(root, version)
    if range_column is None:
        _write_data(out, path, table_options(spark, root))
        new_paths = [path]
    else:
        bucket = F.floor(F.col(range_column) / F.lit(range_bucket)).cast("bigint")
        writer = out.withColumn("range_bucket", bucket).write.partitionBy("range_bucket").mode("errorifexists")
        writer.options(**table_options(spark, root)).parquet(path)
        new_paths = _subfolders(spark, path)
    got = obs.get
    params = {
        "keys": key_text,
        "uniqueKeys": key_text,
        "numTargetRowsInserted": str(got["inserted"]),
        "numTargetRowsUpdated": str(got["updated"]),
    }
    params["numFoldersKept"] = str(len(keep))
    if range_column is not None:
        params["rangeBucket"] = layout
    _commit(spark, root, version, "MERGE", params, keep + new_paths, schema, before=entry)
    return version, got["inserted"], got["updated"]


def _subfolders(spark: SparkSession, path: str) -> list[str]:
    """Data subfolders directly below ``path`` (names starting with ``_`` or ``.`` skipped)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    statuses = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    out = []
    for st in statuses:
        name = st.getPath().getName()
        if st.isDirectory() and not name.startswith(("_", ".")):
            out.append(f"{path.rstrip('/')}/{name}")
    return sorted(out) or [path]


def _outside(folder: str, first: float, last: float) -> bool:
    """Whether a folder's name says that its rows lie outside the buckets from ``first`` to ``last``."""
    bucket = folder.rpartition("range_bucket=")[2]
    return bucket.lstrip("-").isdigit() and not first <= int(bucket) <= last


CODECS = {"none": "none", "uncompressed": "none", "snappy": "snappy", "gzip": "gzip", "zstd": "zstd"}


def replace(spark: SparkSession, root: str, df: DataFrame, codec: str = "snappy") -> int:
    """Replace the table's rows with ``df`` as a new version, every file using ``codec``.

    Codecs: ``none``, ``snappy``, ``gzip`` or ``zstd``. The new version holds
    only the new rows (and may have a new schema), so readers of the table see
    nothing of the previous contents. Nothing is deleted: earlier versions'
    folders stay, as for every other change.
    """
    if codec.lower() not in CODECS:
        raise ValueError(f"unsupported codec {codec!r}")
    entry = latest_entry(spark, root)
    version = 0 if entry is None else entry.version + 1
    path = _new_data_path(root, version)
    obs = Observation(f"replace-{uuid.uuid4().hex[:8]}")
    _write_data(
        df.observe(obs, F.count(F.lit(1)).alias("rows")), path, {"compression": CODECS[codec.lower()]}
    )
    params = {"mode": "Overwrite", "compression": CODECS[codec.lower()], "numOutputRows": str(obs.get["rows"])}
    return _commit(spark, root, version, "WRITE", params, [path], df.schema, before=entry)


def superseded_folders(spark: SparkSession, root: str) -> DataFrame:
    """Data folders named by earlier versions but not by the latest one.

    Nothing here deletes them: readers of older versions may still use them.
    An operator can remove them once no reader needs those versions.
    Returns ``path`` and ``last_version`` (the newest version naming it).
    """
    rows = history_rows(spark, root)
    if rows is None:
        raise FileNotFoundError(f"no table at {root}")
    return rows.select(F.explode("removed").alias("path"), (F.col("version") - 1).alias("last_version")).orderBy("path")
