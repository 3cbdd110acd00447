import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from contrail.sources import avro
from contrail.sources.parquet import ParquetFolder
from contrail.tables import versioned


def _one_file(spark, tmp_dir, df, name, codec):
    folder = os.path.join(tmp_dir, name)
    df.coalesce(1).write.format(avro.AVRO_FORMAT).option("compression", codec).save(folder)
    return glob.glob(os.path.join(folder, "*.avro"))[0]


def test_header_and_row_counts(spark, tmp_dir):
    # made-up rows, enough for several Avro blocks
    df = spark.range(0, 50000).select(F.col("id"), F.concat(F.lit("x"), F.col("id").cast("string")).alias("s"))
    for codec in ("snappy", "deflate", "uncompressed"):
        path = _one_file(spark, tmp_dir, df, codec, codec)
        schema_json, found_codec = avro.describe_file(f"file:{path}")
        assert found_codec == {"uncompressed": "null"}.get(codec, codec)
        assert [f["name"] for f in json.loads(schema_json)["fields"]] == ["id", "s"]
        assert avro.count_rows(spark, [f"file:{path}"]) == {f"file:{path}": 50000}


def test_one_file_under_two_spellings_loads_once(spark, tmp_dir):
    path = _one_file(spark, tmp_dir, spark.range(7), "a b", "snappy")
    root = os.path.join(tmp_dir, "table")
    avro.ingest_files(spark, root, [path], exactly_once=True, writer_options={})
    again = avro.ingest_files(spark, root, [f"file:{path}", f"file://{path}"], exactly_once=True, writer_options={}).collect()
    assert [r.status for r in again] == ["skipped"]
    assert versioned.read_version(spark, root).count() == 7


def test_wrong_row_count_commits_nothing(spark, tmp_dir):
    root = os.path.join(tmp_dir, "table")
    versioned.append(spark, root, spark.range(3))
    with pytest.raises(RuntimeError):
        versioned.append(spark, root, spark.range(4), expected_rows=5)
    assert versioned.read_version(spark, root).count() == 3


def test_census_groups_files(spark, tmp_dir):
    a = spark.range(10).withColumn("v", F.lit(1.0))
    _one_file(spark, tmp_dir, a, "f1", "snappy")
    _one_file(spark, tmp_dir, a, "f2", "snappy")
    _one_file(spark, tmp_dir, a.drop("v"), "f3", "deflate")
    rows = {(r.codec, r.file_count) for r in avro.schema_census(spark, tmp_dir).collect()}
    assert rows == {("snappy", 2), ("deflate", 1)}


def test_ingest_creates_then_appends(spark, tmp_dir):
    rows = spark.range(100).withColumn("callsign", F.lit("AB1     "))
    f1 = _one_file(spark, tmp_dir, rows, "i1", "snappy")
    f2 = _one_file(spark, tmp_dir, rows.where("id < 10"), "i2", "snappy")
    root = os.path.join(tmp_dir, "table")
    report = avro.ingest_files(spark, root, [f1, f2], files_per_commit=1).collect()
    assert [(r.status, r.records, r.version) for r in report] == [("loaded", 100, 0), ("loaded", 10, 1)]
    assert versioned.read_version(spark, root).count() == 110
    again = avro.ingest_files(spark, root, [f1, f2], exactly_once=True).collect()
    assert {r.status for r in again} == {"skipped"}


def test_every_file_of_one_write_is_an_append_of_its_own(spark, tmp_dir):
    rows = spark.range(100).withColumn("callsign", F.lit("AB1     "))
    files = [_one_file(spark, tmp_dir, rows.where(f"id < {n}"), f"é {n}%+", "snappy") for n in (30, 0, 7)]
    odd = _one_file(spark, tmp_dir, rows.drop("callsign"), "odd", "snappy")
    root = os.path.join(tmp_dir, "table")
    report = avro.ingest_files(spark, root, [files[0], odd, files[1], files[2], files[0]], files_per_commit=10).collect()
    assert sorted((r.version, r.records) for r in report if r.status == "loaded") == [(0, 30), (1, 0), (2, 7), (3, 30)]
    assert [r.path for r in report if r.status == "rejected"] == [f"file:{odd}"]
    assert versioned.read_version(spark, root).count() == 67 and versioned.read_version(spark, root, 2).count() == 37
    assert versioned.history(spark, root).count() == 4


def test_overwritten_folder_holds_only_the_new_files(spark):
    folder = ParquetFolder(spark, "folder")
    folder.overwrite(spark.range(50), "gzip")
    folder.overwrite(spark.range(3).selectExpr("id AS other"), "zstd")
    assert [r.other for r in folder.read().orderBy("other").collect()] == [0, 1, 2]
    names = [r.path for r in avro.list_files(spark, folder.path, "*.parquet").collect()]
    assert names and all(".zstd." in n for n in names)
    with pytest.raises(ValueError):
        folder.overwrite(spark.range(1), "lzma")
