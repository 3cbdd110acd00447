"""Parquet writing with per-column bloom filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from contrail.session import new_work_dir

CODECS = ("none", "snappy", "gzip", "zstd")


def bloom_filter_options(expected_distinct: Mapping[str, int]) -> dict[str, str]:
    """Writer options for a bloom filter per column, sized by its expected distinct count.

    Dictionary encoding is switched off for those columns: Parquet leaves the
    bloom filter out of a column chunk that is entirely dictionary-encoded.
    Bloom filters serve equality lookups; a prefix match cannot use them.
    """
    options: dict[str, str] = {}
    for column, ndv in expected_distinct.items():
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.expected.ndv#{column}"] = str(int(ndv))
        options[f"parquet.enable.dictionary#{column}"] = "false"
    return options


def write_parquet(
    df: DataFrame,
    path: str,
    codec: str = "snappy",
    bloom: Mapping[str, int] | None = None,
) -> None:
    """Write ``df`` as a new Parquet folder (it must not exist) with optional bloom filters."""
    writer = df.write.mode("errorifexists").option("compression", codec)
    for k, v in bloom_filter_options(bloom or {}).items():
        writer = writer.option(k, v)
    writer.parquet(path)


class ParquetFolder:
    """A Parquet folder that this object makes, and whose contents it may therefore replace.

    The folder lies below the session's shared root. There is no way to hand over an existing one, so nothing but the object's own files is ever removed.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._path = new_work_dir(spark, name)

    @property
    def path(self) -> str:
        return self._path

    def overwrite(self, df: DataFrame, codec: str = "snappy") -> None:
        """Fill the folder with the rows of ``df`` alone, every file compressed with ``codec``; what it held before is removed.

        ``df`` must not read the folder itself.
        """
        if codec not in CODECS:
            raise ValueError(f"unsupported codec {codec!r}")
        df.write.mode("overwrite").option("compression", codec).parquet(self._path)

    def read(self) -> DataFrame:
        return self._spark.read.parquet(self._path)
