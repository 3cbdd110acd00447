"""Session helpers: where jobs put the folders they create."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints (``spark.checkpoint.dir``).

    Jobs that need somewhere to write intermediate or output tables put them
    below it, so every executor sees the same files. A cluster session must
    set it. A local-mode session without it (a single machine, where every
    executor is a thread of this process) gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
                )
            import tempfile

            sc.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-"))
            root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the shared root, unique to this call."""
    return f"{shared_root(spark)}/contrail/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def checkpoint_lineage(df: DataFrame) -> DataFrame:
    """Cut a long lineage by writing ``df`` to the shared checkpoint folder.

    Iterative jobs call this every few rounds. The checkpoint folder comes from
    the session; it is registered with the context once if needed.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)


_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listing_tasks(spark: SparkSession, tasks: int):
    """Caps the number of tasks Spark uses to list input paths while a reader resolves files.

    Spark lists more than a few dozen input paths with a distributed job of
    one task per path (up to 10,000); for thousands of small hourly files the
    task overhead dominates the listing. The cap is at most four tasks per
    core and applies only during the eager listing step; the previous setting
    is restored afterwards.
    """
    tasks = max(1, min(tasks, spark.sparkContext.defaultParallelism * 4))
    previous = spark.conf.get(_LISTING_PARALLELISM, None)
    spark.conf.set(_LISTING_PARALLELISM, str(tasks))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_LISTING_PARALLELISM)
        else:
            spark.conf.set(_LISTING_PARALLELISM, previous)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
