"""Where jobs keep intermediate and output data when the caller names no path.

Intermediate tables live under the checkpoint directory the cluster names in
`spark.checkpoint.dir`, which must be a filesystem every executor can reach.
Only a local-mode session (tests, a laptop) without that setting gets a fresh
temporary folder of its own.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Bytes that opening a small file counts as when files are dealt to tasks.
SMALL_FILE = 256 << 10
#: Bytes of files that a task reads where it groups all rows in them.
GROUPED_READ = 16 << 20


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="rxclaims-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


@contextmanager
def _settings(spark: SparkSession, values: dict[str, int]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def grouped_reads(spark: SparkSession) -> Iterator[None]:
    """Small shares of the input for jobs that group the rows they read, in force while its block runs.

    Before a shuffle each task sorts all its rows, which take twenty times the
    bytes of their Parquet files or more. With Spark's usual shares of 128 MB
    that is gigabytes for each task.
    """
    share = "spark.sql.files.maxPartitionBytes"
    usual = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(share))
    with _settings(spark, {share: min(usual, GROUPED_READ)}):
        yield


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Settings for datasets with a folder for each patient, in force while its block runs.

    Spark otherwise lists up to 10,000 folders in a task each, and reads no
    more than 32 small files in one. Starting such tasks takes longer than
    their work.
    """
    listing, opening = "spark.sql.sources.parallelPartitionDiscovery.parallelism", "spark.sql.files.openCostInBytes"
    tasks = min(int(spark.conf.get(listing)), 4 * spark.sparkContext.defaultParallelism)
    with _settings(spark, {listing: tasks, opening: SMALL_FILE}):
        yield


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
