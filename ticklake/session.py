"""Session settings and the shared work folder of a job run."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_ROWS = 1000


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: dates, hours and ISO text are all UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_few_listing_tasks(spark: SparkSession) -> None:
    """List a table's folders in a few tasks for each core, unless the session has a number of its own.

    Spark's default is one task for each folder, which takes far longer than looking into the folder.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(4 * spark.sparkContext.defaultParallelism))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds inside a ``with`` block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def small_footprint(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside a ``with`` block delete their shuffle files when they end, and pass few rows at a time to Python.

    Spark otherwise keeps shuffle files until its driver happens to collect garbage, which fills the disks of jobs with
    many steps. Whole texts in batches of its usual 10,000 rows take much memory in every Python worker.
    """
    with (
        setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS)),
    ):
        yield


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local session without the setting gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tick jobs")
    root = tempfile.mkdtemp(prefix="ticklake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
