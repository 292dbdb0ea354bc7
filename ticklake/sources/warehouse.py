"""Parquet tables of the curated zone: partitioned writes, read-back and catalog registration."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.session import setting, use_few_listing_tasks

#: A task of a partitioned write gets at least that much. Its time goes into opening files, one for each folder, so
#: even a few megabytes are worth all cores.
MIN_WRITE_SIZE = "16k"


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    replace_partitions: bool = True,
) -> None:
    """Write ``df`` as Parquet under ``path``.

    With partition columns, only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so rebuilding one day leaves the others. A
    ``rebalance`` on the partition columns sizes files evenly: AQE splits a hot
    partition over several tasks instead of writing it from one. Small tables of
    many folders are written by all cores too.
    """
    writer_df = df
    if partition_by:
        writer_df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if replace_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    with setting(df.sparkSession, "spark.sql.adaptive.coalescePartitions.minPartitionSize", MIN_WRITE_SIZE):
        writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str]) -> DataFrame:
    """Read a written table back with its declared types, partition columns included."""
    use_few_listing_tasks(spark)
    return spark.read.schema(schema).parquet(path).select(*columns)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    database: str | None = None,
) -> str:
    """Register ``path`` as an external Parquet table and discover its partitions.

    Without partition recovery a partitioned table reads as empty, so the
    partitions are recovered after every (re)registration.
    """
    use_few_listing_tasks(spark)
    full = f"{database}.{name}" if database else name
    if database:
        ensure_database(spark, database)
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(full)}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {_quoted(full)} ({cols}) USING parquet{part} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {_quoted(full)} RECOVER PARTITIONS")
    return full


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` if missing, with its folder under the shared checkpoint root."""
    from ticklake.session import checkpoint_root

    location = f"{checkpoint_root(spark)}/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def _quoted(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def publish_version(spark: SparkSession, df: DataFrame, root: str, table: str) -> str:
    """Replace a small snapshot table in one commit; returns the new version's folder.

    The new contents are written to a new folder under ``root``; only then
    is ``table`` pointed at it, in a single catalog change, so readers see the
    old snapshot or the new one and never a half-written folder. Earlier
    versions stay in place until ``remove_version``.
    """
    path = f"{root.rstrip('/')}/version={uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    quoted = _quoted(table)
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {quoted}")
    else:
        spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{path}'")
    return path


def remove_version(spark: SparkSession, path: str) -> None:
    """Delete a version folder that ``publish_version`` returned earlier in this run."""
    folder, files = _folder(spark, path)
    files.delete(folder, True)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, so that a stream can watch it before the first file arrives."""
    folder, files = _folder(spark, path)
    files.mkdirs(folder)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder of that path is there."""
    folder, files = _folder(spark, path)
    return bool(files.exists(folder))


def _folder(spark: SparkSession, path: str):
    """Spark's own path and file system objects for a folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
