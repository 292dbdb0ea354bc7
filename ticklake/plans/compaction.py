"""Compacting the landing zone: many small files become few large ones, checked against their source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.session import run_folder, use_utc
from ticklake.sources import tables, warehouse
from ticklake.sources.landing import LINE_COLUMNS

FOLDER = ("topic", "record_date")
SCHEMA = "file_path string, line_no int, line string, topic string, record_date date"


def _contents(lines: DataFrame) -> DataFrame:
    """What each folder holds: files, lines, bytes and two digests that don't depend on the order of lines."""
    digest = lambda seed: F.xxhash64(F.lit(seed), "file_path", "line_no", "line")
    return lines.groupBy(*FOLDER).agg(
        F.countDistinct("file_path").alias("source_files"), F.count("*").alias("lines"), F.sum(F.octet_length("line")).alias("line_bytes"),
        F.bit_xor(digest(1)).alias("xor"), F.sum(digest(2).cast("decimal(38,0)")).alias("sum"),
    )


def compact(spark: SparkSession, lines: DataFrame, archive: str) -> DataFrame:
    """Write landed lines into the archive, and return what its folders of those topics and dates hold now.

    Spark's rebalancing sizes files by bytes: a large folder gets several, a small one gets one. Only folders of the
    given lines are replaced, so one date can be compacted again alone. The archive is read back, and any difference
    from the lines is an error.
    """
    source = lines.select(*LINE_COLUMNS)
    warehouse.write_table(source, archive, partition_by=FOLDER)
    stored = spark.read.schema(SCHEMA).parquet(archive).withColumn("archive_file", F.col("_metadata.file_path"))
    stored = stored.join(source.select(*FOLDER).distinct(), list(FOLDER), "left_semi")
    found, expected = _contents(stored), _contents(source)
    if wrong := found.exceptAll(expected).union(expected.exceptAll(found)).select(*FOLDER).distinct().take(5):
        raise RuntimeError(f"the archive differs from the landed lines in {[tuple(map(str, r)) for r in wrong]}")
    files = stored.groupBy(*FOLDER).agg(F.countDistinct("archive_file").alias("archive_files"))
    return found.drop("xor", "sum").join(files, list(FOLDER))


def landing_compaction_job(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Compact the whole landing zone; files, lines and bytes of each topic and date as read back from the archive."""
    use_utc(spark)
    return compact(spark, tables.landing_lines(spark, data_dir), archive or run_folder(spark, "archive"))
