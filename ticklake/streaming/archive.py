"""Archive of the raw tick stream that holds every tick once, however often the feed delivers it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.timefmt import utc_date
from ticklake.streaming.jobs import JSON_OPTIONS, land_json, start_with_partitions

ARCHIVE_TOPIC = "raw-ticks"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_archive(ticks: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Land each ``tick_id`` once, as JSON under ``raw-ticks/date=.../`` by arrival date.

    A copy can come at any distance, so all ids are remembered and no watermark forgets them. They lie in a state store
    on disk, and only new ids of a batch pass through memory. The checkpoint keeps the kind of store for restarts.
    """
    spark = ticks.sparkSession
    once = ticks.dropDuplicates(["tick_id"]).withColumn("landing_date", utc_date("received_at"))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        return start_with_partitions(spark, None, lambda: land_json(once, root, ARCHIVE_TOPIC, checkpoint))
    finally:
        spark.conf.set(STATE_STORE, before)


def read_archive(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The archived ticks with their columns as they came, and ``landing_date``."""
    stored = T.StructType([*schema.fields, T.StructField("date", T.DateType())])
    rows = spark.read.schema(stored).options(**JSON_OPTIONS).json(f"{root.rstrip('/')}/{ARCHIVE_TOPIC}")
    return rows.select(*schema.names, F.col("date").alias("landing_date"))
