"""Kafka frames of the tick topics.

The connector is not bundled; ``read_topic_stream`` and ``write_topic`` need
the ``spark-sql-kafka`` package on the classpath. Everything between the Kafka
columns and typed ticks is plain DataFrame code and runs without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import config
from ticklake.sources.codec import tick_json

MESSAGE_COLUMNS = ("kafka_partition", "kafka_offset", "msg_key", "msg_value", "broker_time")


def read_topic_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset; offsets live in the query's checkpoint.

    A micro-batch takes a bounded number of messages; ``maxOffsetsPerTrigger`` in the options changes it.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", config.MAX_BATCH_MESSAGES)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return messages_from_kafka(reader.load())


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Kafka source rows to ``kafka_partition, kafka_offset, msg_key, msg_value, broker_time``."""
    return records.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("broker_time"),
    )


def keyed_tick_records(ticks: DataFrame, *, keep: tuple[str, ...] = ("tick_id",)) -> DataFrame:
    """Ticks as Kafka records: key = symbol, value = tick JSON.

    Kafka hashes the key bytes to choose a partition, so one symbol's messages
    stay in one partition and in order.
    """
    return ticks.select(*keep, F.col("symbol").alias("key"), tick_json(ticks).alias("value"))


PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}


def write_topic(records: DataFrame, servers: str, topic: str, *, durable: bool = True) -> None:
    """Write ``key``/``value`` records to a topic in one batch job.

    ``durable`` asks for acknowledgement from all replicas with 3 retries, as
    the raw tick topic needs; derived topics are written without it.
    """
    writer = records.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
    writer = writer.option("topic", topic)
    if durable:
        for k, v in PRODUCER_OPTIONS.items():
            writer = writer.option(k, v)
    writer.save()


def start_topic_stream(
    records: DataFrame, servers: str, topic: str, checkpoint: str, *, durable: bool = False
):
    """Stream ``value`` (and ``key`` when present) records to a topic with a checkpoint.

    Delivery to Kafka is at least once; derived topics use no acknowledgement
    settings of their own, the raw topic asks for all replicas.
    """
    cols = [c for c in ("key", "value") if c in records.columns]
    writer = (
        records.select(*cols).writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if durable:
        for k, v in PRODUCER_OPTIONS.items():
            writer = writer.option(k, v)
    return writer.start()
