"""End to end in batch: raw tick messages to a landing zone and the curated tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import config
from ticklake.functions.timefmt import iso_utc_text, utc_date
from ticklake.operators import alerts as alert_ops
from ticklake.operators import daily
from ticklake.operators.bars import vwap_bars
from ticklake.plans import curated_build
from ticklake.session import run_folder, use_utc
from ticklake.sources import codec, landing, tables
from ticklake.streaming.jobs import JSON_OPTIONS, enriched_records

KAFKA_ORDER = ("kafka_partition", "kafka_offset")


def land_records(df: DataFrame, root: str, topic: str, date_col: Column | str = "landing_date") -> None:
    """Write records as JSON under ``root/topic/date=YYYY-MM-DD/`` in one batch job."""
    dated = df.withColumn("date", F.date_format(F.col(date_col) if isinstance(date_col, str) else date_col, "yyyy-MM-dd"))
    if isinstance(date_col, str):
        dated = dated.drop(date_col)
    (
        dated.write.mode("append").options(**JSON_OPTIONS).partitionBy("date")
        .json(f"{root.rstrip('/')}/{topic}")
    )


def land_messages(spark: SparkSession, messages: DataFrame, root: str, work: str) -> None:
    """Decode, enrich, bar and alert raw messages and land the three derived streams.

    Messages are decoded once into a Parquet table under ``work``; rejected
    messages are kept there with their reason. Enriched records land by
    arrival date and keep their Kafka position; bars land by window start and
    alerts by their tick's date.
    """
    decoded_path = f"{work.rstrip('/')}/decoded"
    codec.decode_with_reasons(messages, keep=(*KAFKA_ORDER, "broker_time")).write.mode("overwrite").parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)

    enriched, _rejects = enriched_records(decoded, decoded=True)
    land_records(enriched, root, config.ENRICHED_TOPIC)

    ticks = (
        decoded.where(F.col("reason").isNull())
        .select(*KAFKA_ORDER, "symbol", F.col("event_ts").alias("event_time"), "price", "volume")
    )
    bars = vwap_bars(ticks).select(
        "symbol",
        iso_utc_text("window_start").alias("window_start"),
        iso_utc_text("window_end").alias("window_end"),
        "vwap", "high", "low", "total_volume", "tick_count",
        F.lit(config.VWAP_RECORD_TYPE).alias("record_type"),
        iso_utc_text(F.current_timestamp()).alias("timestamp"),
        utc_date("window_start").alias("landing_date"),
    )
    land_records(bars, root, config.VWAP_TOPIC)

    alerts = alert_ops.spike_alerts(ticks, ids=KAFKA_ORDER).select(
        "alert_type", "symbol", iso_utc_text("event_time").alias("timestamp"), "severity", "threshold",
        "prev_price", "curr_price", "pct_change", "curr_volume", "avg_volume", "volume_ratio",
        utc_date("event_time").alias("landing_date"),
    )
    land_records(alerts, root, config.ALERTS_TOPIC)


def messages_to_curated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tick messages through decoding, enrichment, VWAP and alerts into the curated tables.

    Returns the curated daily summary, whose open and close follow event time,
    then Kafka partition and offset.
    """
    use_utc(spark)
    base = run_folder(spark, "ticks_to_curated")
    root = f"{base}/landing"
    land_messages(spark, tables.tick_messages(spark, data_dir), root, f"{base}/work")
    lines = partial(landing.read_landed_lines, spark, root)
    curated = f"{base}/curated"
    curated_build.backfill(spark, lines, tables.listed_symbols(spark, data_dir), curated)
    summary = curated_build.read_curated(spark, curated, "agg_daily_summary")
    return summary.select(*daily.SUMMARY_COLUMNS)
