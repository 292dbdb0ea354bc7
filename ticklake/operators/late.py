"""Ticks a watermark on arrival order rejects as late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake import config
from ticklake.functions.timefmt import add_seconds, window_start

BLOCK_IDS = 1 << 20


def arrival_watermark(
    ticks: DataFrame,
    *,
    delay_seconds: int = config.WATERMARK_DELAY_SECONDS,
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Add ``watermark``: the greatest event time of earlier arrivals minus the delay.

    Arrival order is ``tick_id``; copies share their original's id and so do
    not see each other. The running maximum is exact and parallel: ids are cut
    into blocks of ``block_ids``, each block's maximum is combined over the
    (small) table of blocks, and only a running maximum inside each block is
    computed row by row.
    """
    tagged = ticks.withColumn("_blk", F.floor(F.col("tick_id") / F.lit(block_ids)))
    block_max = tagged.groupBy("_blk").agg(F.max("event_time").alias("_bmax"))
    earlier_blocks = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("_blk", F.max("_bmax").over(earlier_blocks).alias("_before"))
    in_block = Window.partitionBy("_blk").orderBy("tick_id").rangeBetween(Window.unboundedPreceding, -1)
    running = tagged.withColumn("_inblk", F.max("event_time").over(in_block))
    joined = running.join(prefix, on="_blk", how="left")
    seen = F.greatest(F.col("_before"), F.col("_inblk"))
    delay_us = int(delay_seconds) * 1_000_000
    return joined.withColumn(
        "watermark", F.timestamp_micros(F.unix_micros(seen) - F.lit(delay_us))
    ).drop("_blk", "_before", "_inblk")


def late_ticks(
    ticks: DataFrame,
    *,
    window_seconds: int = config.VWAP_WINDOW_SECONDS,
    delay_seconds: int = config.WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Rows whose window ended at or before the watermark when they arrived."""
    marked = arrival_watermark(ticks, delay_seconds=delay_seconds)
    window_end = add_seconds(window_start("event_time", window_seconds), window_seconds)
    late = marked.where(F.col("watermark").isNotNull() & (window_end <= F.col("watermark")))
    lateness_us = F.unix_micros("watermark") - F.unix_micros("event_time")
    return late.select(
        "tick_id", "symbol", "event_time", "watermark",
        F.floor(lateness_us / F.lit(1000)).cast("bigint").alias("lateness_ms"),
    )
