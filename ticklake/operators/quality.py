"""Data-quality figures of the tick feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.timefmt import utc_date


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def daily_tick_quality(ticks: DataFrame, *, late_seconds: int = 30) -> DataFrame:
    """Per UTC trade date and symbol: how clean the delivered ticks are.

    ``redelivered`` counts rows beyond the first of each ``tick_id``;
    ``late_arrivals`` counts ticks received more than ``late_seconds`` after
    their event time. All figures are sums, so the aggregation combines on
    every executor before the shuffle.
    """
    late_us = int(late_seconds) * 1_000_000
    per_id = ticks.groupBy(utc_date("event_time").alias("trade_date"), "symbol", "tick_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("price").alias("price"),
        F.first("volume").alias("volume"),
        F.first("bid").alias("bid"),
        F.first("ask").alias("ask"),
        F.first("event_time").alias("event_time"),
        F.first("received_at").alias("received_at"),
    )
    return per_id.groupBy("trade_date", "symbol").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("ticks"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
        _count_if(F.col("bid").isNull() | F.col("ask").isNull()).alias("missing_quotes"),
        _count_if(F.col("bid") > F.col("ask")).alias("crossed_quotes"),
        _count_if(F.col("price") == 0).alias("zero_prices"),
        _count_if(F.col("volume") == 0).alias("zero_volumes"),
        _count_if(F.unix_micros("received_at") - F.unix_micros("event_time") > F.lit(late_us)).alias("late_arrivals"),
    )


def hourly_spread_profile(enriched: DataFrame) -> DataFrame:
    """Per symbol and UTC hour: quoted spread in basis points and quote quality.

    Means are exact decimal means of the 4-place ``spread_bps``; shares are of
    the hour's ticks. All figures combine partially before the shuffle.
    """
    from ticklake.functions.numeric import exact_mean_4dp

    n = F.count(F.lit(1))
    return enriched.groupBy("symbol", F.date_trunc("hour", "event_time").alias("hour")).agg(
        n.cast("bigint").alias("ticks"),
        exact_mean_4dp("spread_bps").alias("avg_spread_bps"),
        F.max("spread_bps").alias("max_spread_bps"),
        (_count_if(F.col("bid") > F.col("ask")) / n).alias("crossed_share"),
        (_count_if(F.col("bid").isNull() | F.col("ask").isNull()) / n).alias("missing_share"),
    )


def feed_gaps(
    ticks: DataFrame,
    *,
    min_gap_seconds: int = 60,
    session_start: str = "14:30:00",
    session_end: str = "21:00:00",
) -> DataFrame:
    """Silences longer than ``min_gap_seconds`` between a symbol's consecutive ticks in the session.

    Consecutive means adjacent in ``(event_time, tick_id)`` order; both ticks
    must fall on the same UTC day inside ``[session_start, session_end)``. The
    previous tick comes from the skew-safe ``previous_value``.
    """
    from ticklake.operators.sequence import previous_value

    with_prev = previous_value(ticks.select("tick_id", "symbol", "event_time"), "event_time", alias="gap_start")
    t = F.date_format("event_time", "HH:mm:ss")
    p = F.date_format("gap_start", "HH:mm:ss")
    in_session = (
        (t >= F.lit(session_start)) & (t < F.lit(session_end))
        & (p >= F.lit(session_start)) & (p < F.lit(session_end))
        & (F.to_date("event_time") == F.to_date("gap_start"))
    )
    gap_us = F.unix_micros("event_time") - F.unix_micros("gap_start")
    return with_prev.where(F.col("gap_start").isNotNull() & in_session & (gap_us > F.lit(int(min_gap_seconds) * 1_000_000))).select(
        "symbol",
        "gap_start",
        F.col("event_time").alias("gap_end"),
        (gap_us / F.lit(1_000_000.0)).alias("gap_seconds"),
    )
