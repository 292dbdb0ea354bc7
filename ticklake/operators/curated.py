"""Projections that shape enriched ticks, VWAP records and alerts into curated tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.numeric import r4
from ticklake.functions.timefmt import iso_utc_text, utc_date

TICK_FACT_COLUMNS = (
    "symbol", "event_timestamp", "trade_date", "trade_hour", "trade_minute",
    "price_usd", "volume", "bid", "ask", "mid_price_usd", "spread", "spread_bps", "source",
)
VWAP_FACT_COLUMNS = (
    "symbol", "trade_date", "window_start_ts", "window_end_ts", "vwap_usd", "high_usd",
    "low_usd", "total_volume", "tick_count", "processed_at",
)
ALERT_TABLE_COLUMNS = (
    "trade_date", "alert_timestamp", "symbol", "alert_type", "severity", "threshold",
    "prev_price", "curr_price", "pct_change", "curr_volume", "avg_volume", "volume_ratio",
    "processed_at",
)
DIM_COLUMNS = ("symbol", "company_name", "sector", "exchange", "currency")


def run_stamp(clock: Column | None = None) -> Column:
    """``processed_at``: the run's processing time as ISO UTC text."""
    return iso_utc_text(clock if clock is not None else F.current_timestamp())


def tick_fact(enriched: DataFrame, *, time_col: str = "event_timestamp", keep: tuple[str, ...] = ()) -> DataFrame:
    """The curated tick fact from enriched ticks with a parsed event time."""
    ts = F.col(time_col)
    return enriched.select(
        "symbol",
        ts.alias("event_timestamp"),
        utc_date(ts).alias("trade_date"),
        F.hour(ts).cast("int").alias("trade_hour"),
        F.minute(ts).cast("int").alias("trade_minute"),
        r4("price").alias("price_usd"),
        F.col("volume").cast("bigint").alias("volume"),
        "bid",
        "ask",
        r4("mid_price").alias("mid_price_usd"),
        "spread",
        "spread_bps",
        "source",
        *keep,
    )


def vwap_fact(bars: DataFrame, *, date_col: Column, processed_at: Column | None = None) -> DataFrame:
    """The curated VWAP fact from bars with parsed bounds (``window_start``, ``window_end``)."""
    return bars.select(
        "symbol",
        date_col.alias("trade_date"),
        F.col("window_start").alias("window_start_ts"),
        F.col("window_end").alias("window_end_ts"),
        r4("vwap").alias("vwap_usd"),
        r4("high").alias("high_usd"),
        r4("low").alias("low_usd"),
        F.col("total_volume").cast("bigint").alias("total_volume"),
        F.col("tick_count").cast("bigint").alias("tick_count"),
        run_stamp(processed_at).alias("processed_at"),
    )


def alert_table(alerts: DataFrame, *, time_col: str = "alert_timestamp", processed_at: Column | None = None) -> DataFrame:
    """The curated alert table: one row per alert, both rule shapes in one schema."""
    ts = F.col(time_col)
    return alerts.select(
        utc_date(ts).alias("trade_date"),
        ts.alias("alert_timestamp"),
        "symbol", "alert_type", "severity",
        F.col("threshold").cast("double").alias("threshold"),
        F.col("prev_price").cast("double").alias("prev_price"),
        F.col("curr_price").cast("double").alias("curr_price"),
        F.col("pct_change").cast("double").alias("pct_change"),
        F.col("curr_volume").cast("bigint").alias("curr_volume"),
        F.col("avg_volume").cast("double").alias("avg_volume"),
        F.col("volume_ratio").cast("double").alias("volume_ratio"),
        run_stamp(processed_at).alias("processed_at"),
    )


def dim_symbols(symbols: DataFrame) -> DataFrame:
    """The symbol dimension: listed symbols with company, sector, exchange and currency, unchanged."""
    return symbols.select(*DIM_COLUMNS)
