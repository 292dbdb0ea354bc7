"""Daily OHLC summary per symbol and its sector roll-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.numeric import exact_mean_4dp, exact_sum_4dp, r4

SUMMARY_COLUMNS = (
    "trade_date", "symbol", "open_price", "high_price", "low_price", "close_price",
    "total_volume", "avg_price", "avg_spread_bps", "tick_count",
    "price_range", "price_range_pct", "session_return",
)


def daily_summary(
    facts: DataFrame,
    *,
    time_col: str = "event_timestamp",
    tie_cols: tuple[str, ...] = ("tick_id",),
    price: str = "price_usd",
    spread_bps: str = "spread_bps",
    processed_at: Column | None = None,
) -> DataFrame:
    """One row per ``trade_date`` and ``symbol`` from rows of the tick fact.

    ``facts`` holds ``trade_date, symbol``, the rounded price, volume and
    ``spread_bps``. Open and close are the prices of the first and last row by
    ``(time_col, *tie_cols)``, so the result does not depend on row order. Means
    are exact decimal sums over the 4-place values, divided once. Range and
    return are null when the open is 0. Aggregation is partial before the
    shuffle, so a hot symbol is combined on every executor first.
    """
    order = F.struct(F.col(time_col), *[F.col(c) for c in tie_cols])
    agg = facts.groupBy("trade_date", "symbol").agg(
        F.min_by(price, order).alias("open_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.max_by(price, order).alias("close_price"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        exact_mean_4dp(price).alias("avg_price"),
        exact_mean_4dp(spread_bps).alias("avg_spread_bps"),
        F.count(F.lit(1)).cast("bigint").alias("tick_count"),
    )
    return _with_returns(agg, processed_at)


def _with_returns(agg: DataFrame, processed_at: Column | None) -> DataFrame:
    """The summary's columns from aggregated prices, with range and return."""
    open_ = F.col("open_price")
    price_range = r4(F.col("high_price") - F.col("low_price"))
    out = agg.withColumns(
        {
            "price_range": price_range,
            "price_range_pct": F.when(open_ != 0, r4(price_range / open_ * F.lit(100.0))),
            "session_return": F.when(
                open_ != 0, r4((F.col("close_price") - open_) / open_ * F.lit(100.0))
            ),
        }
    )
    cols = [F.col(c) for c in SUMMARY_COLUMNS]
    if processed_at is not None:
        cols.append(processed_at.alias("processed_at"))
    return out.select(*cols)


def summary_parts(
    facts: DataFrame, *, time_col: str = "event_timestamp", tie_cols: tuple[str, ...] = ("tick_id",), price: str = "price_usd",
    spread_bps: str = "spread_bps",
) -> DataFrame:
    """One mergeable row for each ``trade_date`` and ``symbol``: what a summary needs to know of these ticks.

    Parts of separate loads add up in ``summary_of_parts``, so a late load never reads earlier ticks again.
    """
    tick = F.struct(time_col, *tie_cols, F.col(price).alias("price"))
    return facts.groupBy("trade_date", "symbol").agg(
        F.min(tick).alias("first_tick"), F.max(tick).alias("last_tick"),
        F.max(price).alias("high_price"), F.min(price).alias("low_price"), F.sum("volume").alias("total_volume"),
        exact_sum_4dp(price).alias("price_sum"), F.count(price).alias("price_count"),
        exact_sum_4dp(spread_bps).alias("spread_sum"), F.count(spread_bps).alias("spread_count"), F.count("*").alias("tick_count"),
    )


def summary_of_parts(parts: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """The daily summary of all ticks that the parts cover; equals ``daily_summary`` over them."""
    mean = lambda name: F.sum(f"{name}_sum").cast("double") / F.sum(f"{name}_count")
    agg = parts.groupBy("trade_date", "symbol").agg(
        F.min("first_tick")["price"].alias("open_price"), F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"), F.max("last_tick")["price"].alias("close_price"),
        F.sum("total_volume").cast("bigint").alias("total_volume"), mean("price").alias("avg_price"),
        mean("spread").alias("avg_spread_bps"), F.sum("tick_count").cast("bigint").alias("tick_count"),
    )
    return _with_returns(agg, processed_at)


def sector_rollup(summary: DataFrame, symbols: DataFrame) -> DataFrame:
    """Daily summary rolled up to sector and day.

    The symbol dimension is small and joined on the exact symbol; Spark's
    planner broadcasts it when its measured size allows. A null sector forms its
    own group. ``best_symbol`` has the highest session return, ties to the
    smaller symbol; rows without a return are ignored.
    """
    dim = symbols.select("symbol", "sector")
    joined = summary.join(dim, on="symbol", how="left")
    ranked = F.struct((-F.col("session_return")).alias("r"), F.col("symbol").alias("s"))
    return joined.groupBy("trade_date", "sector").agg(
        F.count(F.lit(1)).cast("bigint").alias("symbols"),
        F.sum("total_volume").cast("bigint").alias("total_volume"),
        F.sum("tick_count").cast("bigint").alias("tick_count"),
        exact_mean_4dp("session_return").alias("avg_session_return"),
        F.min_by(
            "symbol", F.when(F.col("session_return").isNotNull(), ranked)
        ).alias("best_symbol"),
    )
