"""Latest prices per symbol: the live board, its map, the stored board upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.numeric import r4


def latest_prices(ticks: DataFrame, *, order: tuple[str, ...] = ("event_time", "tick_id")) -> DataFrame:
    """Each symbol's latest price, its time and its tick count.

    The latest row is the one with the greatest ``order``; copies are
    identical, so they do not change it. ``max_by`` combines partially on every
    executor, so a hot symbol does not gather in one task.
    """
    key = F.struct(*[F.col(c) for c in order])
    return ticks.groupBy("symbol").agg(
        F.max_by("price", key).alias("last_price"),
        F.max_by(order[0], key).alias("last_event_time"),
        F.count(F.lit(1)).cast("bigint").alias("tick_count"),
    )


def price_map(latest: DataFrame) -> DataFrame:
    """The whole board as one ``symbol -> last_price`` map and its size.

    The output is a single map, so it is as large as the symbol universe.
    """
    return latest.agg(
        F.map_from_entries(F.collect_list(F.struct("symbol", "last_price"))).alias("prices"),
        F.count(F.lit(1)).cast("bigint").alias("symbol_count"),
    )


def upsert_board(board: DataFrame, latest: DataFrame, as_of: str) -> DataFrame:
    """Merge latest traded prices into a stored board.

    Symbols with ticks get their latest price rounded half up to 4 places and
    ``updated_at = as_of``; board symbols without ticks keep their row. Applying
    it twice with the same ticks gives the same board.
    """
    new = latest.select(
        "symbol",
        r4("last_price").cast("decimal(18,4)").alias("_new_price"),
    )
    merged = board.select("symbol", "last_price", "updated_at").join(new, on="symbol", how="full")
    has_new = F.col("_new_price").isNotNull()
    return merged.select(
        "symbol",
        F.when(has_new, F.col("_new_price")).otherwise(F.col("last_price")).cast("decimal(18,4)").alias("last_price"),
        F.when(has_new, F.lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def prices_with_fallback(board: DataFrame, symbols: DataFrame) -> DataFrame:
    """Starting prices: the stored price, or the listed base price when none is stored."""
    stored = board.select("symbol", F.col("last_price").cast("double").alias("_stored"), F.lit(True).alias("_b"))
    listed = symbols.select("symbol", F.col("base_price").cast("double").alias("base_price"))
    merged = stored.join(listed, on="symbol", how="full")
    from_board = F.coalesce(F.col("_b"), F.lit(False))
    return merged.select(
        "symbol",
        F.when(from_board, F.col("_stored")).otherwise(F.col("base_price")).alias("last_price"),
        from_board.alias("from_board"),
        "base_price",
    )
