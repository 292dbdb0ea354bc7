"""Equal-weighted price index per sector and minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.timefmt import utc_date, window_start

#: Levels add up as decimals, so an index doesn't depend on the order of its symbols.
LEVEL = "decimal(38,15)"


def sector_index(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Mean price level of each sector's symbols in every minute in which one of them trades.

    A symbol's level is 100 at its first price of the UTC date and follows its last price since. A silent symbol keeps
    its level, so instead of filling in its minutes only changes are added up: a symbol has one row for each minute in
    which it trades, with the step from its level before, and a sector's running sum of steps is the sum of all its
    levels. Neither group grows with the data: both hold the minutes of one day at most. Prices of 0 don't count.
    Unlisted symbols and those without a sector form the null sector.
    """
    tick = F.struct("event_time", "tick_id", "price")
    minutes = ticks.where("price > 0").groupBy(
        utc_date("event_time").alias("trade_date"), "symbol", window_start("event_time", 60).alias("minute")
    ).agg(F.min(tick).alias("first"), F.max(tick).alias("last"))
    day = Window.partitionBy("trade_date", "symbol").orderBy("minute")
    level = (F.col("last.price") * 100 / F.first("first.price").over(day)).cast(LEVEL)
    levels = minutes.select("trade_date", "symbol", "minute", level.alias("level"))
    before = F.lag("level").over(day)
    steps = levels.select(
        "trade_date", "symbol", "minute",
        (F.col("level") - F.coalesce(before, F.lit(0))).cast(LEVEL).alias("step"), before.isNull().cast("long").alias("starts"),
    )
    sectors = steps.join(symbols.select("symbol", "sector"), "symbol", "left").groupBy("trade_date", "sector", "minute").agg(
        F.sum("step").alias("step"), F.sum("starts").alias("starts"), F.count("*").alias("traded")
    )
    so_far = Window.partitionBy("trade_date", "sector").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    count = F.sum("starts").over(so_far)
    index = F.sum("step").over(so_far).cast("double") / count
    return sectors.select("trade_date", "sector", "minute", index.alias("index_level"), count.alias("symbols"), "traded")
