"""Volatility and drift of each symbol's price, as a log-normal price model takes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.timefmt import utc_date, window_start

SESSION_MINUTES = (14 * 60 + 30, 21 * 60)
#: Trading minutes in a year: 252 days of 6.5 hours.
YEAR_MINUTES = 252 * 390


def fit_price_model(ticks: DataFrame) -> DataFrame:
    """Yearly volatility and drift of each symbol with at least two steps between minutes of the regular session.

    A minute's price is its last one. Steps join successive minutes of a day and may be of different length. Squares are
    summed around the fitted mean, so a long and nearly constant series loses no digits; only minutes are read twice.
    """
    time = F.col("event_time")
    of_day = F.hour(time) * 60 + F.minute(time)
    traded = ticks.where((F.col("price") > 0) & (of_day >= SESSION_MINUTES[0]) & (of_day < SESSION_MINUTES[1]))
    minutes = traded.groupBy("symbol", utc_date(time).alias("day"), window_start(time, 60).alias("minute")).agg(
        F.max_by("price", F.struct("event_time", "tick_id")).alias("price")
    )
    day = Window.partitionBy("symbol", "day").orderBy("minute")
    years = (F.unix_micros("minute") - F.unix_micros(F.lag("minute").over(day))) / (60_000_000 * YEAR_MINUTES)
    steps = minutes.select("symbol", "minute", "price", F.log(F.col("price") / F.lag("price").over(day)).alias("r"), years.alias("t"))
    means = steps.groupBy("symbol").agg(
        F.count("r").alias("steps"), (F.sum("r") / F.sum("t")).alias("m"), F.max_by("price", "minute").alias("base_price")
    ).where("steps >= 2")
    square = F.pow(F.col("r") - F.col("m") * F.col("t"), F.lit(2.0)) / F.col("t")
    fitted = steps.where("r IS NOT NULL").join(means, "symbol").groupBy("symbol", "steps", "m", "base_price").agg(F.sum(square).alias("squares"))
    volatility = F.sqrt(F.col("squares") / F.col("steps"))
    return fitted.select("symbol", "steps", volatility.alias("volatility"), (F.col("m") + volatility * volatility / 2).alias("drift"), "base_price")
