"""What the price did after an alert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake import config
from ticklake.functions.timefmt import add_seconds
from ticklake.operators.alerts import explode_alerts, price_alert_struct, volume_alert_struct
from ticklake.operators.sequence import volume_average

OUTCOME_COLUMNS = (
    "tick_id", "symbol", "event_time", "alert_type", "severity", "alert_price", "later_price", "move_pct", "retraced_pct",
)


def last_price_within(rows: DataFrame, ticks: DataFrame, seconds: int) -> DataFrame:
    """Append ``later_price`` to ``rows (symbol, event_time, tick_id, ...)``.

    It is the price of the symbol's last tick behind the row in ``(event_time, tick_id)`` order and at most so many
    seconds later; null without one. Rows and ticks are merged by time in buckets of that many seconds. The tick looked
    for lies in the bucket where a row's time runs out or is the last one of the bucket before, which is passed on to
    it. So no task holds more of a hot symbol than two such spans.
    """
    bucket = lambda time: F.floor(F.unix_micros(time) / (seconds * 1_000_000))
    tick = F.struct("event_time", "tick_id", "price")
    asked = rows.withColumn("until", add_seconds("event_time", seconds)).withColumn("bucket", bucket(F.col("until")))
    wanted = asked.select("symbol", "bucket").distinct()
    ticks = ticks.select("symbol", bucket(F.col("event_time")).alias("bucket"), tick.alias("tick"))
    passed_on = ticks.groupBy("symbol", (F.col("bucket") + 1).alias("bucket")).agg(F.max("tick").alias("tick"))
    near = ticks.unionByName(passed_on).join(wanted, ["symbol", "bucket"], "left_semi")
    merged = near.withColumn("until", F.col("tick.event_time")).unionByName(asked.select("symbol", "bucket", "until", F.struct(*rows.columns).alias("row")), allowMissingColumns=True)
    # At the same time, rows come behind all ticks.
    line = Window.partitionBy("symbol", "bucket").orderBy("until", F.col("row").isNotNull(), "tick").rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("later", F.last("tick", ignorenulls=True).over(line)).where("row IS NOT NULL")
    behind = F.struct("later.event_time", "later.tick_id") > F.struct("row.event_time", "row.tick_id")
    return found.select("row.*", F.when(behind, F.col("later.price")).alias("later_price"))


def _percent(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole * 100)


def alert_outcomes(ticks: DataFrame, horizon_minutes: int = 5) -> DataFrame:
    """Every price and volume alert with the price some minutes later.

    ``move_pct`` is the move since the alert, and ``retraced_pct`` the share of a price alert's jump that was undone by
    then. Both are null where no tick follows in time.
    """
    state = volume_average(ticks.select("tick_id", "symbol", "event_time", "price", "volume"))
    rules = price_alert_struct(F.col("price"), F.col("prev_price")), volume_alert_struct(F.col("volume"), F.col("avg_volume"))
    state = state.withColumns({"alert_price": F.col("price"), "before": F.col("prev_price")})
    alerts = explode_alerts(state, ["tick_id", "symbol", "event_time", "alert_price", "before"], *rules)
    alerts = alerts.select("tick_id", "symbol", "event_time", "alert_type", "severity", "alert_price", "before")
    found = last_price_within(alerts, ticks, horizon_minutes * 60)
    price, later = F.col("alert_price"), F.col("later_price")
    retraced = F.when(F.col("alert_type") == config.PRICE_SPIKE, _percent(price - later, price - F.col("before")))
    return found.withColumns({"move_pct": _percent(later - price, price), "retraced_pct": retraced}).select(*OUTCOME_COLUMNS)
