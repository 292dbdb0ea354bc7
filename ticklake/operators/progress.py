"""Feed-run progress: ticks received against ticks expected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.numeric import round_half_up


def run_windows(runs: DataFrame) -> DataFrame:
    """Each run's ``[started_at, run_end)``; an open run lasts to its day's end."""
    day_end = F.to_timestamp(F.date_add("run_date", 1))
    return runs.withColumn("run_end", F.coalesce(F.col("ended_at"), day_end))


def ticks_in_runs(ticks: DataFrame, runs: DataFrame) -> DataFrame:
    """Pairs of (run, tick) with ``started_at <= event_time < run_end``.

    Both sides are keyed by UTC hour: a run lists every hour it covers and a
    tick its own hour, so the range condition becomes an equi-join plus a
    filter. Ticks spread over many hour keys, the run side stays small, and a
    tick may match two overlapping runs.
    """
    windows = run_windows(runs).where(F.col("run_end") > F.col("started_at"))
    hours = windows.withColumn(
        "_hour",
        F.explode(
            F.sequence(
                F.date_trunc("hour", "started_at"),
                F.date_trunc("hour", F.col("run_end") - F.expr("INTERVAL 1 MICROSECOND")),
                F.expr("INTERVAL 1 HOUR"),
            )
        ),
    )
    tagged = ticks.withColumn("_hour", F.date_trunc("hour", "event_time"))
    joined = tagged.join(hours.select("run_id", "started_at", "run_end", "_hour"), on="_hour")
    return joined.where(
        (F.col("event_time") >= F.col("started_at")) & (F.col("event_time") < F.col("run_end"))
    ).drop("_hour")


def progress_pct(count, expected):
    """``count / expected`` in percent at one decimal, half up; 0 when nothing is expected.

    Computed as ``floor(count / expected * 1000 + 0.5) / 10``: scaling by 1000 in
    one step keeps ties at .x5 exactly where the definition puts them.
    """
    pct = (F.floor(count / expected * F.lit(1000.0) + F.lit(0.5)) / F.lit(10.0)).cast("double")
    return F.when(expected > 0, pct).otherwise(F.lit(0.0))


def feed_progress(ticks: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run and symbol with at least one tick in the run."""
    member = ticks_in_runs(ticks.select("symbol", "event_time"), runs.select("run_id", "run_date", "started_at", "ended_at"))
    per = member.groupBy("run_id", "symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("tick_count"),
        F.min("event_time").alias("first_tick"),
        F.max("event_time").alias("last_tick"),
    )
    expected = runs.select("run_id", F.col("rounds_expected").alias("total_ticks"))
    out = per.join(expected, on="run_id")
    elapsed = (F.unix_micros("last_tick") - F.unix_micros("first_tick")) / F.lit(1_000_000.0)
    return out.select(
        "run_id", "symbol", "tick_count",
        F.col("total_ticks").cast("int").alias("total_ticks"),
        progress_pct(F.col("tick_count"), F.col("total_ticks")).alias("progress_pct"),
        "first_tick", "last_tick",
        round_half_up(elapsed, 1).alias("elapsed_seconds"),
    )


def feed_status(ticks: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run: status, progress over all symbols and each symbol's last price."""
    member = ticks_in_runs(
        ticks.select("symbol", "event_time", "tick_id", "price"),
        runs.select("run_id", "run_date", "started_at", "ended_at"),
    )
    order = F.struct("event_time", "tick_id")
    per_symbol = member.groupBy("run_id", "symbol").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("price", order).alias("_last"),
    )
    per_run = per_symbol.groupBy("run_id").agg(
        F.sum("_n").cast("bigint").alias("tick_count"),
        F.count(F.lit(1)).cast("bigint").alias("symbol_count"),
        F.map_from_entries(F.collect_list(F.struct("symbol", "_last"))).alias("last_prices"),
    )
    out = runs.select("run_id", "status", "rounds_expected").join(per_run, on="run_id", how="left")
    tick_count = F.coalesce(F.col("tick_count"), F.lit(0)).cast("bigint")
    symbol_count = F.coalesce(F.col("symbol_count"), F.lit(0)).cast("bigint")
    expected = (F.col("rounds_expected").cast("bigint") * symbol_count).cast("bigint")
    return out.select(
        "run_id", "status",
        tick_count.alias("tick_count"),
        symbol_count.alias("symbol_count"),
        expected.alias("expected"),
        progress_pct(tick_count, expected).alias("progress_pct"),
        F.coalesce(F.col("last_prices"), F.create_map().cast("map<string,double>")).alias("last_prices"),
    )
