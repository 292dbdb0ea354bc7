"""Hand-worked cases for enrichment, bars, alerts and the daily summary."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticklake.operators import daily
from ticklake.operators.sequence import previous_value, volume_average

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
TICK_SCHEMA = "tick_id bigint, symbol string, event_time timestamp, price double, volume bigint, bid double, ask double"


def ticks(spark, rows):
    """Rows of (seconds after T0, price, volume[, bid, ask]) for one symbol, ids in order."""
    out = []
    for i, r in enumerate(rows):
        secs, price, volume = r[:3]
        bid, ask = (r[3], r[4]) if len(r) > 3 else (None, None)
        out.append((i + 1, "AAPL", T0 + dt.timedelta(seconds=secs), float(price), int(volume), bid, ask))
    return spark.createDataFrame(out, TICK_SCHEMA)


def test_third_tick_sees_average_of_140(spark):
    df = ticks(spark, [(0, 100, 100), (1, 100, 500), (2, 100, 100)])
    avgs = [r.avg_volume for r in volume_average(df).orderBy("tick_id").collect()]
    assert avgs == [100.0, 100.0, 140.0]


def test_daily_summary_from_shuffled_rows(spark):
    rows = [(0, 100, 100), (1, 105, 200), (2, 98, 300), (3, 102, 400)]
    bps = [1.0, 2.0, 3.0, 4.0]
    fact = ticks(spark, rows).withColumn("spread_bps", F.element_at(F.array(*[F.lit(b) for b in bps]), F.col("tick_id").cast("int")))
    fact = fact.select(
        F.to_date("event_time").alias("trade_date"), "symbol", F.col("event_time").alias("event_timestamp"),
        "tick_id", F.col("price").alias("price_usd"), "volume", "spread_bps",
    ).orderBy(F.rand(7)).repartition(3)
    s = daily.daily_summary(fact).first()
    assert (s.open_price, s.high_price, s.low_price, s.close_price) == (100.0, 105.0, 98.0, 102.0)
    assert (s.total_volume, s.avg_price, s.avg_spread_bps, s.tick_count) == (1000, 101.25, 2.5, 4)
    assert (s.price_range, s.price_range_pct, s.session_return) == (7.0, 7.0, 2.0)


def test_tied_times_order_by_arrival(spark):
    same = [(5, 100, 100), (5, 110, 100)]
    df = ticks(spark, same)
    prev = {r.tick_id: r.prev_price for r in previous_value(df, "price").collect()}
    assert prev == {1: None, 2: 100.0}


def test_feed_progress_runs_and_membership(spark):
    from ticklake.operators import progress

    # Made-up runs: a completed run, an open run lasting to midnight, a run that ends
    # before it starts, and a second run overlapping the first.
    day = dt.date(2025, 1, 1)
    runs = spark.createDataFrame(
        [
            (1, day, T0 + dt.timedelta(hours=14), T0 + dt.timedelta(hours=15), "COMPLETED", 4),
            (2, day, T0 + dt.timedelta(hours=20), None, "RUNNING", 0),
            (3, day, T0 + dt.timedelta(hours=10), T0 + dt.timedelta(hours=9), "FAILED", 2),
            (4, day, T0 + dt.timedelta(hours=14, minutes=30), T0 + dt.timedelta(hours=16), "STOPPED", 3),
        ],
        "run_id bigint, run_date date, started_at timestamp, ended_at timestamp, status string, rounds_expected int",
    )
    secs = [14 * 3600 + 60, 14 * 3600 + 1860, 15 * 3600, 23 * 3600 + 3599]
    df = ticks(spark, [(s, 100, 100) for s in secs])
    got = {r.run_id: r for r in progress.feed_progress(df, runs).collect()}
    assert sorted(got) == [1, 2, 4]
    assert (got[1].tick_count, got[1].progress_pct, got[1].elapsed_seconds) == (2, 50.0, 1800.0)
    assert (got[2].tick_count, got[2].progress_pct) == (1, 0.0)
    assert (got[4].tick_count, got[4].progress_pct) == (2, 66.7)
    status = {r.run_id: r for r in progress.feed_status(df, runs).collect()}
    assert status[3].tick_count == 0 and status[3].last_prices == {}
    assert status[1].expected == 4 and dict(status[1].last_prices) == {"AAPL": 100.0}


def test_board_upsert_is_idempotent_and_keeps_unticked_symbols(spark):
    from decimal import Decimal

    from ticklake.operators import prices

    # Made-up stored board: one symbol with ticks, one without, one with no update time.
    board = spark.createDataFrame(
        [("AAPL", Decimal("180.0000"), "2026-02-01T00:00:00+00:00"), ("OLD.OLD", Decimal("5.5000"), None)],
        "symbol string, last_price decimal(18,4), updated_at string",
    )
    df = ticks(spark, [(0, 182.123449, 100), (1, 182.12345, 100)])
    latest = prices.latest_prices(df)
    once = prices.upsert_board(board, latest, "2026-03-14T00:00:00+00:00")
    twice = prices.upsert_board(once, latest, "2026-03-14T00:00:00+00:00")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    got = {r.symbol: (r.last_price, r.updated_at) for r in once.collect()}
    assert got == {
        "AAPL": (Decimal("182.1235"), "2026-03-14T00:00:00+00:00"),
        "OLD.OLD": (Decimal("5.5000"), None),
    }


def test_vwap_audit_tells_what_differs(spark):
    from ticklake.plans.landed import vwap_audit

    # Made-up landed lines: windows at second 0 (agrees, in two pieces), 10 (volume differs), 20 (no bar), 30 (no ticks).
    tick = '{{"symbol": "A", "timestamp": "2026-03-02T15:00:{:02d}Z", "price": {}, "volume": {}}}'
    bar = ('{{"symbol": "A", "window_start": "2026-03-02T15:00:{:02d}Z", "vwap": {}, "high": {}, "low": {}, '
           '"total_volume": {}, "tick_count": {}}}')
    ticks = [tick.format(*t) for t in [(1, 10.0, 100), (9, 13.0, 200), (12, 10.0, 100), (21, 10.0, 100)]]
    bars = [bar.format(*b) for b in [(0, 10.0, 10.0, 10.0, 100, 1), (0, 13.0, 13.0, 13.0, 200, 1), (10, 10.0, 10.0, 10.0, 300, 1), (30, 5.0, 5.0, 5.0, 100, 1)]]
    rows = [("enriched-ticks", t) for t in ticks + ticks[:1]] + [("vwap-ticks", b) for b in bars + bars[:1]]
    found = vwap_audit(spark.createDataFrame(rows, "topic string, line string")).orderBy("window_start").collect()
    assert [(r.window_start.second, r.status, r.tick_side_count, r.tick_side_volume, r.bar_side_count, r.bar_side_volume) for r in found] == [
        (10, "differs", 1, 100, 1, 300), (20, "missing_bar", 1, 100, None, None), (30, "missing_ticks", None, None, 1, 100),
    ]
