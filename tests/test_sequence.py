"""The range-split sequential scan equals the plain per-symbol recurrence."""

import datetime as dt
import random

import pytest

from ticklake.operators import sequence
from ticklake.operators.sequence import previous_value, volume_average


def brute_force(rows):
    """Per symbol in (time, id) order: previous price and prior volume average."""
    out = {}
    by_symbol = {}
    for r in sorted(rows, key=lambda r: (r[1] or "", r[2], r[0])):
        by_symbol.setdefault(r[1], []).append(r)
    for sym, rs in by_symbol.items():
        state, prev = None, None
        for tick_id, _s, _t, price, volume in rs:
            a = state if (state is not None and state != 0) else float(volume)
            out.setdefault(tick_id, []).append((prev, a))
            state = 0.9 * a + 0.1 * volume
            prev = price
    return out


def make_rows(n=600, seed=3):
    # Made-up ticks: one hot symbol, tied times, zero volumes and repeated ids.
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 3, 2, 14, 30)
    rows = []
    for i in range(n):
        sym = "HOT" if rnd.random() < 0.7 else rnd.choice(["A", "B"])
        t = t0 + dt.timedelta(milliseconds=rnd.randint(0, 20000))
        vol = rnd.choice([0, 100, 200, 300, 5000, 100000])
        rows.append((i + 1, sym, t, round(rnd.uniform(90, 110), 4), vol))
    rows.append(rows[10])
    rows.append(rows[11])
    # Two made-up ticks without a symbol: they form a group of their own.
    rows.append((n + 1, None, t0, 100.0, 100))
    rows.append((n + 2, None, t0 + dt.timedelta(seconds=1), 103.0, 600))
    return rows


@pytest.mark.parametrize(
    "range_rows,warmup,n",
    [(40, 10, 600), (25, 25, 600), (400, 400, 2400), (10**6, 1000, 600)],
)
def test_split_scan_matches_recurrence(spark, range_rows, warmup, n):
    rows = make_rows(n)
    df = spark.createDataFrame(rows, "tick_id bigint, symbol string, event_time timestamp, price double, volume bigint")
    got = volume_average(df, range_rows=range_rows, warmup=warmup).collect()
    expected = brute_force(rows)
    assert len(got) == len(rows)
    for r in got:
        choices = expected[r.tick_id]
        assert r.prev_price in [p for p, _a in choices]
        assert r.avg_volume in [a for _p, a in choices]


def test_previous_value_across_ranges(spark):
    rows = make_rows(300, seed=5)
    df = spark.createDataFrame(rows, "tick_id bigint, symbol string, event_time timestamp, price double, volume bigint")
    got = previous_value(df, "price", range_rows=7).collect()
    expected = brute_force(rows)
    assert len(got) == len(rows)
    for r in got:
        assert r.prev_price in [p for p, _a in expected[r.tick_id]]


@pytest.mark.parametrize("still", [0, 100])
def test_long_runs_of_equal_volumes_across_ranges(spark, still):
    t0 = dt.datetime(2026, 3, 2, 14, 30)
    volumes = [700, 300, 1100] + [still] * 700 + [500, 900] + [still] * 150
    rows = [(i, "HOT", t0 + dt.timedelta(milliseconds=i), 100.0, v) for i, v in enumerate(volumes)]
    df = spark.createDataFrame(rows, "tick_id bigint, symbol string, event_time timestamp, price double, volume bigint")
    got = {r.tick_id: r.avg_volume for r in volume_average(df, range_rows=200, warmup=50).collect()}
    assert got == {i: found[0][1] for i, found in brute_force(rows).items()}


def test_python_gets_a_long_range_in_batches(spark, monkeypatch):
    t0 = dt.datetime(2026, 3, 2, 14, 30)
    rows = [(i, s, t0 + dt.timedelta(milliseconds=i), 100.0 + i % 7, i * 37 % 500) for i in range(900) for s in ("A", "B", None)]
    df = spark.createDataFrame(rows, "tick_id bigint, symbol string, event_time timestamp, price double, volume bigint")
    averages = sequence._averages

    def few_at_a_time(volumes, state, alpha):
        assert len(volumes) <= 50, "a whole range was handed over at once"
        return averages(volumes, state, alpha)

    monkeypatch.setattr(sequence, "_averages", few_at_a_time)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        got = {(r.symbol, r.tick_id): (r.prev_price, r.avg_volume) for r in volume_average(df).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {}
    for symbol in ("A", "B", None):
        expected |= {(symbol, i): found[0] for i, found in brute_force([r for r in rows if r[1] == symbol]).items()}
    assert got == expected
