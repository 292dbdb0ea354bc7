"""Every job that has reference SQL returns exactly the rows DuckDB computes."""

import math

import pytest

from conftest import duck
from ticklake.plans import  feed, history


def test_feed_status_matches_reference_sql(spark, medium_dir):
    sql = """
    WITH m AS (
      SELECT r.run_id, t.symbol, t.event_time, t.tick_id, t.price
      FROM trade_ticks t JOIN feed_runs r
        ON t.event_time >= r.started_at
       AND t.event_time < coalesce(r.ended_at, CAST(r.run_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')
    ), s AS (
      SELECT run_id, symbol, count(*) AS n, arg_max(price, (event_time, tick_id)) AS last FROM m GROUP BY ALL
    ), agg AS (
      SELECT run_id, sum(n) AS tick_count, count(*) AS symbol_count, list(struct_pack(k := symbol, v := last)) AS prices
      FROM s GROUP BY run_id
    )
    SELECT r.run_id, r.status, coalesce(a.tick_count, 0) AS tick_count, coalesce(a.symbol_count, 0) AS symbol_count,
           r.rounds_expected * coalesce(a.symbol_count, 0) AS expected, a.prices
    FROM feed_runs r LEFT JOIN agg a USING (run_id)
    """
    expected = {r[0]: r for r in duck(medium_dir).execute(sql).fetchall()}
    got = history.feed_status_job(spark, medium_dir).collect()
    assert len(got) == len(expected)
    for row in got:
        run_id, status, tick_count, symbol_count, exp, prices = expected[row.run_id]
        assert (row.status, row.tick_count, row.symbol_count, row.expected) == (status, tick_count, symbol_count, exp)
        want = 0.0 if exp <= 0 else math.floor(tick_count / exp * 1000 + 0.5) / 10
        assert row.progress_pct == want
        assert dict(row.last_prices) == {p["k"]: p["v"] for p in (prices or [])}


def test_price_map_holds_every_symbol(spark, odd_dir):
    row = history.latest_price_map_job(spark, odd_dir).first()
    latest = duck(odd_dir).execute(
        "SELECT symbol, arg_max(price, (event_time, tick_id)) FROM trade_ticks GROUP BY symbol"
    ).fetchall()
    assert dict(row.prices) == dict(latest)
    assert row.symbol_count == len(latest)
