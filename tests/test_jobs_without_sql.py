"""Jobs without a single SQL statement, checked against brute-force or batch versions."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import duck
from ticklake.plans import curated_build, history, landed
from ticklake.sources import tables

# Accepted landed records per topic and trade date, computed directly in DuckDB.
ACCEPTED_PER_DATE_SQL = r"""
WITH objs AS (
  SELECT topic, record_date, line FROM landing_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), t AS (
  SELECT topic, record_date, line,
         CASE WHEN regexp_matches(line ->> '$.timestamp', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
              THEN try_cast(line ->> '$.timestamp' AS TIMESTAMPTZ) END AS rt
  FROM objs
), ok AS (
  SELECT * FROM t WHERE rt IS NOT NULL AND (line ->> '$.symbol') IS NOT NULL AND (
    (topic = 'enriched-ticks' AND json_type(line, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                              AND json_type(line, '$.volume') IN ('BIGINT', 'UBIGINT'))
    OR topic = 'vwap-ticks'
    OR (topic = 'alerts' AND (line ->> '$.alert_type') IS NOT NULL))
)
SELECT topic, CAST(timezone('UTC', rt) AS DATE) AS trade_date, record_date, count(*) AS n,
       count(DISTINCT line ->> '$.symbol') AS symbols
FROM ok GROUP BY ALL
"""
TABLE_OF = {"enriched-ticks": "fact_tick_events", "vwap-ticks": "fact_vwap", "alerts": "agg_alerts"}


def test_hot_split_is_within_tolerance_of_exact(spark, medium_dir):
    # Redelivered copies share a tick_id but sit at different positions, so
    # values are compared per tick_id as sorted lists.
    split, exact = {}, {}
    for r in history.volume_ema_ranges_job(spark, medium_dir).collect():
        split.setdefault(r.tick_id, []).append((r.avg_volume, r.ratio))
    for tick_id, _symbol, _t, _v, avg, ratio in duck(medium_dir).execute(history.VOLUME_EMA_SQL).fetchall():
        exact.setdefault(tick_id, []).append((avg, ratio))
    assert split.keys() == exact.keys()
    for tick_id, want in exact.items():
        got = sorted(split[tick_id])
        assert len(got) == len(want)
        for (a, r), (ea, er) in zip(got, sorted(want)):
            assert abs(a - ea) <= 1e-9 * max(abs(ea), 1.0)
            assert abs(r - er) <= 1e-9 * max(abs(er), 1.0)


def test_backfill_and_catalog_counts(spark, medium_dir):
    per = duck(medium_dir).execute(ACCEPTED_PER_DATE_SQL).fetchall()
    expected = {}
    for topic, trade_date, _folder, n, _symbols in per:
        key = (TABLE_OF[topic], trade_date)
        expected[key] = expected.get(key, 0) + n
    got = {(r.table_name, r.trade_date): r.row_count for r in curated_build.curated_backfill_job(spark, medium_dir).collect()}
    for key, n in expected.items():
        assert got[key] == n, key
    assert got[("dim_symbols", None)] == tables.listed_symbols(spark, medium_dir).count()
    catalog = {r.table_name: (r.row_count, r.partition_columns) for r in curated_build.curated_catalog_job(spark, medium_dir).collect()}
    for name in ("fact_tick_events", "fact_vwap", "agg_alerts", "agg_daily_summary"):
        assert catalog[name][0] == sum(v for (t, _d), v in got.items() if t == name)
    assert catalog["fact_tick_events"][1] == "trade_date,symbol" and catalog["agg_alerts"][1] == "trade_date"
    assert catalog["dim_symbols"][1] == ""


def test_drain_then_curate_builds_completed_dates_only(spark, medium_dir):
    runs = tables.feed_runs(spark, medium_dir)
    completed = {r[0] for r in runs.where(F.col("status") == "COMPLETED").select("run_date").distinct().collect()}
    per = duck(medium_dir).execute(ACCEPTED_PER_DATE_SQL).fetchall()
    facts = {}
    for topic, _trade_date, folder, n, _s in per:
        if topic == "enriched-ticks":
            facts[folder] = facts.get(folder, 0) + n
    out = {r.run_date: r for r in curated_build.drain_then_curate_job(spark, medium_dir).collect()}
    assert set(out) == {r[0] for r in runs.select("run_date").distinct().collect()}
    for day, row in out.items():
        assert row.built == (day in completed)
        assert row.fact_rows == (facts.get(day, 0) if day in completed else 0)


def test_missing_landed_day_is_empty_and_typed(spark, small_dir):
    df = landed.landing_missing_day_job(spark, small_dir, processing_date=str(dt.date(2030, 1, 1)))
    assert df.count() == 0
    assert [f.name for f in df.schema.fields][:3] == ["alert_type", "symbol", "timestamp"]
