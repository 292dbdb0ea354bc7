"""The lasting curated zone: equal to a full build, whatever runs came before."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from ticklake.plans import curated_build, incremental
from ticklake.session import run_folder
from ticklake.sources import landing, tables
from ticklake.sources.curated_tables import TABLES, read_curated


def test_zone_equals_a_full_build(spark, odd_dir):
    data_dir = odd_dir
    root, full = run_folder(spark, "zone"), run_folder(spark, "full")
    lines, symbols = tables.landing_lines(spark, data_dir), tables.listed_symbols(spark, data_dir)
    runs = incremental.incremental_load_job(spark, data_dir, root=root).orderBy("run_date").toPandas()
    curated_build.backfill(spark, lines, symbols, full, database="test_full")
    for name in TABLES:
        zone = incremental.read_zone_table(spark, root, name).toPandas()
        assert_same_rows(zone, read_curated(spark, full, name).toPandas(), drop=("processed_at",))
        assert_same_rows(spark.table(f"curated_live.{name}").toPandas(), zone)

    arrived = lines.groupBy("record_date").agg(F.countDistinct("file_path").alias("files"), F.count("*").alias("lines")).orderBy("record_date").toPandas()
    assert runs.new_files.tolist() == arrived.files.tolist()
    assert (runs.accepted_lines + runs.rejected_lines).tolist() == arrived.lines.tolist()
    assert runs.accepted_lines.cumsum().tolist() == (runs.fact_rows + runs.vwap_rows + runs.alert_rows).tolist()

    again = incremental.load_new_files(spark, lambda seen: lines.join(seen, "file_path", "left_anti"), symbols, root)
    assert set(again.values()) == {0}
    assert incremental._stored(spark, f"{root}/_loads", incremental.LOADS).count() == len(runs)


def test_a_failed_run_leaves_no_rows_and_only_new_files_are_opened(spark, monkeypatch):
    # Made-up landed records, written as a sink would.
    landed, root = run_folder(spark, "landed"), run_folder(spark, "zone")
    symbols = spark.createDataFrame([("AA", "A", "Tech", "X", "USD")], "symbol string, company_name string, sector string, exchange string, currency string")

    def land(day, *lines):
        rows = spark.createDataFrame([(day, line) for line in lines], "date string, line string")
        rows.coalesce(1).write.mode("append").partitionBy("date").text(f"{landed}/enriched-ticks")

    tick = lambda time, price: f'{{"symbol": "AA", "timestamp": "{time}", "price": {price}, "volume": 10, "mid_price": 1, "spread_bps": 2}}'
    opened = []

    def unread(seen):
        lines = landing.read_unread_lines(spark, landed, seen)
        opened.append(len(lines.inputFiles()))
        return lines

    land("2026-03-02", tick("2026-03-02T10:00:00Z", 5), "{truncated")
    with monkeypatch.context() as broken:
        broken.setattr(incremental.curated, "dim_symbols", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.load_new_files(spark, unread, symbols, root)
    assert incremental.read_zone_table(spark, root, "fact_tick_events").count() == 0
    first = incremental.load_new_files(spark, unread, symbols, root)
    land("2026-03-03", tick("2026-03-02T23:59:59Z", 7), tick("2026-03-03T00:00:01Z", 8))
    second = incremental.load_new_files(spark, unread, symbols, root)
    assert first == {"new_files": 1, "accepted_lines": 1, "rejected_lines": 1}
    assert second == {"new_files": 1, "accepted_lines": 2, "rejected_lines": 0}
    assert opened == [1, 1, 1]
    summary = incremental.read_zone_table(spark, root, "agg_daily_summary").orderBy("trade_date")
    assert [tuple(r) for r in summary.select("trade_date", "open_price", "close_price", "tick_count").collect()] == [
        (dt.date(2026, 3, 2), 5.0, 7.0, 2), (dt.date(2026, 3, 3), 8.0, 8.0, 1)]
