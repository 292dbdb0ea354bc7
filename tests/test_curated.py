"""The curated build: idempotent rebuilds, spill into the next day's folder, missing folders."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from ticklake.plans import curated_build
from ticklake.plans import landed as landed_jobs
from ticklake.session import run_folder
from ticklake.sources import landing, tables, warehouse


def _counts(spark, root):
    return {(r.table_name, r.trade_date): r.row_count for r in curated_build.table_date_counts(spark, root).collect()}


def test_rebuild_is_idempotent_and_keeps_other_days(spark, small_dir):
    lines = tables.landing_lines(spark, small_dir)
    symbols = tables.listed_symbols(spark, small_dir)
    dates = curated_build.landed_dates(lines)[:3]
    root = run_folder(spark, "test-curated")
    for day in dates:
        curated_build.build_day(spark, lines, symbols, day, root, database="test_curated")
    first = _counts(spark, root)
    curated_build.build_day(spark, lines, symbols, dates[1], root, database="test_curated")
    curated_build.build_day(spark, lines, symbols, dates[0], root, database="test_curated")
    assert _counts(spark, root) == first
    assert spark.table("test_curated.fact_tick_events").count() == sum(
        v for (t, _d), v in first.items() if t == "fact_tick_events"
    )


def test_record_in_next_days_folder_survives_both_builds(spark):
    # Made-up landed lines: one tick of day 1 that arrived after midnight.
    day1, day2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    rec = '{{"symbol": "AAPL", "timestamp": "{t}", "price": 1.0, "volume": 100, "mid_price": 1.0, "spread_bps": 0}}'
    rows = [
        ("e/a.json", 1, "enriched-ticks", day1, rec.format(t="2026-03-02T15:00:00+00:00")),
        ("e/b.json", 1, "enriched-ticks", day2, rec.format(t="2026-03-02T23:59:59.9+00:00")),
        ("e/b.json", 2, "enriched-ticks", day2, rec.format(t="2026-03-03T10:00:00+00:00")),
        ("e/b.json", 3, "enriched-ticks", day2, "{truncated"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, topic string, record_date date, line string")
    symbols = spark.createDataFrame(
        [("AAPL", "A Co", None, "X", "USD", 1.0, 1, day1)],
        "symbol string, company_name string, sector string, exchange string, currency string, "
        "base_price double, lot_size int, listed_date date",
    )
    for order in ([day1, day2], [day2, day1], [day1, day2, day1, day2]):
        root = run_folder(spark, "test-spill")
        for day in order:
            curated_build.build_day(spark, lines, symbols, str(day), root, database="test_spill")
        counts = _counts(spark, root)
        assert counts[("fact_tick_events", day1)] == 2
        assert counts[("fact_tick_events", day2)] == 1
        assert counts[("agg_daily_summary", day1)] == 1
    rejects = spark.read.parquet(f"{root}/_rejects").where(F.col("reason") == "not_json").count()
    assert rejects == 1


def test_missing_folder_reads_as_empty_typed_table(spark):
    root = run_folder(spark, "test-missing")
    df = landing.read_landed_day(spark, root, "alerts", "2026-03-15")
    assert df.count() == 0
    assert df.columns == landing.ALERT_SCHEMA.fieldNames()


def test_landing_helpers_on_made_up_lines(spark):
    # Made-up landed lines: a VWAP window in two pieces plus a repeated line,
    # and an alert whose folder date is the day after its own time.
    day1, day2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    piece_a = '{"symbol": "AAPL", "window_start": "2026-03-02T15:00:00+00:00", "vwap": 100.0, "high": 101, "low": 99, "total_volume": 100, "tick_count": 2, "timestamp": "2026-03-02T15:00:16+00:00"}'
    piece_b = '{"symbol": "AAPL", "window_start": "2026-03-02T15:00:00+00:00", "vwap": 102.0, "high": 103, "low": 100, "total_volume": 300, "tick_count": 1, "timestamp": "2026-03-02T15:00:30+00:00"}'
    alert = '{"alert_type": "PRICE_SPIKE", "symbol": "AAPL", "timestamp": "2026-03-02T23:59:59+00:00", "severity": "HIGH"}'
    rows = [
        ("v/1.json", 1, "vwap-ticks", day1, piece_a),
        ("v/1.json", 2, "vwap-ticks", day1, piece_b),
        ("v/2.json", 1, "vwap-ticks", day1, piece_b),
        ("a/1.json", 1, "alerts", day2, alert),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, topic string, record_date date, line string")
    merged = landed_jobs.merge_pieces(lines).collect()
    assert len(merged) == 1
    m = merged[0]
    assert (m.pieces, m.total_volume, m.tick_count, m.high, m.low, m.vwap) == (2, 400, 3, 103.0, 99.0, 101.5)
    mismatched = landed_jobs.date_mismatches(lines).collect()
    assert [(r.file_path, r.record_day) for r in mismatched] == [("a/1.json", day1)]


def test_runs_of_the_job_add_to_one_lasting_zone(spark, small_dir):
    root = run_folder(spark, "test-zone")
    days = ["2026-03-04", "2026-03-05"]
    for day in days:
        curated_build.curated_build_day_job(spark, small_dir, day, root=root, database="test_zone").collect()
    held = {str(r[0]) for r in spark.table("test_zone.fact_tick_events").select("trade_date").distinct().collect()}
    assert held >= set(days)


def test_names_show_no_rows_of_another_zone(spark, small_dir):
    lines, symbols = tables.landing_lines(spark, small_dir), tables.listed_symbols(spark, small_dir)
    days = curated_build.landed_dates(lines)[:1]
    first, second = run_folder(spark, "test-a"), run_folder(spark, "test-b")
    alert = '{"alert_type": "PRICE_SPIKE", "symbol": "A", "timestamp": "2026-03-02T15:00:00Z"}'  # made up for the test
    row = spark.createDataFrame([("a/x.json", 1, "alerts", dt.date.fromisoformat(days[0]), alert)], lines.schema)
    curated_build.build_day(spark, lines.unionByName(row), symbols, days[0], first, database="test_names")
    assert spark.catalog.tableExists("test_names.agg_alerts")
    curated_build.build_day(spark, lines.where("topic <> 'alerts'"), symbols, days[0], second, database="test_names")
    assert not spark.catalog.tableExists("test_names.agg_alerts")


TICK = '{"symbol": "AAPL", "timestamp": "2026-03-02T15:00:00Z", "price": 1.0, "volume": 100}'  # made up for the test


def test_unreadable_file_of_an_existing_day_fails(spark):
    root = run_folder(spark, "test-unreadable")
    folder = f"{root}/alerts/date=2026-03-04"
    os.makedirs(folder)
    line = '{"alert_type": "PRICE_SPIKE", "symbol": "A", "threshold": "high"}'  # made up: threshold is no number
    with gzip.open(f"{folder}/a.json.gz", "wt") as file:
        file.write(line + "\n")
    row = landing.read_landed_day(spark, root, "alerts", "2026-03-04").collect()
    assert [(r.symbol, r.threshold) for r in row] == [("A", None)]
    with open(f"{folder}/b.json.gz", "wb") as file:
        file.write(b"deliberately no gzip data")
    with pytest.raises(Exception, match="(?i)gzip|header|FAILED_READ_FILE"):
        landing.read_landed_day(spark, root, "alerts", "2026-03-04").collect()


def test_sql_over_the_curated_tables(spark, small_dir):
    rows = curated_build.curated_sql_job(spark, small_dir).collect()
    summary = spark.table("curated.agg_daily_summary").collect()
    alerts = spark.table("curated.agg_alerts").select("trade_date", "symbol").collect()
    assert sum(r.ticks for r in rows) == sum(r.tick_count for r in summary)
    assert sum(r.symbols for r in rows) == len(summary)
    held = {(r.trade_date, r.symbol) for r in summary}
    assert sum(r.alerts or 0 for r in rows) == sum((a.trade_date, a.symbol) in held for a in alerts)


def test_small_tables_of_many_folders_are_written_by_all_cores(spark):
    rows = spark.range(400).select(F.col("id").alias("n"), (F.col("id") % 40).alias("folder"))
    path = run_folder(spark, "test-folders")
    # Made-up rows with text that doesn't compress, about a third of a megabyte.
    rows = rows.withColumn("text", F.array_join(F.transform(F.sequence(F.lit(1), F.lit(12)), lambda k: F.sha2(F.concat("n", k).cast("string"), 256)), ""))
    warehouse.write_table(rows, path, partition_by=("folder",))
    files = spark.read.parquet(path).select(F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).alias("task"), "folder").distinct()
    assert files.count() == 40
    assert files.select("task").distinct().count() > 1


def test_folders_are_listed_in_few_tasks(spark):
    rows = spark.range(40).select(F.col("id").alias("n"), F.col("id").alias("folder"))
    path = run_folder(spark, "test-listing")
    warehouse.write_table(rows, path, partition_by=("folder",))
    spark.sparkContext.setJobGroup("listing", "list the folders")
    assert warehouse.read_table(spark, path, rows.schema, ("n", "folder")).count() == 40
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
