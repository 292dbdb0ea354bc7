"""Physical plans: Python only where the recurrence needs it; filters and columns reach the scan."""

from ticklake.plans import history, landed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_batch_jobs_stay_in_the_jvm(spark, small_dir):
    for job in (
        history.vwap_candles_report,
        history.enrich_ticks_job,
        history.previous_price_job,
        history.price_spike_alerts_job,
        history.daily_report,
        history.latest_prices_job,
        history.late_tick_report_job,
        history.feed_progress_job,
    ):
        plan = plan_of(job(spark, small_dir))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_symbol_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = plan_of(history.symbol_ticks_report(spark, small_dir))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,VNTA)]" in plan
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_candles_read_only_needed_columns(spark, small_dir):
    plan = plan_of(history.vwap_candles_report(spark, small_dir))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert schema.strip().startswith("struct<symbol:string,event_time:timestamp,price:double,volume:bigint>")


def test_landed_date_and_topic_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(landed.landing_day_scan_job(spark, small_dir))
    pushed = plan.split("PushedFilters:")[1].split("]")[0]
    assert "EqualTo(record_date,2026-03-04)" in pushed
    assert "EqualTo(topic,enriched-ticks)" in pushed
