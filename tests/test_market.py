"""Sector indices, alert outcomes and the raw archive against SQL that looks everything up."""

import numpy as np
import pytest

from conftest import assert_same_rows, duck
from ticklake.plans import compaction, history, market
from ticklake.session import run_folder
from ticklake.sources import tables
from ticklake.streaming import archive


@pytest.fixture(params=["odd", "sf0.001"])
def data_dir(request, small_dir):
    return small_dir.replace("sf0.001", request.param)


def test_sector_index_equals_a_full_grid(spark, data_dir):
    keys = ["trade_date", "sector", "minute"]
    found = market.sector_index_job(spark, data_dir).toPandas()
    expected = duck(data_dir).execute(market.SECTOR_INDEX_SQL).df()
    assert_same_rows(found.drop(columns="index_level"), expected.drop(columns="index_level"))
    assert len(found) > 100
    in_order = lambda df: df.assign(sector=df.sector.fillna("")).sort_values(keys).index_level
    np.testing.assert_allclose(in_order(found), in_order(expected), rtol=1e-12)


def test_alert_outcomes_equal_a_lookup_per_alert(spark, data_dir):
    found = market.alert_outcomes_job(spark, data_dir).toPandas()
    assert found.later_price.notna().any() and found.later_price.isna().any()
    assert_same_rows(found, duck(data_dir).execute(market.ALERT_OUTCOMES_SQL).df())


def test_copies_in_later_batches_are_dropped(spark, odd_dir):
    ticks = tables.trade_ticks(spark, odd_dir).limit(50).cache()
    base = run_folder(spark, "copies")
    for _ in range(3):
        ticks.write.mode("append").parquet(f"{base}/in")
        query = archive.start_archive(spark.readStream.schema(ticks.schema).parquet(f"{base}/in"), base, f"{base}/state")
        query.processAllAvailable()
        query.stop()
        assert archive.read_archive(spark, base, ticks.schema).count() == ticks.select("tick_id").distinct().count()


def test_price_model_equals_a_two_pass_fit(spark, data_dir):
    found = market.price_model_job(spark, data_dir).toPandas().sort_values("symbol")
    expected = duck(data_dir).execute(market.PRICE_MODEL_SQL).df().sort_values("symbol")
    exact = ["symbol", "steps", "base_price"]
    assert_same_rows(found[exact], expected[exact])
    np.testing.assert_allclose(found[["volatility", "drift"]], expected[["volatility", "drift"]], rtol=1e-9)


@pytest.mark.parametrize("range_rows,warmup_rows", [(50, 20), (40, 1000)])
def test_warmup_checks_equal_a_plain_loop(spark, odd_dir, range_rows, warmup_rows):
    def state(volumes):
        s = None
        for v in map(float, volumes):
            s = 0.9 * (s or v) + 0.1 * v
        return s

    ticks = duck(odd_dir).execute("SELECT symbol, volume FROM trade_ticks ORDER BY symbol, event_time, tick_id").df()
    expected = set()
    for symbol, rows in ticks.groupby("symbol"):
        volumes = rows.volume.tolist()
        for k, at in enumerate(range(range_rows, len(volumes), range_rows), 1):
            end, start = state(volumes[:at]), state(volumes[max(0, at - warmup_rows) : at])
            expected.add((symbol, k, end, start, end == start))
    found = [tuple(r) for r in history.warmup_check_job(spark, odd_dir, range_rows, warmup_rows).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_compaction_keeps_every_line(spark, odd_dir, monkeypatch):
    lines, path = tables.landing_lines(spark, odd_dir), run_folder(spark, "archive")
    found = compaction.landing_compaction_job(spark, odd_dir, path).toPandas()
    expected = duck(odd_dir).execute("SELECT topic, record_date, count(DISTINCT file_path) AS source_files, count(*) AS lines, "
                                     "CAST(sum(octet_length(encode(line))) AS BIGINT) AS line_bytes FROM landing_lines GROUP BY ALL").df()
    assert_same_rows(found.drop(columns="archive_files"), expected)
    assert found.archive_files.between(1, found.source_files).all()
    day = lines.where(lines.record_date == found.record_date.max())
    compaction.compact(spark, day, path)
    archive = spark.read.schema(compaction.SCHEMA).parquet(path).select(lines.columns)
    assert archive.exceptAll(lines).isEmpty() and lines.exceptAll(archive).isEmpty()
    monkeypatch.setattr(compaction.warehouse, "write_table", lambda *_, **__: None)
    with pytest.raises(RuntimeError, match="differs"):
        compaction.compact(spark, day.limit(3), path)
