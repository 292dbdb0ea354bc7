"""Jobs over the tick history (``trade_ticks``) and the lookup tables (symbols, stored prices, feed runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import config
from ticklake.functions.numeric import r4
from ticklake.functions.timefmt import utc_date
from ticklake.operators import alerts as alert_ops
from ticklake.operators import curated, daily, late, prices, progress, quality
from ticklake.operators.bars import vwap_bars
from ticklake.operators.enrich import enrich, quote_columns
from ticklake.operators.sequence import previous_value, warmup_checks
from ticklake.session import run_folder, use_utc
from ticklake.sources import curated_tables, tables, warehouse

# ---------------------------------------------------------------- enrichment


def enrich_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick with mid price, spread in basis points and its record tag."""
    use_utc(spark)
    return enrich(tables.trade_ticks(spark, data_dir))


ENRICH_TICKS_SQL = """
SELECT tick_id, symbol, event_time, price, volume, bid, ask, spread, source, received_at,
       floor((coalesce(bid, price) + coalesce(ask, price)) / 2 * 10000 + 0.5) / 10000 AS mid_price,
       CASE WHEN (coalesce(bid, price) + coalesce(ask, price)) / 2 > 0
            THEN floor((coalesce(ask, price) - coalesce(bid, price)) / ((coalesce(bid, price) + coalesce(ask, price)) / 2) * 10000 * 10000 + 0.5) / 10000
            ELSE 0.0 END AS spread_bps,
       'enriched_tick' AS record_type,
       NULL::TIMESTAMP AS ingested_at
FROM trade_ticks
"""

# ---------------------------------------------------------------- VWAP bars


def vwap_bars_job(spark: SparkSession, data_dir: str, window_seconds: int = config.VWAP_WINDOW_SECONDS) -> DataFrame:
    """VWAP, high, low, volume and tick count per symbol and epoch-aligned window."""
    use_utc(spark)
    return vwap_bars(tables.trade_ticks(spark, data_dir), window_seconds=window_seconds)


def minute_bars_job(spark: SparkSession, data_dir: str, window_seconds: int = 60) -> DataFrame:
    """VWAP bars with a caller-chosen window length (one-minute candles by default)."""
    if window_seconds <= 0 or 86400 % window_seconds:
        raise ValueError("window_seconds must be a positive divisor of 86400")
    return vwap_bars_job(spark, data_dir, window_seconds=window_seconds)


def _vwap_sql(seconds: int) -> str:
    w = seconds * 1_000_000
    return f"""
WITH t AS (
  SELECT symbol, price, volume, epoch_us(event_time) AS us FROM trade_ticks
), b AS (
  SELECT symbol, price, volume, us - ((us % {w}) + {w}) % {w} AS ws FROM t
)
SELECT symbol,
       make_timestamp(ws) AS window_start,
       make_timestamp(ws + {w}) AS window_end,
       CASE WHEN sum(volume) > 0
            THEN floor(CAST(sum(CAST(price AS DECIMAL(18,4)) * volume) AS DOUBLE) / CAST(sum(volume) AS DOUBLE) * 10000 + 0.5) / 10000
            ELSE 0.0 END AS vwap,
       floor(max(price) * 10000 + 0.5) / 10000 AS high,
       floor(min(price) * 10000 + 0.5) / 10000 AS low,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       CAST(count(*) AS BIGINT) AS tick_count
FROM b GROUP BY symbol, ws
"""


VWAP_BARS_SQL = _vwap_sql(10)
MINUTE_BARS_SQL = _vwap_sql(60)

def vwap_fact_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated VWAP fact rebuilt from every tick, dated by window start."""
    use_utc(spark)
    bars = vwap_bars(tables.trade_ticks(spark, data_dir))
    return curated.vwap_fact(bars, date_col=utc_date("window_start"))


def fact_vwap_from_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the VWAP fact, partitioned by date and symbol, so every window is complete."""
    fact = vwap_fact_from_history(spark, data_dir)
    return curated_tables.write_and_read(spark, fact, run_folder(spark, "curated"), "fact_vwap")


FACT_VWAP_FROM_TICKS_SQL = f"""
SELECT symbol, CAST(window_start AS DATE) AS trade_date, window_start AS window_start_ts,
       window_end AS window_end_ts, vwap AS vwap_usd, high AS high_usd, low AS low_usd,
       total_volume, tick_count, NULL AS processed_at
FROM ({VWAP_BARS_SQL}) bars
"""


def vwap_candles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """VWAP candles per symbol in window order: the flagship report."""
    fact = vwap_fact_from_history(spark, data_dir)
    return fact.select("symbol", "window_start_ts", "vwap_usd", "high_usd", "low_usd", "total_volume").orderBy(
        "symbol", "window_start_ts"
    )


VWAP_CANDLES_SQL = f"""
SELECT symbol, window_start AS window_start_ts, vwap AS vwap_usd, high AS high_usd, low AS low_usd, total_volume
FROM ({VWAP_BARS_SQL}) bars ORDER BY symbol, window_start_ts
"""

# ---------------------------------------------------------------- alerts

# Per-symbol order shared by the alert checks: event time, then arrival id.
_ORDERED_TICKS_SQL = """
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time, tick_id) AS rn
  FROM trade_ticks
)"""


def previous_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick's preceding price within its symbol, in event-time order."""
    use_utc(spark)
    ticks = tables.trade_ticks(spark, data_dir).select("tick_id", "symbol", "event_time", "price")
    return previous_value(ticks, "price").select("tick_id", "symbol", "event_time", "price", "prev_price")


PREVIOUS_PRICE_SQL = """
SELECT tick_id, symbol, event_time, price,
       lag(price) OVER (PARTITION BY symbol ORDER BY event_time, tick_id) AS prev_price
FROM trade_ticks
"""


def price_spike_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks whose price moved at least 2% from the symbol's previous tick."""
    use_utc(spark)
    ticks = tables.trade_ticks(spark, data_dir).select("tick_id", "symbol", "event_time", "price")
    return alert_ops.price_spikes(ticks)


PRICE_SPIKE_ALERTS_SQL = """
WITH p AS (
  SELECT tick_id, symbol, event_time, price,
         lag(price) OVER (PARTITION BY symbol ORDER BY event_time, tick_id) AS prev
  FROM trade_ticks
), c AS (
  SELECT *, CASE WHEN prev IS NOT NULL AND prev <> 0 THEN abs(price - prev) / prev END AS chg FROM p
)
SELECT tick_id, symbol, event_time, 'PRICE_SPIKE' AS alert_type,
       floor(prev * 10000 + 0.5) / 10000 AS prev_price,
       floor(price * 10000 + 0.5) / 10000 AS curr_price,
       floor(chg * 100 * 10000 + 0.5) / 10000 AS pct_change,
       2.0::DOUBLE AS threshold,
       CASE WHEN chg >= 0.04 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM c WHERE chg >= 0.02
"""


def _ema_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.trade_ticks(spark, data_dir).select("tick_id", "symbol", "event_time", "price", "volume")


def volume_ema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick's prior volume average (alpha 0.1) and its ratio to it, exactly."""
    return alert_ops.volume_averages(_ema_ticks(spark, data_dir))


def volume_ema_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume average computed in short parallel ranges, each warmed up on the 400 ticks before it and verified."""
    return alert_ops.volume_averages(_ema_ticks(spark, data_dir), warmup=config.EMA_WARMUP_FAST, range_rows=config.SHORT_RANGE_ROWS)


def warmup_check_job(spark: SparkSession, data_dir: str, range_rows: int = 1000, warmup_rows: int = 400) -> DataFrame:
    """For each range of a symbol's ticks, whether an average warmed up on the rows before it starts exactly right."""
    return warmup_checks(_ema_ticks(spark, data_dir), range_rows, warmup_rows)


# The average is a recurrence, so its SQL is a recursive query over each
# symbol's rows in order; literals are doubles so both sides round alike.
VOLUME_EMA_SQL = f"""
WITH RECURSIVE {_ORDERED_TICKS_SQL.strip()},
rec(symbol, rn, tick_id, event_time, volume, a, s) AS (
  SELECT symbol, rn, tick_id, event_time, volume,
         CAST(volume AS DOUBLE) AS a,
         0.9::DOUBLE * CAST(volume AS DOUBLE) + 0.1::DOUBLE * CAST(volume AS DOUBLE) AS s
  FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.symbol, o.rn, o.tick_id, o.event_time, o.volume,
         CASE WHEN r.s <> 0 THEN r.s ELSE CAST(o.volume AS DOUBLE) END AS a,
         0.9::DOUBLE * (CASE WHEN r.s <> 0 THEN r.s ELSE CAST(o.volume AS DOUBLE) END) + 0.1::DOUBLE * CAST(o.volume AS DOUBLE) AS s
  FROM rec r JOIN ordered o ON o.symbol = r.symbol AND o.rn = r.rn + 1
)
SELECT tick_id, symbol, event_time, volume, a AS avg_volume,
       CASE WHEN a > 0 THEN CAST(volume AS DOUBLE) / a ELSE 1.0 END AS ratio
FROM rec
"""


def volume_spike_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks whose volume is at least five times the symbol's prior average."""
    return alert_ops.volume_spikes(_ema_ticks(spark, data_dir))


VOLUME_SPIKE_ALERTS_SQL = f"""
SELECT tick_id, symbol, event_time, 'VOLUME_SPIKE' AS alert_type, volume AS curr_volume,
       floor(avg_volume + 0.5) AS avg_volume,
       floor(ratio * 100 + 0.5) / 100 AS volume_ratio,
       5.0::DOUBLE AS threshold, 'MEDIUM' AS severity
FROM ({VOLUME_EMA_SQL}) e WHERE ratio >= 5.0
"""


def spike_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both alert rules as one stream of rows, price alerts ranked first."""
    return alert_ops.spike_alerts(_ema_ticks(spark, data_dir))


SPIKE_ALERTS_SQL = f"""
SELECT tick_id, symbol, event_time, alert_type, severity, threshold, prev_price, curr_price, pct_change,
       NULL::BIGINT AS curr_volume, NULL::DOUBLE AS avg_volume, NULL::DOUBLE AS volume_ratio, 1 AS alert_rank
FROM ({PRICE_SPIKE_ALERTS_SQL}) p
UNION ALL
SELECT tick_id, symbol, event_time, alert_type, severity, threshold, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       curr_volume, avg_volume, volume_ratio, 2
FROM ({VOLUME_SPIKE_ALERTS_SQL}) v
"""


def alert_counts_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per UTC day, symbol, type and severity over the tick history."""
    return alert_ops.alert_counts(spike_alerts_job(spark, data_dir))


ALERT_COUNTS_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', event_time) AS DATE) AS trade_date, symbol, alert_type, severity,
       CAST(count(*) AS BIGINT) AS alerts
FROM ({SPIKE_ALERTS_SQL}) a GROUP BY ALL
"""

# ---------------------------------------------------------------- daily summary


def history_tick_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated tick fact over every tick, keeping ``tick_id`` for ordering."""
    use_utc(spark)
    ticks = tables.trade_ticks(spark, data_dir)
    return curated.tick_fact(enrich(ticks), time_col="event_time", keep=("tick_id",))


def daily_summary_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_summary(history_tick_fact(spark, data_dir), processed_at=curated.run_stamp())


def agg_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLC summary per symbol over the whole history, written partitioned by date."""
    summary = daily_summary_from_history(spark, data_dir)
    return curated_tables.write_and_read(spark, summary, run_folder(spark, "curated"), "agg_daily_summary")


DAILY_SUMMARY_SQL = """
WITH f AS (
  SELECT symbol, event_time, tick_id, CAST(timezone('UTC', event_time) AS DATE) AS trade_date,
         floor(price * 10000 + 0.5) / 10000 AS p, volume,
         CASE WHEN (coalesce(bid, price) + coalesce(ask, price)) / 2 > 0
              THEN floor((coalesce(ask, price) - coalesce(bid, price)) / ((coalesce(bid, price) + coalesce(ask, price)) / 2) * 10000 * 10000 + 0.5) / 10000
              ELSE 0.0 END AS spread_bps
  FROM trade_ticks
), a AS (
  SELECT trade_date, symbol,
         arg_min(p, (event_time, tick_id)) AS open_price,
         max(p) AS high_price, min(p) AS low_price,
         arg_max(p, (event_time, tick_id)) AS close_price,
         CAST(sum(volume) AS BIGINT) AS total_volume,
         CAST(sum(CAST(p AS DECIMAL(18,4))) AS DOUBLE) / count(p) AS avg_price,
         CAST(sum(CAST(spread_bps AS DECIMAL(18,4))) AS DOUBLE) / count(spread_bps) AS avg_spread_bps,
         CAST(count(*) AS BIGINT) AS tick_count
  FROM f GROUP BY trade_date, symbol
)
SELECT *, floor((high_price - low_price) * 10000 + 0.5) / 10000 AS price_range,
       CASE WHEN open_price <> 0 THEN floor((floor((high_price - low_price) * 10000 + 0.5) / 10000) / open_price * 100 * 10000 + 0.5) / 10000 END AS price_range_pct,
       CASE WHEN open_price <> 0 THEN floor((close_price - open_price) / open_price * 100 * 10000 + 0.5) / 10000 END AS session_return
FROM a
"""

AGG_DAILY_SUMMARY_SQL = f"SELECT *, NULL AS processed_at FROM ({DAILY_SUMMARY_SQL}) s"


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily summary row, ordered by symbol and date."""
    summary = daily.daily_summary(history_tick_fact(spark, data_dir))
    return summary.orderBy("symbol", "trade_date")


DAILY_REPORT_SQL = f"SELECT * FROM ({DAILY_SUMMARY_SQL}) s ORDER BY symbol, trade_date"


def sector_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary rolled up to sector and day."""
    summary = daily.daily_summary(history_tick_fact(spark, data_dir))
    return daily.sector_rollup(summary, tables.listed_symbols(spark, data_dir))


SECTOR_SUMMARY_SQL = f"""
WITH s AS ({DAILY_SUMMARY_SQL}),
j AS (SELECT s.*, l.sector FROM s LEFT JOIN listed_symbols l ON s.symbol = l.symbol)
SELECT trade_date, sector, CAST(count(*) AS BIGINT) AS symbols,
       CAST(sum(total_volume) AS BIGINT) AS total_volume, CAST(sum(tick_count) AS BIGINT) AS tick_count,
       CAST(sum(CAST(session_return AS DECIMAL(18,4))) AS DOUBLE) / count(session_return) AS avg_session_return,
       arg_min(symbol, (-session_return, symbol)) FILTER (WHERE session_return IS NOT NULL) AS best_symbol
FROM j GROUP BY trade_date, sector
"""

# ---------------------------------------------------------------- tick fact

def tick_fact_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated tick fact over the whole history, written partitioned by date and symbol."""
    fact = history_tick_fact(spark, data_dir).drop("tick_id")
    return curated_tables.write_and_read(spark, fact, run_folder(spark, "curated"), "fact_tick_events")


TICK_FACT_HISTORY_SQL = """
SELECT symbol, event_time AS event_timestamp, CAST(timezone('UTC', event_time) AS DATE) AS trade_date,
       CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS trade_hour,
       CAST(minute(timezone('UTC', event_time)) AS INTEGER) AS trade_minute,
       floor(price * 10000 + 0.5) / 10000 AS price_usd, volume, bid, ask,
       floor((coalesce(bid, price) + coalesce(ask, price)) / 2 * 10000 + 0.5) / 10000 AS mid_price_usd,
       spread,
       CASE WHEN (coalesce(bid, price) + coalesce(ask, price)) / 2 > 0
            THEN floor((coalesce(ask, price) - coalesce(bid, price)) / ((coalesce(bid, price) + coalesce(ask, price)) / 2) * 10000 * 10000 + 0.5) / 10000
            ELSE 0.0 END AS spread_bps,
       source
FROM trade_ticks
"""


def symbol_ticks_report(spark: SparkSession, data_dir: str, symbol: str = "VNTA") -> DataFrame:
    """One symbol's price, volume and spread history in time order."""
    use_utc(spark)
    ticks = tables.trade_ticks(spark, data_dir).where(F.col("symbol") == F.lit(symbol))
    q = quote_columns(F.col("price"), F.col("bid"), F.col("ask"))
    return ticks.orderBy("event_time", "tick_id").select(
        F.col("event_time").alias("event_timestamp"),
        r4("price").alias("price_usd"),
        "volume",
        q["spread_bps"].alias("spread_bps"),
    )


SYMBOL_TICKS_SQL = """
SELECT event_time AS event_timestamp, floor(price * 10000 + 0.5) / 10000 AS price_usd, volume,
       CASE WHEN (coalesce(bid, price) + coalesce(ask, price)) / 2 > 0
            THEN floor((coalesce(ask, price) - coalesce(bid, price)) / ((coalesce(bid, price) + coalesce(ask, price)) / 2) * 10000 * 10000 + 0.5) / 10000
            ELSE 0.0 END AS spread_bps
FROM trade_ticks WHERE symbol = 'VNTA' ORDER BY event_time, tick_id
"""

# ---------------------------------------------------------------- prices


def latest_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live price board: each symbol's most recent price and time."""
    use_utc(spark)
    return prices.latest_prices(tables.trade_ticks(spark, data_dir))


LATEST_PRICES_SQL = """
SELECT symbol, arg_max(price, (event_time, tick_id)) AS last_price, max(event_time) AS last_event_time,
       CAST(count(*) AS BIGINT) AS tick_count
FROM trade_ticks GROUP BY symbol
"""


def latest_price_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole price board as one symbol-to-price map."""
    return prices.price_map(latest_prices_job(spark, data_dir))


def price_board_upsert_job(
    spark: SparkSession, data_dir: str, as_of: str = "2026-03-14T00:00:00+00:00", table: str = "ticklake.price_board"
) -> DataFrame:
    """Merge latest traded prices into the stored board and publish the new board in one commit."""
    use_utc(spark)
    board = tables.price_board(spark, data_dir)
    latest = prices.latest_prices(tables.trade_ticks(spark, data_dir))
    merged = prices.upsert_board(board, latest, as_of)
    warehouse.publish_version(spark, merged, run_folder(spark, "price_board"), table)
    return spark.table(table).select("symbol", "last_price", "updated_at")


PRICE_BOARD_UPSERT_SQL = f"""
WITH l AS ({LATEST_PRICES_SQL})
SELECT coalesce(l.symbol, b.symbol) AS symbol,
       CASE WHEN l.symbol IS NOT NULL THEN CAST(floor(l.last_price * 10000 + 0.5) / 10000 AS DECIMAL(18,4)) ELSE b.last_price END AS last_price,
       CASE WHEN l.symbol IS NOT NULL THEN '2026-03-14T00:00:00+00:00' ELSE b.updated_at END AS updated_at
FROM price_board b FULL OUTER JOIN l ON b.symbol = l.symbol
"""


def prices_with_fallback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting prices for a new run: stored, else the listed base price."""
    return prices.prices_with_fallback(tables.price_board(spark, data_dir), tables.listed_symbols(spark, data_dir))


PRICES_WITH_FALLBACK_SQL = """
SELECT coalesce(b.symbol, l.symbol) AS symbol,
       CASE WHEN b.symbol IS NOT NULL THEN CAST(b.last_price AS DOUBLE) ELSE l.base_price END AS last_price,
       b.symbol IS NOT NULL AS from_board,
       l.base_price
FROM price_board b FULL OUTER JOIN listed_symbols l ON b.symbol = l.symbol
"""

# ---------------------------------------------------------------- feed runs


def feed_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and symbol: ticks received, expected, progress and elapsed seconds."""
    use_utc(spark)
    return progress.feed_progress(tables.trade_ticks(spark, data_dir), tables.feed_runs(spark, data_dir))


_RUN_MEMBERS_SQL = """
m AS (
  SELECT r.run_id, t.symbol, t.event_time, t.tick_id, t.price
  FROM trade_ticks t JOIN feed_runs r
    ON t.event_time >= r.started_at
   AND t.event_time < coalesce(r.ended_at, CAST(r.run_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')
)"""

FEED_PROGRESS_SQL = f"""
WITH {_RUN_MEMBERS_SQL.strip()},
a AS (
  SELECT run_id, symbol, CAST(count(*) AS BIGINT) AS tick_count, min(event_time) AS first_tick, max(event_time) AS last_tick
  FROM m GROUP BY run_id, symbol
)
SELECT a.run_id, a.symbol, a.tick_count, r.rounds_expected AS total_ticks,
       CASE WHEN r.rounds_expected > 0 THEN floor(a.tick_count / r.rounds_expected * 1000 + 0.5) / 10 ELSE 0.0 END AS progress_pct,
       a.first_tick, a.last_tick,
       floor((epoch_us(a.last_tick) - epoch_us(a.first_tick)) / 1000000.0 * 10 + 0.5) / 10 AS elapsed_seconds
FROM a JOIN feed_runs r USING (run_id)
"""


def feed_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: status, progress over all symbols, and each symbol's last price in the run."""
    use_utc(spark)
    return progress.feed_status(tables.trade_ticks(spark, data_dir), tables.feed_runs(spark, data_dir))


# ---------------------------------------------------------------- late ticks


def late_tick_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks a 5-second watermark on arrival order would reject for 10-second windows."""
    use_utc(spark)
    ticks = tables.trade_ticks(spark, data_dir).select("tick_id", "symbol", "event_time")
    return late.late_ticks(ticks)


LATE_TICK_REPORT_SQL = """
WITH per_id AS (SELECT tick_id, max(event_time) AS et FROM trade_ticks GROUP BY tick_id),
seen AS (
  SELECT tick_id, max(et) OVER (ORDER BY tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM per_id
), t AS (
  SELECT t.tick_id, t.symbol, t.event_time, epoch_us(t.event_time) AS us,
         epoch_us(s.prior_max) - 5000000 AS wm_us
  FROM trade_ticks t JOIN seen s USING (tick_id)
)
SELECT tick_id, symbol, event_time, make_timestamp(wm_us) AS watermark,
       CAST(floor((wm_us - us) / 1000) AS BIGINT) AS lateness_ms
FROM t
WHERE wm_us IS NOT NULL AND us - ((us % 10000000) + 10000000) % 10000000 + 10000000 <= wm_us
"""

# ---------------------------------------------------------------- dimension

def dim_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symbol dimension, overwritten on every run."""
    dim = curated.dim_symbols(tables.listed_symbols(spark, data_dir))
    return curated_tables.write_and_read(spark, dim, run_folder(spark, "curated"), "dim_symbols")


DIM_SYMBOLS_SQL = "SELECT symbol, company_name, sector, exchange, currency FROM listed_symbols"


# ---------------------------------------------------------------- feed quality


def tick_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and symbol: redelivered copies, missing, crossed and zero quotes, zero prints, late arrivals."""
    use_utc(spark)
    return quality.daily_tick_quality(tables.trade_ticks(spark, data_dir))


TICK_QUALITY_SQL = """
WITH per_id AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS trade_date, symbol, tick_id, count(*) AS copies,
         any_value(price) AS price, any_value(volume) AS volume, any_value(bid) AS bid, any_value(ask) AS ask,
         any_value(event_time) AS event_time, any_value(received_at) AS received_at
  FROM trade_ticks GROUP BY ALL
)
SELECT trade_date, symbol, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS ticks,
       CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       CAST(sum(CASE WHEN bid IS NULL OR ask IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_quotes,
       CAST(sum(CASE WHEN bid > ask THEN 1 ELSE 0 END) AS BIGINT) AS crossed_quotes,
       CAST(sum(CASE WHEN price = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_prices,
       CAST(sum(CASE WHEN volume = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_volumes,
       CAST(sum(CASE WHEN epoch_us(received_at) - epoch_us(event_time) > 30000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_arrivals
FROM per_id GROUP BY trade_date, symbol
"""


def spread_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC hour: mean and max spread in basis points, shares of crossed and missing quotes."""
    use_utc(spark)
    return quality.hourly_spread_profile(enrich(tables.trade_ticks(spark, data_dir)))


SPREAD_PROFILE_SQL = """
WITH e AS (
  SELECT symbol, date_trunc('hour', timezone('UTC', event_time)) AS hour, bid, ask,
         CASE WHEN (coalesce(bid, price) + coalesce(ask, price)) / 2 > 0
              THEN floor((coalesce(ask, price) - coalesce(bid, price)) / ((coalesce(bid, price) + coalesce(ask, price)) / 2) * 10000 * 10000 + 0.5) / 10000
              ELSE 0.0 END AS spread_bps
  FROM trade_ticks
)
SELECT symbol, hour, CAST(count(*) AS BIGINT) AS ticks,
       CAST(sum(CAST(spread_bps AS DECIMAL(18,4))) AS DOUBLE) / count(spread_bps) AS avg_spread_bps,
       max(spread_bps) AS max_spread_bps,
       sum(CASE WHEN bid > ask THEN 1 ELSE 0 END) / count(*) AS crossed_share,
       sum(CASE WHEN bid IS NULL OR ask IS NULL THEN 1 ELSE 0 END) / count(*) AS missing_share
FROM e GROUP BY symbol, hour
"""


def feed_gap_job(spark: SparkSession, data_dir: str, min_gap_seconds: int = 60) -> DataFrame:
    """Per symbol, silences over a minute between consecutive ticks inside the regular session."""
    use_utc(spark)
    return quality.feed_gaps(tables.trade_ticks(spark, data_dir), min_gap_seconds=min_gap_seconds)


FEED_GAP_SQL = """
WITH p AS (
  SELECT symbol, event_time,
         lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time, tick_id) AS gap_start
  FROM trade_ticks
), q AS (
  SELECT *, strftime(timezone('UTC', event_time), '%H:%M:%S') AS t, strftime(timezone('UTC', gap_start), '%H:%M:%S') AS pt,
         epoch_us(event_time) - epoch_us(gap_start) AS gap_us
  FROM p WHERE gap_start IS NOT NULL
)
SELECT symbol, gap_start, event_time AS gap_end, gap_us / 1000000.0 AS gap_seconds
FROM q
WHERE t >= '14:30:00' AND t < '21:00:00' AND pt >= '14:30:00' AND pt < '21:00:00'
  AND CAST(timezone('UTC', event_time) AS DATE) = CAST(timezone('UTC', gap_start) AS DATE)
  AND gap_us > 60000000
"""


def spike_alerts_sql(order_by: str) -> str:
    """Both alert rules in DuckDB SQL, each symbol's ticks taken in ``order_by`` order."""
    return f"""
WITH RECURSIVE ordered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {order_by}) AS rn FROM trade_ticks
),
rec(symbol, rn, tick_id, event_time, price, volume, prev, a, s) AS (
  SELECT symbol, rn, tick_id, event_time, price, volume, NULL::DOUBLE, CAST(volume AS DOUBLE),
         0.9::DOUBLE * CAST(volume AS DOUBLE) + 0.1::DOUBLE * CAST(volume AS DOUBLE)
  FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.symbol, o.rn, o.tick_id, o.event_time, o.price, o.volume, r.price,
         CASE WHEN r.s <> 0 THEN r.s ELSE CAST(o.volume AS DOUBLE) END,
         0.9::DOUBLE * (CASE WHEN r.s <> 0 THEN r.s ELSE CAST(o.volume AS DOUBLE) END) + 0.1::DOUBLE * CAST(o.volume AS DOUBLE)
  FROM rec r JOIN ordered o ON o.symbol = r.symbol AND o.rn = r.rn + 1
), c AS (
  SELECT *, CASE WHEN prev IS NOT NULL AND prev <> 0 THEN abs(price - prev) / prev END AS chg,
         CASE WHEN a > 0 THEN CAST(volume AS DOUBLE) / a ELSE 1.0 END AS ratio
  FROM rec
)
SELECT tick_id, symbol, event_time, 'PRICE_SPIKE' AS alert_type,
       CASE WHEN chg >= 0.04 THEN 'HIGH' ELSE 'MEDIUM' END AS severity, 2.0::DOUBLE AS threshold,
       floor(prev * 10000 + 0.5) / 10000 AS prev_price, floor(price * 10000 + 0.5) / 10000 AS curr_price,
       floor(chg * 100 * 10000 + 0.5) / 10000 AS pct_change,
       NULL::BIGINT AS curr_volume, NULL::DOUBLE AS avg_volume, NULL::DOUBLE AS volume_ratio
FROM c WHERE chg >= 0.02
UNION ALL
SELECT tick_id, symbol, event_time, 'VOLUME_SPIKE', 'MEDIUM', 5.0::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       volume, floor(a + 0.5), floor(ratio * 100 + 0.5) / 100
FROM c WHERE ratio >= 5.0
"""
