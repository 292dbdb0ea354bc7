"""Market jobs over the tick history: sector indices, and what follows an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators.outcomes import alert_outcomes
from ticklake.operators.price_model import fit_price_model
from ticklake.operators.sector_index import sector_index
from ticklake.plans.history import SPIKE_ALERTS_SQL
from ticklake.session import use_utc
from ticklake.sources import tables


def sector_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted price index per sector and minute; silent symbols keep their level."""
    use_utc(spark)
    return sector_index(tables.trade_ticks(spark, data_dir), tables.listed_symbols(spark, data_dir))


# Every symbol's level is looked up for every minute in which its sector trades.
SECTOR_INDEX_SQL = """
WITH t AS (
  SELECT t.*, s.sector, CAST(timezone('UTC', event_time) AS DATE) AS trade_date, time_bucket(INTERVAL 1 MINUTE, event_time) AS minute
  FROM trade_ticks t LEFT JOIN listed_symbols s USING (symbol) WHERE price > 0
), m AS (
  SELECT trade_date, sector, symbol, minute, max_by(price, (event_time, tick_id)) AS price,
         first(min_by(price, (event_time, tick_id))) OVER (PARTITION BY trade_date, symbol ORDER BY minute) AS base
  FROM t GROUP BY trade_date, sector, symbol, minute
), grid AS (
  SELECT g.*, s.symbol FROM (SELECT DISTINCT trade_date, sector, minute FROM m) g
  JOIN (SELECT DISTINCT trade_date, sector, symbol FROM m) s ON s.trade_date = g.trade_date AND s.sector IS NOT DISTINCT FROM g.sector
), levels AS (
  SELECT g.trade_date, g.sector, g.minute, 100 * m.price / m.base AS level, m.minute = g.minute AS traded
  FROM grid g ASOF JOIN m ON m.trade_date = g.trade_date AND m.symbol = g.symbol AND m.minute <= g.minute
)
SELECT trade_date, sector, minute, avg(level) AS index_level, count(*) AS symbols, CAST(sum(CAST(traded AS INT)) AS BIGINT) AS traded
FROM levels GROUP BY ALL
"""


def alert_outcomes_job(spark: SparkSession, data_dir: str, horizon_minutes: int = 5) -> DataFrame:
    """Where the price stood five minutes after every price and volume alert."""
    use_utc(spark)
    return alert_outcomes(tables.trade_ticks(spark, data_dir), horizon_minutes)


ALERT_OUTCOMES_SQL = f"""
WITH a AS (
  SELECT a.*, t.price FROM ({SPIKE_ALERTS_SQL}) a JOIN (SELECT DISTINCT tick_id, price FROM trade_ticks) t USING (tick_id)
), f AS (
  SELECT *, (SELECT max_by(t.price, (t.event_time, t.tick_id)) FROM trade_ticks t
             WHERE t.symbol = a.symbol AND (t.event_time, t.tick_id) > (a.event_time, a.tick_id)
               AND t.event_time <= a.event_time + INTERVAL 5 MINUTE) AS later_price
  FROM a
)
SELECT tick_id, symbol, event_time, alert_type, severity, price AS alert_price, later_price,
       CASE WHEN price <> 0 THEN (later_price - price) / price * 100 END AS move_pct,
       CASE WHEN alert_type = 'PRICE_SPIKE' THEN (price - later_price) / (price - prev_price) * 100 END AS retraced_pct
FROM f
"""


def price_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly volatility and drift of each symbol, fitted to its price by minutes."""
    use_utc(spark)
    return fit_price_model(tables.trade_ticks(spark, data_dir))


PRICE_MODEL_SQL = """
WITH m AS (
  SELECT symbol, CAST(timezone('UTC', event_time) AS DATE) AS day, time_bucket(INTERVAL 1 MINUTE, event_time) AS minute,
         max_by(price, (event_time, tick_id)) AS price
  FROM trade_ticks
  WHERE price > 0 AND CAST(timezone('UTC', event_time) AS TIME) >= TIME '14:30' AND CAST(timezone('UTC', event_time) AS TIME) < TIME '21:00'
  GROUP BY ALL
), s AS (
  SELECT *, ln(price / lag(price) OVER w) AS r, date_diff('minute', lag(minute) OVER w, minute) / 98280 AS t
  FROM m WINDOW w AS (PARTITION BY symbol, day ORDER BY minute)
), f AS (
  SELECT symbol, count(r) AS steps, sum(r) / sum(t) AS m, max_by(price, minute) AS base_price FROM s GROUP BY symbol HAVING count(r) >= 2
), v AS (
  SELECT symbol, sqrt(sum((r - m * t) ** 2 / t) / any_value(steps)) AS volatility FROM s JOIN f USING (symbol) WHERE r IS NOT NULL GROUP BY symbol
)
SELECT symbol, steps, volatility, m + volatility ** 2 / 2 AS drift, base_price FROM f JOIN v USING (symbol)
"""
