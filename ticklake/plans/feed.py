"""Jobs over the raw tick topic (``tick_messages``) and tick serialisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import config
from ticklake.functions.timefmt import iso_utc_text
from ticklake.operators import alerts as alert_ops
from ticklake.operators.bars import vwap_bars
from ticklake.operators.enrich import enrich
from ticklake.session import run_folder, use_utc
from ticklake.sources import codec, kafka, tables


def decoded_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tick messages decoded into typed ticks; rejected messages are left out."""
    use_utc(spark)
    return codec.decode_ticks(tables.tick_messages(spark, data_dir))


# Decoding in DuckDB's JSON functions, with the same acceptance rules.
_DECODE_FIELDS_SQL = r"""
m AS (
  SELECT kafka_partition, kafka_offset, msg_value AS v, broker_time,
         CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) THEN json_type(msg_value) END AS jt
  FROM tick_messages
), f0 AS (
  SELECT kafka_partition, kafka_offset, jt, CASE WHEN jt = 'OBJECT' THEN v END AS v FROM m
), f AS (
  SELECT *,
    json_type(v, '$.symbol') AS sym_t, json_extract_string(v, '$.symbol') AS sym,
    json_type(v, '$.timestamp') AS ts_t, json_extract_string(v, '$.timestamp') AS ts_s,
    json_type(v, '$.price') AS p_t, json_extract_string(v, '$.price') AS p_s,
    json_type(v, '$.volume') AS v_t, json_extract_string(v, '$.volume') AS v_s,
    json_type(v, '$.bid') AS b_t, json_extract_string(v, '$.bid') AS b_s,
    json_type(v, '$.ask') AS a_t, json_extract_string(v, '$.ask') AS a_s,
    json_type(v, '$.spread') AS s_t, json_extract_string(v, '$.spread') AS s_s,
    json_type(v, '$.source') AS src_t, json_extract_string(v, '$.source') AS src
  FROM f0 WHERE jt = 'OBJECT'
), g AS (
  SELECT *,
    CASE WHEN ts_t = 'VARCHAR' AND regexp_matches(ts_s, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
         THEN try_cast(ts_s AS TIMESTAMPTZ) END AS event_ts,
    CASE WHEN p_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try_cast(p_s AS DOUBLE)
         WHEN p_t = 'VARCHAR' AND regexp_matches(p_s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(p_s AS DOUBLE) END AS price,
    CASE WHEN v_t IN ('UBIGINT', 'BIGINT') THEN try_cast(v_s AS BIGINT)
         WHEN v_t = 'DOUBLE' THEN try_cast(trunc(try_cast(v_s AS DOUBLE)) AS BIGINT)
         WHEN v_t = 'VARCHAR' AND regexp_matches(v_s, '^[0-9]+$') THEN try_cast(v_s AS BIGINT) END AS volume,
    CASE WHEN b_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (b_t = 'VARCHAR' AND regexp_matches(b_s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) THEN try_cast(b_s AS DOUBLE) END AS bid,
    CASE WHEN a_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (a_t = 'VARCHAR' AND regexp_matches(a_s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) THEN try_cast(a_s AS DOUBLE) END AS ask,
    CASE WHEN s_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (s_t = 'VARCHAR' AND regexp_matches(s_s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) THEN try_cast(s_s AS DOUBLE) END AS spread,
    CASE WHEN src_t = 'VARCHAR' THEN src END AS source
  FROM f
), accepted AS (
  SELECT * FROM g
  WHERE sym_t = 'VARCHAR' AND length(sym) > 0 AND event_ts IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
)"""

DECODED_MESSAGES_SQL = f"""
WITH {_DECODE_FIELDS_SQL.strip()}
SELECT kafka_partition, kafka_offset, sym AS symbol, event_ts, price, volume, bid, ask, spread, source
FROM accepted
"""


def decode_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message decoding rejects, with its reason, written to a quarantine folder."""
    use_utc(spark)
    rejects = codec.decode_rejects(tables.tick_messages(spark, data_dir))
    path = run_folder(spark, "quarantine")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unknown_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages whose symbol, exactly as sent, is not listed."""
    use_utc(spark)
    decoded = codec.decode_ticks(tables.tick_messages(spark, data_dir))
    listed = tables.listed_symbols(spark, data_dir).select("symbol")
    unknown = decoded.join(listed, on="symbol", how="left_anti")
    return unknown.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


UNKNOWN_SYMBOLS_SQL = f"""
WITH {_DECODE_FIELDS_SQL.strip()}
SELECT sym AS symbol, CAST(count(*) AS BIGINT) AS messages, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM accepted WHERE sym NOT IN (SELECT symbol FROM listed_symbols) GROUP BY sym
"""


def tick_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick as JSON text that decodes back to the same values."""
    use_utc(spark)
    ticks = tables.trade_ticks(spark, data_dir)
    return ticks.select("tick_id", codec.tick_json(ticks).alias("json"))


def publish_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks as raw-topic records keyed by symbol, one message per tick."""
    use_utc(spark)
    return kafka.keyed_tick_records(tables.trade_ticks(spark, data_dir))


def derived_records(ticks: DataFrame, *, clock=None) -> DataFrame:
    """Enriched ticks, VWAP bars and alerts as unkeyed JSON values with their topic."""
    now = clock if clock is not None else F.current_timestamp()
    enriched = enrich(ticks, clock=now).select(
        F.lit(config.ENRICHED_TOPIC).alias("topic"),
        codec.record_json(
            F.col("symbol"), iso_utc_text("event_time").alias("timestamp"), F.col("price"), F.col("volume"),
            F.col("bid"), F.col("ask"), F.col("spread"), F.col("source"), F.col("mid_price"),
            F.col("spread_bps"), F.col("record_type"), iso_utc_text("ingested_at").alias("ingested_at"),
        ).alias("value"),
    )
    bars = vwap_bars(ticks).select(
        F.lit(config.VWAP_TOPIC).alias("topic"),
        codec.record_json(
            F.col("symbol"), iso_utc_text("window_start").alias("window_start"),
            iso_utc_text("window_end").alias("window_end"), F.col("vwap"), F.col("high"), F.col("low"),
            F.col("total_volume"), F.col("tick_count"), F.lit(config.VWAP_RECORD_TYPE).alias("record_type"),
            iso_utc_text(now).alias("timestamp"),
        ).alias("value"),
    )
    alerts = alert_ops.spike_alerts(ticks.select("tick_id", "symbol", "event_time", "price", "volume")).select(
        F.lit(config.ALERTS_TOPIC).alias("topic"),
        codec.record_json(
            F.col("alert_type"), F.col("symbol"), iso_utc_text("event_time").alias("timestamp"),
            F.col("severity"), F.col("threshold"), F.col("prev_price"), F.col("curr_price"),
            F.col("pct_change"), F.col("curr_volume"), F.col("avg_volume"), F.col("volume_ratio"),
        ).alias("value"),
    )
    return enriched.unionByName(bars).unionByName(alerts).select(
        "topic", F.lit(None).cast("string").alias("msg_key"), "value"
    )


def derived_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON values for the enriched, VWAP and alert topics from the tick history."""
    use_utc(spark)
    return derived_records(tables.trade_ticks(spark, data_dir))


DECODE_REJECTS_SQL = f"""
WITH {_DECODE_FIELDS_SQL.strip()}
SELECT m.kafka_partition, m.kafka_offset,
       CASE WHEN m.v IS NULL THEN 'null_value'
            WHEN m.jt IS NULL OR m.jt <> 'OBJECT' THEN 'not_json'
            WHEN coalesce(g.sym_t, 'NULL') = 'NULL' OR coalesce(g.ts_t, 'NULL') = 'NULL'
              OR coalesce(g.p_t, 'NULL') = 'NULL' OR coalesce(g.v_t, 'NULL') = 'NULL' THEN 'missing_field'
            ELSE 'bad_value' END AS reason,
       m.v AS raw_value
FROM m
LEFT JOIN g ON g.kafka_partition = m.kafka_partition AND g.kafka_offset = m.kafka_offset
LEFT JOIN accepted a ON a.kafka_partition = m.kafka_partition AND a.kafka_offset = m.kafka_offset
WHERE a.kafka_offset IS NULL
"""


MESSAGES_SUMMARY_SQL = f"""
WITH {_DECODE_FIELDS_SQL.strip()},
ft AS (
  SELECT sym AS symbol, event_ts, kafka_partition, kafka_offset, CAST(timezone('UTC', event_ts) AS DATE) AS trade_date,
         floor(price * 10000 + 0.5) / 10000 AS p, volume,
         CASE WHEN (coalesce(bid, price) + coalesce(ask, price)) / 2 > 0
              THEN floor((coalesce(ask, price) - coalesce(bid, price)) / ((coalesce(bid, price) + coalesce(ask, price)) / 2) * 10000 * 10000 + 0.5) / 10000
              ELSE 0.0 END AS spread_bps
  FROM accepted
), agg AS (
  SELECT trade_date, symbol,
         arg_min(p, (event_ts, kafka_partition, kafka_offset)) AS open_price, max(p) AS high_price, min(p) AS low_price,
         arg_max(p, (event_ts, kafka_partition, kafka_offset)) AS close_price,
         CAST(sum(volume) AS BIGINT) AS total_volume,
         CAST(sum(CAST(p AS DECIMAL(18,4))) AS DOUBLE) / count(p) AS avg_price,
         CAST(sum(CAST(spread_bps AS DECIMAL(18,4))) AS DOUBLE) / count(spread_bps) AS avg_spread_bps,
         CAST(count(*) AS BIGINT) AS tick_count
  FROM ft GROUP BY trade_date, symbol
)
SELECT *, floor((high_price - low_price) * 10000 + 0.5) / 10000 AS price_range,
       CASE WHEN open_price <> 0 THEN floor((floor((high_price - low_price) * 10000 + 0.5) / 10000) / open_price * 100 * 10000 + 0.5) / 10000 END AS price_range_pct,
       CASE WHEN open_price <> 0 THEN floor((close_price - open_price) / open_price * 100 * 10000 + 0.5) / 10000 END AS session_return
FROM agg
"""
