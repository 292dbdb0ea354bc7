"""Jobs over the landing zone (``landing_lines``): scans, counts and per-date curated tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import config
from ticklake.functions.numeric import r4
from ticklake.functions.timefmt import parse_iso_instant, utc_date, window_start
from ticklake.operators import curated, daily
from ticklake.operators.bars import exact_notional, merge_bar_pieces, vwap_bars
from ticklake.session import run_folder, use_utc
from ticklake.sources import curated_tables, landing, tables, warehouse

DEFAULT_DATE = "2026-03-04"

# Order of landed ticks that share an event time: Kafka position when the record
# carries it, then file and line.
LANDED_ORDER = ("kafka_partition", "kafka_offset", "file_path", "line_no")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.landing_lines(spark, data_dir)


def _on_date(lines: DataFrame, day: str) -> DataFrame:
    return lines.where(F.col("record_date") == F.lit(day).cast("date"))


# ---------------------------------------------------------------- scans


def landing_day_scan_job(
    spark: SparkSession, data_dir: str, topic: str = config.ENRICHED_TOPIC, processing_date: str = DEFAULT_DATE
) -> DataFrame:
    """One date of one landed stream with its declared fields; unknown fields dropped."""
    return landing.day_scan(_lines(spark, data_dir), topic, processing_date)


def landing_missing_day_job(
    spark: SparkSession, data_dir: str, topic: str = config.ALERTS_TOPIC, processing_date: str = "2026-03-15"
) -> DataFrame:
    """A landed date that may not exist: an empty typed table when nothing landed.

    The stored lines of that date go back into landing folders first, and the scan opens the date's folder.
    """
    root = run_folder(spark, "landing")
    picked = _on_date(_lines(spark, data_dir), processing_date).where(F.col("topic") == topic)
    picked.select(F.col("record_date").alias("date"), "line").write.partitionBy("date").text(f"{root}/{topic}")
    return landing.read_landed_day(spark, root, topic, processing_date)


def landing_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per landed date and stream, with zero for a stream absent on a date, and bad lines."""
    lines = _lines(spark, data_dir)
    per = lines.groupBy("record_date", F.col("topic").alias("dataset")).agg(
        F.sum(F.when(landing.is_json_object(F.col("line")), 1).otherwise(0)).cast("bigint").alias("row_count"),
        F.sum(F.when(landing.is_json_object(F.col("line")), 0).otherwise(1)).cast("bigint").alias("bad_lines"),
    )
    grid = lines.select("record_date").distinct().withColumn(
        "dataset", F.explode(F.array(*[F.lit(t) for t in config.DERIVED_TOPICS]))
    )
    out = grid.join(per, on=["record_date", "dataset"], how="left")
    return out.select(
        "record_date", "dataset",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
    )


LANDING_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT record_date FROM landing_lines),
t AS (SELECT unnest(['enriched-ticks', 'vwap-ticks', 'alerts']) AS dataset),
c AS (
  SELECT record_date, topic AS dataset,
         sum(CASE WHEN NOT json_valid(line) THEN 0 WHEN json_type(line) = 'OBJECT' THEN 1 ELSE 0 END) AS row_count,
         sum(CASE WHEN NOT json_valid(line) THEN 1 WHEN json_type(line) = 'OBJECT' THEN 0 ELSE 1 END) AS bad_lines
  FROM landing_lines GROUP BY ALL
)
SELECT d.record_date, t.dataset, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count,
       CAST(coalesce(c.bad_lines, 0) AS BIGINT) AS bad_lines
FROM d CROSS JOIN t LEFT JOIN c ON c.record_date = d.record_date AND c.dataset = t.dataset
"""


def landing_date_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records whose folder date differs from the UTC date of their own time."""
    return date_mismatches(_lines(spark, data_dir))


def date_mismatches(lines: DataFrame) -> DataFrame:
    """Lines whose ``record_date`` folder is not the UTC date of the record's own time."""
    objs = lines.where(landing.is_json_object(F.col("line")))
    dated = objs.withColumn("record_day", landing.record_day(F.col("topic")))
    return dated.where(F.col("record_day").isNotNull() & (F.col("record_day") != F.col("record_date"))).select(
        "file_path", "line_no", "topic", "record_date", "record_day"
    )


def landed_vwap_pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed VWAP windows that arrived as several records, merged into one bar each."""
    return merge_pieces(_lines(spark, data_dir))


def merge_pieces(lines: DataFrame) -> DataFrame:
    """VWAP windows landed as two or more distinct records, merged; repeated lines count once."""
    lines = lines.where(F.col("topic") == config.VWAP_TOPIC)
    distinct_lines = lines.select("topic", "line").distinct()
    recs = landing.parse_records(distinct_lines, config.VWAP_TOPIC)
    recs = recs.where(F.col("symbol").isNotNull()).withColumn("window_start", parse_iso_instant("window_start"))
    recs = recs.where(F.col("window_start").isNotNull())
    return merge_bar_pieces(recs.select("symbol", "window_start", "vwap", "high", "low", "total_volume", "tick_count"))


#: Largest difference of two volume-weighted prices that still counts as equal: landed ones are rounded.
VWAP_TOLERANCE = 0.001


def vwap_audit(lines: DataFrame) -> DataFrame:
    """Windows whose landed VWAP bars disagree with the landed ticks, or that only one of the two has.

    Lines with the same text count once, and the pieces of a bar are merged. ``status`` is ``missing_bar``,
    ``missing_ticks`` or ``differs``; counts and volumes of an absent side are null.
    """
    once = lines.select("topic", "line").distinct()
    ticks = landing.accepted_records(once, config.ENRICHED_TOPIC).select(
        "symbol", window_start("record_time", config.VWAP_WINDOW_SECONDS).alias("window_start"),
        F.col("price").alias("vwap"), F.col("price").alias("high"), F.col("price").alias("low"),
        F.col("volume").alias("volume"), F.lit(1).alias("count"),
    )
    bars = landing.parse_records(once, config.VWAP_TOPIC).select(
        "symbol", parse_iso_instant("window_start").alias("window_start"), "vwap", "high", "low",
        F.col("total_volume").alias("volume"), F.col("tick_count").alias("count"),
    ).where(F.col("symbol").isNotNull() & F.col("window_start").isNotNull())

    def side(rows: DataFrame, name: str) -> DataFrame:
        volume = F.sum("volume")
        mean = F.sum(exact_notional(F.col("vwap"), F.col("volume"))).cast("double") / volume
        return rows.groupBy("symbol", "window_start").agg(F.struct(
            F.sum("count").alias("count"), volume.alias("volume"), r4(F.max("high")).alias("high"), r4(F.min("low")).alias("low"),
            F.when(volume > 0, mean).otherwise(0.0).alias("vwap"),
        ).alias(name))

    both = side(ticks, "t").join(side(bars, "b"), ["symbol", "window_start"], "full")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("count", "volume", "high", "low")]
    near = F.abs(F.col("t.vwap") - F.col("b.vwap")) <= VWAP_TOLERANCE
    status = (
        F.when(F.col("b").isNull(), "missing_bar").when(F.col("t").isNull(), "missing_ticks")
        .when(~(reduce(Column.__and__, same) & near), "differs")
    )
    return both.withColumn("status", status).where("status IS NOT NULL").select(
        "symbol", "window_start", "status", F.col("t.count").alias("tick_side_count"), F.col("t.volume").alias("tick_side_volume"),
        F.col("b.count").alias("bar_side_count"), F.col("b.volume").alias("bar_side_volume"),
    )


def vwap_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landed VWAP bar against the landed ticks it came from."""
    return vwap_audit(_lines(spark, data_dir))


VWAP_AUDIT_SQL = r"""
WITH once AS (
  SELECT DISTINCT topic, line FROM landing_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), timed AS (
  SELECT topic, line, line ->> '$.symbol' AS symbol,
         CASE topic WHEN 'vwap-ticks' THEN line ->> '$.window_start' ELSE line ->> '$.timestamp' END AS stamp
  FROM once
), ok AS (
  SELECT topic, line, symbol, to_timestamp(floor(epoch(try_cast(stamp AS TIMESTAMPTZ)) / 10) * 10) AS window_start FROM timed
  WHERE symbol IS NOT NULL AND try_cast(stamp AS TIMESTAMPTZ) IS NOT NULL
    AND regexp_matches(stamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
), ticks AS (
  SELECT symbol, window_start, count(*) AS n, sum(v) AS v, floor(max(p) * 10000 + 0.5) AS hi, floor(min(p) * 10000 + 0.5) AS lo,
         CASE WHEN sum(v) > 0 THEN sum(p * v) / sum(v) ELSE 0 END AS vwap
  FROM (SELECT *, CAST(line ->> '$.price' AS DOUBLE) AS p, CAST(line ->> '$.volume' AS BIGINT) AS v FROM ok WHERE topic = 'enriched-ticks')
  WHERE p IS NOT NULL AND v IS NOT NULL GROUP BY ALL
), bars AS (
  SELECT symbol, window_start, sum(n) AS n, sum(v) AS v, floor(max(h) * 10000 + 0.5) AS hi, floor(min(l) * 10000 + 0.5) AS lo,
         CASE WHEN sum(v) > 0 THEN sum(p * v) / sum(v) ELSE 0 END AS vwap
  FROM (SELECT *, CAST(line ->> '$.vwap' AS DOUBLE) AS p, CAST(line ->> '$.total_volume' AS BIGINT) AS v,
               CAST(line ->> '$.tick_count' AS BIGINT) AS n, CAST(line ->> '$.high' AS DOUBLE) AS h, CAST(line ->> '$.low' AS DOUBLE) AS l
        FROM ok WHERE topic = 'vwap-ticks')
  GROUP BY ALL
)
SELECT * FROM (
  SELECT symbol, window_start,
         CASE WHEN b.n IS NULL THEN 'missing_bar' WHEN t.n IS NULL THEN 'missing_ticks'
              WHEN t.n <> b.n OR t.v <> b.v OR t.hi <> b.hi OR t.lo <> b.lo OR abs(t.vwap - b.vwap) > 0.001 THEN 'differs' END AS status,
         CAST(t.n AS BIGINT) AS tick_side_count, CAST(t.v AS BIGINT) AS tick_side_volume,
         CAST(b.n AS BIGINT) AS bar_side_count, CAST(b.v AS BIGINT) AS bar_side_volume
  FROM ticks t FULL JOIN bars b USING (symbol, window_start)
) WHERE status IS NOT NULL
"""


# ---------------------------------------------------------------- per-date curated tables


def landed_tick_fact(lines: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted enriched-tick lines shaped as the curated tick fact."""
    return tick_fact_from_records(landing.accepted_records(lines, config.ENRICHED_TOPIC), keep=keep)


def tick_fact_from_records(recs: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted enriched records (``landing.accepted_records``) shaped as the tick fact."""
    return curated.tick_fact(recs, time_col="record_time", keep=keep)


def fact_tick_events_job(spark: SparkSession, data_dir: str, processing_date: str = DEFAULT_DATE) -> DataFrame:
    """The curated tick fact for one landed date, written partitioned by date and symbol."""
    fact = landed_tick_fact(_on_date(_lines(spark, data_dir), processing_date))
    return curated_tables.write_and_read(spark, fact, run_folder(spark, "curated"), "fact_tick_events")


def landed_vwap_fact(lines: DataFrame) -> DataFrame:
    """Accepted VWAP lines shaped as the curated VWAP fact, dated by emission time."""
    return vwap_fact_from_records(landing.accepted_records(lines, config.VWAP_TOPIC))


def vwap_fact_from_records(recs: DataFrame) -> DataFrame:
    """Accepted VWAP records shaped as the VWAP fact."""
    recs = recs.withColumns(
        {"window_start": parse_iso_instant("window_start"), "window_end": parse_iso_instant("window_end")}
    )
    return curated.vwap_fact(recs, date_col=utc_date("record_time"))


def fact_vwap_job(spark: SparkSession, data_dir: str, processing_date: str = DEFAULT_DATE) -> DataFrame:
    """The curated VWAP fact for one landed date, one row per landed record, written by date and symbol."""
    fact = landed_vwap_fact(_on_date(_lines(spark, data_dir), processing_date))
    return curated_tables.write_and_read(spark, fact, run_folder(spark, "curated"), "fact_vwap")


def landed_alert_table(lines: DataFrame) -> DataFrame:
    """Accepted alert lines shaped as the curated alert table."""
    return alert_table_from_records(landing.accepted_records(lines, config.ALERTS_TOPIC))


def alert_table_from_records(recs: DataFrame) -> DataFrame:
    """Accepted alert records shaped as the alert table."""
    return curated.alert_table(recs, time_col="record_time")


def agg_alerts_job(spark: SparkSession, data_dir: str, processing_date: str = DEFAULT_DATE) -> DataFrame:
    """The curated alert table for one landed date, written partitioned by date."""
    table = landed_alert_table(_on_date(_lines(spark, data_dir), processing_date))
    return curated_tables.write_and_read(spark, table, run_folder(spark, "curated"), "agg_alerts")


def landed_summary(lines: DataFrame) -> DataFrame:
    """The daily summary of the tick fact of some landed lines, ordered by time, file and line."""
    fact = landed_tick_fact(lines, keep=LANDED_ORDER)
    return daily.daily_summary(fact, tie_cols=LANDED_ORDER)


def landed_daily_summary_job(spark: SparkSession, data_dir: str, processing_date: str = DEFAULT_DATE) -> DataFrame:
    """The daily summary the curated build derives from one landed date's tick fact, written by date."""
    summary = landed_summary(_on_date(_lines(spark, data_dir), processing_date))
    path = run_folder(spark, "landed_daily_summary")
    warehouse.write_table(summary, path, partition_by=("trade_date",))
    return warehouse.read_table(spark, path, curated_tables.SUMMARY_ONLY_SCHEMA, daily.SUMMARY_COLUMNS)


def landed_ticks_vwap_job(spark: SparkSession, data_dir: str, processing_date: str = DEFAULT_DATE) -> DataFrame:
    """10-second VWAP bars recomputed from one date's landed enriched ticks."""
    fact = landed_tick_fact(_on_date(_lines(spark, data_dir), processing_date))
    bars = vwap_bars(fact, time_col="event_timestamp", price="price_usd")
    return bars.select(
        "symbol",
        utc_date("window_start").alias("trade_date"),
        F.col("window_start").alias("window_start_ts"),
        F.col("window_end").alias("window_end_ts"),
        F.col("vwap").alias("vwap_usd"),
        F.col("high").alias("high_usd"),
        F.col("low").alias("low_usd"),
        "total_volume",
        "tick_count",
    )


def all_landed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_alert_table(_lines(spark, data_dir))


def alerts_with_company_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed alert timeline with company name and sector from the symbol dimension."""
    alerts = all_landed_alerts(spark, data_dir)
    dim = tables.listed_symbols(spark, data_dir).select("symbol", "company_name", "sector")
    return alerts.join(dim, on="symbol", how="left").select(
        "alert_timestamp", "symbol", "alert_type", "severity", "pct_change", "volume_ratio", "company_name", "sector"
    )


def alerts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed alert in time order."""
    alerts = all_landed_alerts(spark, data_dir).drop("processed_at")
    return alerts.orderBy("alert_timestamp", "symbol", "alert_type")


# The accepted landed records of each topic, in DuckDB SQL.
_LANDED_SQL = r"""
objs AS (
  SELECT file_path, line_no, topic, record_date, line FROM landing_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), recs AS (
  SELECT *,
    CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR'
          AND regexp_matches(line ->> '$.timestamp', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
         THEN try_cast(line ->> '$.timestamp' AS TIMESTAMPTZ) END AS rt
  FROM objs
)"""

ALERTS_REPORT_SQL = f"""
WITH {_LANDED_SQL.strip()},
a AS (
  SELECT CAST(timezone('UTC', rt) AS DATE) AS trade_date, rt AS alert_timestamp,
         line ->> '$.symbol' AS symbol, line ->> '$.alert_type' AS alert_type, line ->> '$.severity' AS severity,
         try_cast(line ->> '$.threshold' AS DOUBLE) AS threshold, try_cast(line ->> '$.prev_price' AS DOUBLE) AS prev_price,
         try_cast(line ->> '$.curr_price' AS DOUBLE) AS curr_price, try_cast(line ->> '$.pct_change' AS DOUBLE) AS pct_change,
         try_cast(line ->> '$.curr_volume' AS BIGINT) AS curr_volume, try_cast(line ->> '$.avg_volume' AS DOUBLE) AS avg_volume,
         try_cast(line ->> '$.volume_ratio' AS DOUBLE) AS volume_ratio
  FROM recs WHERE topic = 'alerts' AND rt IS NOT NULL
    AND (line ->> '$.symbol') IS NOT NULL AND (line ->> '$.alert_type') IS NOT NULL
)
SELECT * FROM a ORDER BY alert_timestamp, symbol, alert_type
"""

ALERTS_WITH_COMPANY_SQL = f"""
WITH r AS ({ALERTS_REPORT_SQL})
SELECT r.alert_timestamp, r.symbol, r.alert_type, r.severity, r.pct_change, r.volume_ratio, l.company_name, l.sector
FROM r LEFT JOIN listed_symbols l ON r.symbol = l.symbol
"""

FACT_TICK_EVENTS_SQL = f"""
WITH {_LANDED_SQL.strip()}
SELECT line ->> '$.symbol' AS symbol, rt AS event_timestamp, CAST(timezone('UTC', rt) AS DATE) AS trade_date,
       CAST(hour(timezone('UTC', rt)) AS INTEGER) AS trade_hour, CAST(minute(timezone('UTC', rt)) AS INTEGER) AS trade_minute,
       floor(try_cast(line ->> '$.price' AS DOUBLE) * 10000 + 0.5) / 10000 AS price_usd,
       try_cast(line ->> '$.volume' AS BIGINT) AS volume,
       try_cast(line ->> '$.bid' AS DOUBLE) AS bid, try_cast(line ->> '$.ask' AS DOUBLE) AS ask,
       floor(try_cast(line ->> '$.mid_price' AS DOUBLE) * 10000 + 0.5) / 10000 AS mid_price_usd,
       try_cast(line ->> '$.spread' AS DOUBLE) AS spread, try_cast(line ->> '$.spread_bps' AS DOUBLE) AS spread_bps,
       line ->> '$.source' AS source
FROM recs
WHERE topic = 'enriched-ticks' AND record_date = DATE '{DEFAULT_DATE}' AND rt IS NOT NULL
  AND (line ->> '$.symbol') IS NOT NULL AND try_cast(line ->> '$.price' AS DOUBLE) IS NOT NULL
  AND try_cast(line ->> '$.volume' AS BIGINT) IS NOT NULL
"""

FACT_VWAP_SQL = f"""
WITH {_LANDED_SQL.strip()},
v AS (
  SELECT *,
    CASE WHEN regexp_matches(line ->> '$.window_start', '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})$')
         THEN try_cast(line ->> '$.window_start' AS TIMESTAMPTZ) END AS ws,
    CASE WHEN regexp_matches(line ->> '$.window_end', '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})$')
         THEN try_cast(line ->> '$.window_end' AS TIMESTAMPTZ) END AS we
  FROM recs WHERE topic = 'vwap-ticks' AND record_date = DATE '{DEFAULT_DATE}' AND rt IS NOT NULL
    AND (line ->> '$.symbol') IS NOT NULL
)
SELECT line ->> '$.symbol' AS symbol, CAST(timezone('UTC', rt) AS DATE) AS trade_date, ws AS window_start_ts,
       we AS window_end_ts,
       floor(try_cast(line ->> '$.vwap' AS DOUBLE) * 10000 + 0.5) / 10000 AS vwap_usd,
       floor(try_cast(line ->> '$.high' AS DOUBLE) * 10000 + 0.5) / 10000 AS high_usd,
       floor(try_cast(line ->> '$.low' AS DOUBLE) * 10000 + 0.5) / 10000 AS low_usd,
       try_cast(line ->> '$.total_volume' AS BIGINT) AS total_volume,
       try_cast(line ->> '$.tick_count' AS BIGINT) AS tick_count,
       NULL AS processed_at
FROM v
"""

AGG_ALERTS_SQL = f"""
SELECT *, NULL AS processed_at FROM ({ALERTS_REPORT_SQL.replace("WHERE topic = 'alerts'", f"WHERE topic = 'alerts' AND record_date = DATE '{DEFAULT_DATE}'")}) a
"""

LANDED_DAILY_SUMMARY_SQL = f"""
WITH {_LANDED_SQL.strip()},
f AS (
  SELECT line ->> '$.symbol' AS symbol, rt, file_path, line_no, CAST(timezone('UTC', rt) AS DATE) AS trade_date,
         floor(try_cast(line ->> '$.price' AS DOUBLE) * 10000 + 0.5) / 10000 AS p,
         try_cast(line ->> '$.volume' AS BIGINT) AS volume,
         try_cast(line ->> '$.spread_bps' AS DOUBLE) AS spread_bps
  FROM recs
  WHERE topic = 'enriched-ticks' AND record_date = DATE '{DEFAULT_DATE}' AND rt IS NOT NULL
    AND (line ->> '$.symbol') IS NOT NULL AND try_cast(line ->> '$.price' AS DOUBLE) IS NOT NULL
    AND try_cast(line ->> '$.volume' AS BIGINT) IS NOT NULL
), a AS (
  SELECT trade_date, symbol,
         arg_min(p, (rt, file_path, line_no)) AS open_price, max(p) AS high_price, min(p) AS low_price,
         arg_max(p, (rt, file_path, line_no)) AS close_price,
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

LANDED_TICKS_VWAP_SQL = f"""
WITH fact AS ({FACT_TICK_EVENTS_SQL}),
b AS (SELECT *, epoch_us(event_timestamp) AS us FROM fact),
w AS (SELECT *, us - ((us % 10000000) + 10000000) % 10000000 AS ws FROM b)
SELECT symbol, CAST(make_timestamp(ws) AS DATE) AS trade_date, make_timestamp(ws) AS window_start_ts,
       make_timestamp(ws + 10000000) AS window_end_ts,
       CASE WHEN sum(volume) > 0
            THEN floor(CAST(sum(CAST(price_usd AS DECIMAL(18,4)) * volume) AS DOUBLE) / CAST(sum(volume) AS DOUBLE) * 10000 + 0.5) / 10000
            ELSE 0.0 END AS vwap_usd,
       floor(max(price_usd) * 10000 + 0.5) / 10000 AS high_usd,
       floor(min(price_usd) * 10000 + 0.5) / 10000 AS low_usd,
       CAST(sum(volume) AS BIGINT) AS total_volume, CAST(count(*) AS BIGINT) AS tick_count
FROM w GROUP BY symbol, ws
"""

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def _json_field(name: str, sql_type: str) -> str:
    """A declared field as landed: its value when it has the declared JSON type, else null."""
    kinds = {
        "VARCHAR": "('VARCHAR')",
        "DOUBLE": "('DOUBLE', 'BIGINT', 'UBIGINT')",
        "BIGINT": "('BIGINT', 'UBIGINT')",
    }[sql_type]
    return (
        f"CASE WHEN json_type(line, '$.{name}') IN {kinds} "
        f"THEN try_cast(line ->> '$.{name}' AS {sql_type}) END AS {name}"
    )


LANDING_DAY_SCAN_SQL = f"""
WITH {_LANDED_SQL.strip()}
SELECT file_path, line_no,
       {_json_field("symbol", "VARCHAR")}, {_json_field("timestamp", "VARCHAR")},
       {_json_field("price", "DOUBLE")}, {_json_field("volume", "BIGINT")},
       {_json_field("bid", "DOUBLE")}, {_json_field("ask", "DOUBLE")}, {_json_field("spread", "DOUBLE")},
       {_json_field("source", "VARCHAR")}, {_json_field("mid_price", "DOUBLE")},
       {_json_field("spread_bps", "DOUBLE")}, {_json_field("record_type", "VARCHAR")},
       {_json_field("ingested_at", "VARCHAR")}
FROM objs WHERE topic = 'enriched-ticks' AND record_date = DATE '{DEFAULT_DATE}'
"""

LANDING_MISSING_DAY_SQL = f"""
WITH {_LANDED_SQL.strip()}
SELECT {_json_field("alert_type", "VARCHAR")}, {_json_field("symbol", "VARCHAR")},
       {_json_field("timestamp", "VARCHAR")}, {_json_field("severity", "VARCHAR")},
       {_json_field("pct_change", "DOUBLE")}, {_json_field("prev_price", "DOUBLE")},
       {_json_field("curr_price", "DOUBLE")}, {_json_field("curr_volume", "BIGINT")},
       {_json_field("avg_volume", "DOUBLE")}, {_json_field("volume_ratio", "DOUBLE")},
       {_json_field("threshold", "DOUBLE")}
FROM objs WHERE topic = 'alerts' AND record_date = DATE '2026-03-15'
"""

LANDING_DATE_MISMATCH_SQL = f"""
WITH {_LANDED_SQL.strip()},
t AS (
  SELECT file_path, line_no, topic, record_date,
         CASE WHEN topic = 'vwap-ticks' THEN line ->> '$.window_start' ELSE line ->> '$.timestamp' END AS tx
  FROM objs
), d AS (
  SELECT *, CAST(timezone('UTC', CASE WHEN regexp_matches(tx, '{_ISO}') THEN try_cast(tx AS TIMESTAMPTZ) END) AS DATE) AS record_day
  FROM t
)
SELECT file_path, line_no, topic, record_date, record_day FROM d
WHERE record_day IS NOT NULL AND record_day <> record_date
"""

LANDED_VWAP_PIECES_SQL = f"""
WITH {_LANDED_SQL.strip()},
lines AS (SELECT DISTINCT line FROM objs WHERE topic = 'vwap-ticks'),
p AS (
  SELECT line ->> '$.symbol' AS symbol,
         CASE WHEN regexp_matches(line ->> '$.window_start', '{_ISO}') THEN try_cast(line ->> '$.window_start' AS TIMESTAMPTZ) END AS window_start,
         try_cast(line ->> '$.vwap' AS DOUBLE) AS vwap, try_cast(line ->> '$.high' AS DOUBLE) AS high,
         try_cast(line ->> '$.low' AS DOUBLE) AS low, try_cast(line ->> '$.total_volume' AS BIGINT) AS total_volume,
         try_cast(line ->> '$.tick_count' AS BIGINT) AS tick_count
  FROM lines
)
SELECT symbol, window_start, CAST(count(*) AS BIGINT) AS pieces, CAST(sum(total_volume) AS BIGINT) AS total_volume,
       CAST(sum(tick_count) AS BIGINT) AS tick_count, max(high) AS high, min(low) AS low,
       CASE WHEN sum(total_volume) > 0
            THEN floor(CAST(sum(CAST(vwap AS DECIMAL(18,4)) * total_volume) AS DOUBLE) / CAST(sum(total_volume) AS DOUBLE) * 10000 + 0.5) / 10000
            ELSE 0.0 END AS vwap
FROM p WHERE symbol IS NOT NULL AND window_start IS NOT NULL
GROUP BY symbol, window_start HAVING count(*) >= 2
"""
