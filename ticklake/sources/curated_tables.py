"""The five curated tables: declared schemas, partitioning, and write/read helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticklake.operators import curated, daily
from ticklake.sources import warehouse

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


DIM_SCHEMA = _schema(*[(c, S) for c in curated.DIM_COLUMNS])
TICK_FACT_SCHEMA = _schema(
    ("event_timestamp", TS), ("trade_hour", I), ("trade_minute", I), ("price_usd", D), ("volume", L),
    ("bid", D), ("ask", D), ("mid_price_usd", D), ("spread", D), ("spread_bps", D), ("source", S),
    ("trade_date", DT), ("symbol", S),
)
_SUMMARY_FIELDS = [
    ("symbol", S), ("open_price", D), ("high_price", D), ("low_price", D), ("close_price", D),
    ("total_volume", L), ("avg_price", D), ("avg_spread_bps", D), ("tick_count", L),
    ("price_range", D), ("price_range_pct", D), ("session_return", D),
]
DAILY_SUMMARY_SCHEMA = _schema(*_SUMMARY_FIELDS, ("processed_at", S), ("trade_date", DT))
SUMMARY_ONLY_SCHEMA = _schema(*_SUMMARY_FIELDS, ("trade_date", DT))
FACT_VWAP_SCHEMA = _schema(
    ("symbol", S), ("window_start_ts", TS), ("window_end_ts", TS), ("vwap_usd", D), ("high_usd", D),
    ("low_usd", D), ("total_volume", L), ("tick_count", L), ("processed_at", S), ("trade_date", DT),
)
ALERT_SCHEMA = _schema(
    ("alert_timestamp", TS), ("symbol", S), ("alert_type", S), ("severity", S), ("threshold", D),
    ("prev_price", D), ("curr_price", D), ("pct_change", D), ("curr_volume", L), ("avg_volume", D),
    ("volume_ratio", D), ("processed_at", S), ("trade_date", DT),
)

# name -> (schema, partition columns, output column order)
TABLES = {
    "dim_symbols": (DIM_SCHEMA, (), curated.DIM_COLUMNS),
    "fact_tick_events": (TICK_FACT_SCHEMA, ("trade_date", "symbol"), curated.TICK_FACT_COLUMNS),
    "agg_daily_summary": (DAILY_SUMMARY_SCHEMA, ("trade_date",), (*daily.SUMMARY_COLUMNS, "processed_at")),
    "fact_vwap": (FACT_VWAP_SCHEMA, ("trade_date", "symbol"), curated.VWAP_FACT_COLUMNS),
    "agg_alerts": (ALERT_SCHEMA, ("trade_date",), curated.ALERT_TABLE_COLUMNS),
}


def write_curated(df: DataFrame, root: str, name: str) -> str:
    """Write one curated table under ``root/name``, replacing only the partitions in ``df``."""
    _schema_, parts, cols = TABLES[name]
    path = f"{root.rstrip('/')}/{name}"
    warehouse.write_table(df.select(*cols), path, partition_by=parts)
    return path


def read_curated(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One curated table as written, with its declared types."""
    schema, _parts, cols = TABLES[name]
    return warehouse.read_table(spark, f"{root.rstrip('/')}/{name}", schema, cols)


def write_and_read(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    write_curated(df, root, name)
    return read_curated(spark, root, name)
