"""Stored input tables, read by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TICK_COLUMNS = (
    "tick_id", "symbol", "event_time", "price", "volume",
    "bid", "ask", "spread", "source", "received_at",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data folder, e.g. ``trade_ticks``."""
    return spark.read.parquet(table_path(data_dir, name))


def trade_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_ticks")


def tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tick_messages")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def listed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listed_symbols")


def price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_board")


def feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_runs")
