"""A lasting curated zone that repeated runs keep up to date, each reading only files that landed since the last one.

Every run writes its rows into folders of its own, ``<table>/load=<id>``, and then adds one row to ``_loads``. That row
is the commit: readers take rows of listed loads only, so all tables change at once, and what a failed run left behind
never counts. ``_files`` remembers which landed files each load has read.

Facts only grow. The daily summary of a trade date is written anew when a load brings ticks of that date, from small
mergeable parts that every load keeps for each date and symbol; earlier ticks are not read again. The latest load that
holds a date has its summary. One run at a time may write.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake import config
from ticklake.operators import curated, daily
from ticklake.plans import landed
from ticklake.plans.curated_build import TOPIC_TABLE, landed_dates
from ticklake.session import run_folder, use_utc
from ticklake.sources import landing, tables, warehouse
from ticklake.sources.curated_tables import TABLES

LOADS = "load string, number int, new_files bigint, accepted_lines bigint, rejected_lines bigint"
FILES = "load string, file_path string"
BUILDERS = {
    config.ENRICHED_TOPIC: landed.tick_fact_from_records,
    config.VWAP_TOPIC: landed.vwap_fact_from_records,
    config.ALERTS_TOPIC: landed.alert_table_from_records,
}
#: Which loads of a table count: all, the last one, or for each trade date the last one that holds it.
FACTS = tuple(TOPIC_TABLE.values())
CURRENT_DIMENSION, CURRENT_SUMMARY = "dim_symbols", "agg_daily_summary"


def _stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A stored table, or an empty one before the first run."""
    if warehouse.folder_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _load_schema(name: str) -> T.StructType:
    return T.StructType([*TABLES[name][0].fields, T.StructField("load", T.StringType())])


def read_zone_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One curated table of the zone as of the last finished run."""
    loads = _stored(spark, f"{root}/_loads", LOADS).select("load", "number")
    rows = _stored(spark, f"{root}/{name}", _load_schema(name)).join(loads, "load")
    if name == CURRENT_DIMENSION:
        rows = rows.join(loads.agg(F.max("number").alias("number")), "number")
    if name == CURRENT_SUMMARY:
        rows = rows.join(rows.groupBy("trade_date").agg(F.max("number").alias("number")), ["trade_date", "number"])
    return rows.select(*TABLES[name][2])


def files_read(spark: SparkSession, root: str) -> DataFrame:
    """Rows ``(file_path)``: the landed files whose lines the zone holds."""
    loads = _stored(spark, f"{root}/_loads", LOADS).select("load")
    return _stored(spark, f"{root}/_files", FILES).join(loads, "load", "left_semi").select("file_path")


def load_new_files(
    spark: SparkSession, unread: Callable[[DataFrame], DataFrame], symbols: DataFrame, root: str, database: str | None = None
) -> dict[str, int]:
    """One run: add the lines of all files that no earlier run has read; returns what it read.

    ``unread`` gives the landed lines of the files that a frame ``(file_path)`` doesn't list, such as
    ``landing.read_unread_lines``. Rejected lines are set aside under ``_rejects`` with their reason. Without a new file
    the zone stays as it is. With ``database`` the tables are registered under it.
    """
    root, load = root.rstrip("/"), uuid.uuid4().hex
    into = lambda name: f"{root}/{name}/load={load}"
    lines = unread(files_read(spark, root))
    if lines.isEmpty():
        return {"new_files": 0, "accepted_lines": 0, "rejected_lines": 0}
    lines.select("file_path").distinct().write.parquet(into("_files"))
    found = {"new_files": spark.read.parquet(into("_files")).count(), "accepted_lines": 0}

    for topic, name in TOPIC_TABLE.items():
        records = landing.accepted_records(lines, topic)
        if topic == config.ENRICHED_TOPIC:
            facts = landed.tick_fact_from_records(records, keep=landed.LANDED_ORDER)
            warehouse.write_table(facts, into(name), partition_by=("trade_date",))
            parts = daily.summary_parts(spark.read.schema(facts.schema).parquet(into(name)), tie_cols=landed.LANDED_ORDER)
            parts.write.partitionBy("trade_date").parquet(into("_summary_parts"))
            _write_summary(spark, root, load, parts.schema)
        else:
            warehouse.write_table(BUILDERS[topic](records), into(name), partition_by=("trade_date",))
        found["accepted_lines"] += spark.read.schema(TABLES[name][0]).parquet(into(name)).count()
    landing.rejected_lines(lines).write.parquet(into("_rejects"))
    found["rejected_lines"] = spark.read.schema("line string").parquet(into("_rejects")).count()

    curated.dim_symbols(symbols).write.parquet(into(CURRENT_DIMENSION))

    number = _stored(spark, f"{root}/_loads", LOADS).count()
    commit = spark.createDataFrame([(load, number, *found.values())], LOADS)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/_loads")
    if database:
        register_zone(spark, root, database)
    return found


def _write_summary(spark: SparkSession, root: str, load: str, schema: T.StructType) -> None:
    """Summarise every trade date that this load touches, over the parts of all finished loads and its own."""
    own = spark.read.schema(schema).parquet(f"{root}/_summary_parts/load={load}")
    loads = _stored(spark, f"{root}/_loads", LOADS).select("load").union(spark.createDataFrame([(load,)], "load string"))
    parts = spark.read.schema(schema.add("load", "string")).parquet(f"{root}/_summary_parts").join(loads, "load", "left_semi")
    touched = parts.join(own.select("trade_date").distinct(), "trade_date", "left_semi")
    summary = daily.summary_of_parts(touched, processed_at=curated.run_stamp())
    warehouse.write_table(summary, f"{root}/{CURRENT_SUMMARY}/load={load}", partition_by=("trade_date",))


def register_zone(spark: SparkSession, root: str, database: str) -> None:
    """Name the zone's tables, so that SQL sees them as of the last finished run.

    Each is a view on the stored loads, ``<table>_loads``, that takes those listed in ``loads``.
    """
    warehouse.register_table(spark, "loads", f"{root}/_loads", spark.createDataFrame([], LOADS).schema, database=database)
    for name, (_schema, _parts, columns) in TABLES.items():
        dated = () if name == CURRENT_DIMENSION else ("trade_date",)
        warehouse.register_table(spark, f"{name}_loads", f"{root}/{name}", _load_schema(name), ("load", *dated), database=database)
        stored = f"`{database}`.`{name}_loads` JOIN `{database}`.loads USING (load)"
        counts = {
            CURRENT_DIMENSION: f"number = (SELECT max(number) FROM `{database}`.loads)",
            CURRENT_SUMMARY: f"(trade_date, number) IN (SELECT trade_date, max(number) FROM {stored} GROUP BY trade_date)",
        }.get(name, "true")
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {', '.join(columns)} FROM {stored} WHERE {counts}")


def incremental_load_job(spark: SparkSession, data_dir: str, root: str | None = None, database: str = "curated_live") -> DataFrame:
    """One run for each landing date, in order, into one zone; what each run read and the facts stored after it."""
    use_utc(spark)
    root = root or run_folder(spark, "curated-zone")
    lines, symbols = tables.landing_lines(spark, data_dir), tables.listed_symbols(spark, data_dir)
    runs = []
    for day in landed_dates(lines):
        arrived = lines.where(F.col("record_date") <= F.lit(day).cast("date"))
        found = load_new_files(spark, lambda seen: arrived.join(seen, "file_path", "left_anti"), symbols, root, database)
        runs.append((day, *found.values(), *[read_zone_table(spark, root, name).count() for name in FACTS]))
    names = "run_date string, new_files bigint, accepted_lines bigint, rejected_lines bigint, fact_rows bigint, vwap_rows bigint, alert_rows bigint"
    return spark.createDataFrame(runs, names).withColumn("run_date", F.to_date("run_date"))
