"""The curated build: five Parquet tables per landed date, registered for SQL.

Records near midnight land in the next day's folder, so one folder can hold
rows of two trade dates. A small manifest records, for every built folder, the
trade dates and symbols it holds. Building a folder rewrites each trade date
it touches completely, from every built folder that holds rows of that date,
so rebuilding any folder in any order leaves the tables unchanged and never
loses another folder's rows. Only those folders are read, pruned by date.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticklake import config
from ticklake.operators import curated, daily
from ticklake.plans import landed
from ticklake.session import run_folder, use_utc
from ticklake.sources import landing, tables, warehouse
from ticklake.sources.curated_tables import TABLES, read_curated
from ticklake.streaming.jobs import drain, land_lines
from ticklake.streaming.replay import Replay

TOPIC_TABLE = {
    config.ENRICHED_TOPIC: "fact_tick_events",
    config.VWAP_TOPIC: "fact_vwap",
    config.ALERTS_TOPIC: "agg_alerts",
}
LOG = logging.getLogger("ticklake.curated")

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("record_date", T.DateType()),
    ]
)


def _trade_date(_topic: str):
    """Trade date of an accepted record: the UTC date of its ``timestamp`` (emission time for VWAP records)."""
    return F.to_date("record_time")


Lines = DataFrame | Callable[..., DataFrame]


def _lines_of(lines: Lines, days: Iterable[dt.date]) -> DataFrame:
    """Landed lines of some folder dates. A reader such as ``landing.read_landed_lines`` opens those folders only."""
    return lines(days) if callable(lines) else lines.where(F.col("record_date").isin(list(days)))


def _accepted(parsed: DataFrame) -> DataFrame:
    """Accepted rows of ``landing.parse_records`` output, with their trade date."""
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason").withColumn("trade_date", _trade_date(""))


def _topic_rows(recs: DataFrame, topic: str) -> DataFrame:
    """Rows of the topic's curated table from accepted records."""
    if topic == config.ENRICHED_TOPIC:
        return landed.tick_fact_from_records(recs)
    if topic == config.VWAP_TOPIC:
        return landed.vwap_fact_from_records(recs)
    return landed.alert_table_from_records(recs)


def build_day(
    spark: SparkSession,
    lines: Lines,
    symbols: DataFrame,
    processing_date: str,
    root: str,
    *,
    database: str = "curated",
) -> DataFrame:
    """Build the curated tables for one landed date under ``root``.

    Writes ``dim_symbols`` on every run; each other table only when the date
    has an accepted line of its input. Rejected lines go to ``_rejects`` with
    a reason. Returns ``table_name, row_count``: the rows produced from this
    date's folder.
    """
    per_date = _build(spark, lines, symbols, [processing_date], root, database)
    return spark.createDataFrame([(t, n) for _d, t, n in per_date], "table_name string, row_count bigint")


def build_dates(
    spark: SparkSession,
    lines: Lines,
    symbols: DataFrame,
    processing_dates: list[str],
    root: str,
    *,
    database: str = "curated",
) -> DataFrame:
    """Build the curated tables for several landed dates in one pass.

    Equivalent to building each date in turn: every trade date the folders
    touch is rewritten from all built folders that hold it. Returns
    ``record_date, table_name, row_count``: the rows produced from each folder.
    """
    per_date = _build(spark, lines, symbols, processing_dates, root, database)
    return spark.createDataFrame(per_date, "record_date date, table_name string, row_count bigint")


def _build(spark, lines, symbols, processing_dates, root, database) -> list[tuple]:
    use_utc(spark)
    days = sorted({dt.date.fromisoformat(str(d)) for d in processing_dates})
    day_lines = _lines_of(lines, days)
    root = root.rstrip("/")

    counts: list[tuple] = []
    warehouse.write_table(curated.dim_symbols(symbols), f"{root}/dim_symbols")
    n_symbols = int(symbols.count())
    counts.extend((d, "dim_symbols", n_symbols) for d in days)

    # Each built folder is parsed once and kept for the build; rejects, the
    # manifest and (usually) the table rewrites all read this parse.
    parsed = {
        topic: landing.parse_records(day_lines, topic).persist(StorageLevel.MEMORY_AND_DISK)
        for topic in config.DERIVED_TOPICS
    }
    rejects = landing.rejected_lines(day_lines, parsed)
    warehouse.write_table(rejects, f"{root}/_rejects", partition_by=("record_date",))

    # The folders' manifest: trade dates and symbols per topic, with line counts.
    all_manifest = store_manifest(spark, parsed, root)

    # Small figures: one row per topic, trade date and folder.
    index = (
        all_manifest.groupBy("topic", "trade_date", "record_date")
        .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("pairs"))
        .collect()
    )
    built = set(days)
    for topic in config.DERIVED_TOPICS:
        mine = [r for r in index if r["topic"] == topic and r["record_date"] in built]
        lines_here = sum(int(r["lines"]) for r in mine)
        LOG.info("curated build %s: %s accepted %s lines", ",".join(map(str, days)), topic, lines_here)
        if not lines_here:
            continue
        dates = sorted({r["trade_date"] for r in mine})
        folders = {r["record_date"] for r in index if r["topic"] == topic and r["trade_date"] in dates}
        recs = _accepted(parsed[topic])
        others = sorted(folders - built)
        if others:
            recs = recs.unionByName(_accepted(landing.parse_records(_lines_of(lines, others), topic)))
        recs = recs.where(F.col("trade_date").isin(dates))
        name = TOPIC_TABLE[topic]
        _schema, parts, cols = TABLES[name]
        warehouse.write_table(_topic_rows(recs, topic).select(*cols), f"{root}/{name}", partition_by=parts)
        counts.extend(
            (d, name, sum(int(r["lines"]) for r in mine if r["record_date"] == d))
            for d in days if any(r["record_date"] == d for r in mine)
        )
        if topic == config.ENRICHED_TOPIC:
            fact = landed.tick_fact_from_records(recs, keep=landed.LANDED_ORDER)
            summary = daily.daily_summary(fact, tie_cols=landed.LANDED_ORDER, processed_at=curated.run_stamp())
            _s, s_parts, s_cols = TABLES["agg_daily_summary"]
            warehouse.write_table(summary.select(*s_cols), f"{root}/agg_daily_summary", partition_by=s_parts)
            counts.extend(
                (d, "agg_daily_summary", sum(int(r["pairs"]) for r in mine if r["record_date"] == d))
                for d in days if any(r["record_date"] == d for r in mine)
            )
    for frame in parsed.values():
        frame.unpersist()

    register_all(spark, root, database=database)
    return counts


def store_manifest(spark: SparkSession, parsed: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Record which trade dates and symbols the parsed folders hold; returns the entries of all folders built so far.

    Reading a folder again replaces its entries.
    """
    parts = [
        _accepted(records).groupBy("record_date", "trade_date", "symbol").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
        .select(F.lit(topic).alias("topic"), "trade_date", "symbol", "lines", "record_date")
        for topic, records in parsed.items()
    ]
    warehouse.write_table(reduce(DataFrame.unionByName, parts), f"{root}/_manifest", partition_by=("record_date",))
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/_manifest")


def register_all(spark: SparkSession, root: str, *, database: str = "curated") -> list[str]:
    """Register every written curated table under ``database`` and recover its partitions.

    A table that ``root`` doesn't hold loses its registration, so the names never show another zone's rows.
    """
    names = []
    for name, (schema, parts, _cols) in TABLES.items():
        path = f"{root.rstrip('/')}/{name}"
        if warehouse.folder_exists(spark, path):
            names.append(warehouse.register_table(spark, name, path, schema, parts, database=database))
        else:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    return names


def landed_dates(lines: Lines) -> list[str]:
    """Every folder date of the landing zone (one value per day)."""
    lines = lines() if callable(lines) else lines
    return sorted(str(r[0]) for r in lines.select("record_date").distinct().collect())


def backfill(
    spark: SparkSession, lines: Lines, symbols: DataFrame, root: str, *, database: str = "curated",
    dates: list[str] | None = None,
) -> None:
    """Build every landed date (or the given ones, in the given order); repeating any date changes nothing.

    Without ``dates`` all folders are built in one pass.
    """
    if dates is None:
        build_dates(spark, lines, symbols, landed_dates(lines), root, database=database)
        return
    for day in dates:
        build_day(spark, lines, symbols, day, root, database=database)


def table_date_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per curated table and trade date; ``dim_symbols`` once with a null date."""
    out = None
    for name, (_schema, parts, _cols) in TABLES.items():
        path = f"{root.rstrip('/')}/{name}"
        if not warehouse.folder_exists(spark, path):
            continue
        df = read_curated(spark, root, name)
        if parts:
            part = df.groupBy("trade_date").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        else:
            part = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).withColumn(
                "trade_date", F.lit(None).cast("date")
            )
        part = part.select(F.lit(name).alias("table_name"), "trade_date", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- jobs


def curated_build_day_job(
    spark: SparkSession, data_dir: str, processing_date: str = landed.DEFAULT_DATE, root: str | None = None, database: str = "curated"
) -> DataFrame:
    """Build the five curated tables for one processing date; report rows per table written.

    ``root`` is the lasting curated zone: each run replaces its own date there and leaves the others. Without it the
    tables go to a new folder.
    """
    return build_day(
        spark, tables.landing_lines(spark, data_dir), tables.listed_symbols(spark, data_dir), processing_date,
        root or run_folder(spark, "curated"), database=database,
    )


def curated_backfill_job(spark: SparkSession, data_dir: str, root: str | None = None, database: str = "curated") -> DataFrame:
    """Build every landed date, rebuild the newest and oldest again, then report rows per table and trade date."""
    use_utc(spark)
    root = root or run_folder(spark, "curated")
    lines = tables.landing_lines(spark, data_dir)
    symbols = tables.listed_symbols(spark, data_dir)
    dates = landed_dates(lines)
    backfill(spark, lines, symbols, root, database=database)
    # Rebuild the newest and the oldest date again: repetition must change nothing.
    backfill(spark, lines, symbols, root, database=database, dates=dates[-1:] + dates[:1])
    return table_date_counts(spark, root)


def curated_catalog_job(spark: SparkSession, data_dir: str, database: str = "curated", root: str | None = None) -> DataFrame:
    """Register the backfilled tables and report rows and partition columns per table by name."""
    use_utc(spark)
    root = root or run_folder(spark, "curated")
    lines = tables.landing_lines(spark, data_dir)
    backfill(spark, lines, tables.listed_symbols(spark, data_dir), root, database=database)
    rows = []
    for name, (_schema, parts, _cols) in TABLES.items():
        full = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(f"{database}.{name}"):
            rows.append((name, int(spark.table(full).count()), ",".join(parts)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, partition_columns string")


DEFAULT_CURATED_SQL = """
SELECT s.trade_date, d.sector, count(*) AS symbols, sum(s.tick_count) AS ticks,
       sum(a.alerts) AS alerts
FROM curated.agg_daily_summary s
JOIN curated.dim_symbols d ON d.symbol = s.symbol
LEFT JOIN (SELECT trade_date, symbol, count(*) AS alerts FROM curated.agg_alerts GROUP BY trade_date, symbol) a
  ON a.trade_date = s.trade_date AND a.symbol = s.symbol
GROUP BY s.trade_date, d.sector
"""


def curated_sql_job(spark: SparkSession, data_dir: str, query: str = DEFAULT_CURATED_SQL) -> DataFrame:
    """Backfill and register the curated tables, then answer SQL that names them."""
    use_utc(spark)
    root = run_folder(spark, "curated")
    backfill(spark, tables.landing_lines(spark, data_dir), tables.listed_symbols(spark, data_dir), root)
    return spark.sql(query)


def build_after_feed(
    spark: SparkSession, runs: DataFrame, sinks: Sequence[StreamingQuery], lines: Lines, symbols: DataFrame, root: str,
    *, database: str = "curated",
) -> DataFrame:
    """Build each date with a completed feed run once, after its landing sinks have written all they received.

    ``sinks`` are streaming queries started with ``availableNow``; one that fails stops the build. Dates whose runs
    were all stopped, failed or unfinished are not built. Returns ``run_date, built, fact_rows`` for every run date.
    """
    completed = sorted(
        str(r[0]) for r in runs.where(F.col("status") == "COMPLETED").select("run_date").distinct().collect()
    )
    built = []
    if completed:
        drain(sinks)
        per_date = _build(spark, lines, symbols, completed, root, database)
        facts = {d: n for d, t, n in per_date if t == "fact_tick_events"}
        built = [(dt.date.fromisoformat(day), True, int(facts.get(dt.date.fromisoformat(day), 0))) for day in completed]
    done = spark.createDataFrame(built, "run_date date, built boolean, fact_rows bigint")
    return runs.select("run_date").distinct().join(done, on="run_date", how="left").select(
        "run_date",
        F.coalesce("built", F.lit(False)).alias("built"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def drain_then_curate_job(spark: SparkSession, data_dir: str, root: str | None = None, database: str = "curated") -> DataFrame:
    """Build each date with a completed feed run once, after the sinks drain; skip stopped or failed runs.

    The stored lines arrive as a stream, one sink for each topic; the build reads the folders that the sinks landed.
    """
    use_utc(spark)
    base = run_folder(spark, "drain")
    arrived = Replay(tables.landing_lines(spark, data_dir), "line_no", f"{base}/arrived", chunks=1)
    while arrived.feed():
        pass
    sinks = [
        land_lines(arrived.stream(spark), f"{base}/landing", topic, f"{base}/checkpoints/{topic}")
        for topic in config.DERIVED_TOPICS
    ]
    return build_after_feed(
        spark, tables.feed_runs(spark, data_dir), sinks, partial(landing.read_landed_lines, spark, f"{base}/landing"),
        tables.listed_symbols(spark, data_dir), root or f"{base}/curated", database=database,
    )


def rebuild_manifest_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Which landed folders hold which trade dates and symbols: the input that each curated rebuild must read."""
    use_utc(spark)
    lines = tables.landing_lines(spark, data_dir)
    parsed = {topic: landing.parse_records(lines, topic) for topic in config.DERIVED_TOPICS}
    stored = store_manifest(spark, parsed, root or run_folder(spark, "manifest"))
    return stored.select("topic", "record_date", "trade_date", "symbol", "lines")


# ---------------------------------------------------------------- SQL of the build's figures

# Accepted landed lines per topic, folder and trade date, with distinct symbols.
ACCEPTED_LINES_SQL = r"""
WITH objs AS (
  SELECT topic, record_date, line FROM landing_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), t AS (
  SELECT topic, record_date, line,
         CASE WHEN regexp_matches(line ->> '$.timestamp', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
              THEN try_cast(line ->> '$.timestamp' AS TIMESTAMPTZ) END AS rt
  FROM objs
), ok AS (
  SELECT * FROM t WHERE rt IS NOT NULL AND (line ->> '$.symbol') IS NOT NULL AND (
    (topic = 'enriched-ticks' AND json_type(line, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                              AND json_type(line, '$.volume') IN ('BIGINT', 'UBIGINT'))
    OR topic = 'vwap-ticks'
    OR (topic = 'alerts' AND (line ->> '$.alert_type') IS NOT NULL))
)
SELECT CASE topic WHEN 'enriched-ticks' THEN 'fact_tick_events' WHEN 'vwap-ticks' THEN 'fact_vwap' ELSE 'agg_alerts' END AS table_name,
       topic, record_date, CAST(timezone('UTC', rt) AS DATE) AS trade_date, line ->> '$.symbol' AS symbol
FROM ok
"""

REBUILD_MANIFEST_SQL = f"""
WITH acc AS ({ACCEPTED_LINES_SQL})
SELECT topic, record_date, trade_date, symbol, CAST(count(*) AS BIGINT) AS lines FROM acc GROUP BY ALL
"""

CURATED_BUILD_DAY_SQL = f"""
WITH acc AS ({ACCEPTED_LINES_SQL}), day AS (SELECT * FROM acc WHERE record_date = DATE '2026-03-04')
SELECT 'dim_symbols' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM listed_symbols
UNION ALL SELECT table_name, CAST(count(*) AS BIGINT) FROM day GROUP BY table_name
UNION ALL SELECT 'agg_daily_summary', CAST(count(DISTINCT (trade_date, symbol)) AS BIGINT) FROM day
  WHERE table_name = 'fact_tick_events' HAVING count(*) > 0
"""

CURATED_BACKFILL_SQL = f"""
WITH acc AS ({ACCEPTED_LINES_SQL})
SELECT 'dim_symbols' AS table_name, NULL::DATE AS trade_date, CAST(count(*) AS BIGINT) AS row_count FROM listed_symbols
UNION ALL SELECT table_name, trade_date, CAST(count(*) AS BIGINT) FROM acc GROUP BY table_name, trade_date
UNION ALL SELECT 'agg_daily_summary', trade_date, CAST(count(DISTINCT symbol) AS BIGINT) FROM acc
  WHERE table_name = 'fact_tick_events' GROUP BY trade_date
"""

CURATED_CATALOG_SQL = f"""
WITH b AS ({CURATED_BACKFILL_SQL})
SELECT table_name, CAST(sum(row_count) AS BIGINT) AS row_count,
       CASE table_name WHEN 'dim_symbols' THEN '' WHEN 'fact_tick_events' THEN 'trade_date,symbol'
            WHEN 'fact_vwap' THEN 'trade_date,symbol' ELSE 'trade_date' END AS partition_columns
FROM b GROUP BY table_name
"""

DRAIN_THEN_CURATE_SQL = f"""
WITH acc AS ({ACCEPTED_LINES_SQL}),
facts AS (SELECT record_date, count(*) AS n FROM acc WHERE table_name = 'fact_tick_events' GROUP BY record_date),
runs AS (SELECT run_date, bool_or(status = 'COMPLETED') AS built FROM feed_runs GROUP BY run_date)
SELECT r.run_date, r.built, CAST(CASE WHEN r.built THEN coalesce(f.n, 0) ELSE 0 END AS BIGINT) AS fact_rows
FROM runs r LEFT JOIN facts f ON f.record_date = r.run_date
"""
