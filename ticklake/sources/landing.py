"""The landing zone: JSON records of the derived streams under ``<topic>/date=YYYY-MM-DD/``.

Jobs work on a frame of landed lines, ``file_path, line_no, topic,
record_date, line``, which ``read_landed_lines`` builds from the folders (or
any stored copy provides). Each topic has a declared record schema; unknown
fields are discarded and times stay text until a job parses them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake import config
from ticklake.functions.jsontext import is_json_object
from ticklake.functions.timefmt import parse_iso_instant, utc_date
from ticklake.sources import warehouse

S, D, L = T.StringType(), T.DoubleType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


ENRICHED_SCHEMA = _schema(
    ("symbol", S), ("timestamp", S), ("price", D), ("volume", L), ("bid", D), ("ask", D),
    ("spread", D), ("source", S), ("mid_price", D), ("spread_bps", D), ("record_type", S),
    ("ingested_at", S),
)
VWAP_SCHEMA = _schema(
    ("symbol", S), ("window_start", S), ("window_end", S), ("vwap", D), ("high", D), ("low", D),
    ("total_volume", L), ("tick_count", L), ("record_type", S), ("timestamp", S),
)
ALERT_SCHEMA = _schema(
    ("alert_type", S), ("symbol", S), ("timestamp", S), ("severity", S), ("pct_change", D),
    ("prev_price", D), ("curr_price", D), ("curr_volume", L), ("avg_volume", D),
    ("volume_ratio", D), ("threshold", D),
)
RECORD_SCHEMAS = {
    config.ENRICHED_TOPIC: ENRICHED_SCHEMA,
    config.VWAP_TOPIC: VWAP_SCHEMA,
    config.ALERTS_TOPIC: ALERT_SCHEMA,
}
# Fields a landed record needs to be accepted, per topic.
REQUIRED_FIELDS = {
    config.ENRICHED_TOPIC: ("symbol", "timestamp", "price", "volume"),
    config.VWAP_TOPIC: ("symbol", "timestamp"),
    config.ALERTS_TOPIC: ("alert_type", "symbol", "timestamp"),
}
LINE_COLUMNS = ("file_path", "line_no", "topic", "record_date", "line")

# Optional fields of enriched records landed by the raw-topic stream: the message's
# Kafka position, which orders ticks that share an event time.
ORDER_FIELDS = (("kafka_partition", T.IntegerType()), ("kafka_offset", L))


def parse_records(lines: DataFrame, topic: str) -> DataFrame:
    """Lines of one topic that are JSON objects, with the record's declared fields.

    Adds ``record_time`` (the parsed ``timestamp``) and ``reject_reason``:
    null when every required field is present and the time parses.
    """
    schema = RECORD_SCHEMAS[topic]
    if topic == config.ENRICHED_TOPIC:
        schema = T.StructType(schema.fields + [T.StructField(n, t) for n, t in ORDER_FIELDS])
    rec = F.from_json(F.col("line"), schema)
    objs = lines.where((F.col("topic") == topic) & is_json_object(F.col("line")))
    parsed = objs.select(*[c for c in LINE_COLUMNS if c in lines.columns], rec.alias("_r")).select(
        *[c for c in LINE_COLUMNS if c in lines.columns], "_r.*"
    )
    record_time = parse_iso_instant("timestamp")
    missing = None
    for f in REQUIRED_FIELDS[topic]:
        cond = F.col(f).isNull()
        missing = cond if missing is None else (missing | cond)
    reason = F.when(missing, F.lit("missing_field")).when(record_time.isNull(), F.lit("bad_value"))
    return parsed.withColumns({"record_time": record_time, "reject_reason": reason})


def accepted_records(lines: DataFrame, topic: str) -> DataFrame:
    """Records of ``topic`` a curated build accepts, with ``trade_date`` of their time."""
    parsed = parse_records(lines, topic)
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_lines(lines: DataFrame, parsed: dict[str, DataFrame] | None = None) -> DataFrame:
    """Lines a curated build sets aside, with the reason.

    ``parsed`` may hold ``parse_records`` of ``lines`` per topic, to reuse.
    """
    out = None
    for topic in config.DERIVED_TOPICS:
        records = parsed[topic] if parsed else parse_records(lines, topic)
        parsed_rejects = records.where(F.col("reject_reason").isNotNull())
        part = parsed_rejects.select(*LINE_COLUMNS, F.col("reject_reason").alias("reason"))
        out = part if out is None else out.unionByName(part)
    not_json = lines.where(~is_json_object(F.col("line"))).select(*LINE_COLUMNS, F.lit("not_json").alias("reason"))
    return out.unionByName(not_json)


def day_scan(lines: DataFrame, topic: str, day: str) -> DataFrame:
    """One date of one topic: every JSON-object line with its declared fields, as landed."""
    schema = RECORD_SCHEMAS[topic]
    picked = lines.where((F.col("topic") == topic) & (F.col("record_date") == F.lit(day).cast("date")))
    return _records(picked, schema, "file_path", "line_no")


def _records(lines: DataFrame, schema: T.StructType, *keep: str) -> DataFrame:
    """Every line that is a JSON object with its declared fields; a field of another type is null."""
    objs = lines.where(is_json_object(F.col("line")))
    return objs.select(*keep, F.from_json("line", schema).alias("_r")).select(*keep, "_r.*")


def _folder_text(spark: SparkSession, path: str) -> DataFrame | None:
    """Lines of a landed folder, or None when it does not exist; any other failure is raised."""
    try:
        return spark.read.text(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in (exc.getCondition() or ""):
            return None
        raise


def read_landed_lines(
    spark: SparkSession, root: str, days: Iterable[dt.date] | None = None, topics: Sequence[str] = config.DERIVED_TOPICS
) -> DataFrame:
    """Landed files below ``root`` as lines with their folder date and line number, of all days or the given ones.

    Only the folders of those days are read. Where a stream landed the files, its commit log tells which count. Line
    numbers follow the read order of each file.
    """
    out = spark.createDataFrame([], "file_path string, line_no int, topic string, record_date date, line string")
    for topic in topics:
        raw = _folder_text(spark, f"{root.rstrip('/')}/{topic}")
        if raw is None:
            continue
        if days is not None:
            raw = raw.where(F.col("date").isin(list(days)))
        out = out.unionByName(_numbered_lines(raw, topic))
    return out


def _numbered_lines(raw: DataFrame, topic: str) -> DataFrame:
    lines = raw.select(
        F.col("value").alias("line"), F.to_date("date").alias("record_date"), F.lit(topic).alias("topic"),
        F.col("_metadata.file_path").alias("file_path"), F.monotonically_increasing_id().alias("_seq"),
    )
    number = F.row_number().over(Window.partitionBy("file_path").orderBy("_seq"))
    return lines.withColumn("line_no", number).drop("_seq")


def read_unread_lines(spark: SparkSession, root: str, seen: DataFrame, topics: Sequence[str] = config.DERIVED_TOPICS) -> DataFrame:
    """Lines of the landed files that ``seen (file_path)`` doesn't list; no other file is opened.

    Folders are listed by Spark's executors; only the paths of new files come to the driver, which plans their scan.
    """
    out = spark.createDataFrame([], "file_path string, line_no int, topic string, record_date date, line string")
    for topic in topics:
        folder = f"{root.rstrip('/')}/{topic}"
        if not warehouse.folder_exists(spark, folder):
            continue
        files = spark.read.format("binaryFile").load(folder).select(F.col("_metadata.file_path").alias("file_path"))
        new = [r["file_path"] for r in files.join(seen, "file_path", "left_anti").collect()]
        if new:
            out = out.unionByName(_numbered_lines(spark.read.option("basePath", folder).text(new), topic))
    return out


def read_landed_day(spark: SparkSession, root: str, topic: str, day: str) -> DataFrame:
    """One landed folder with the topic's declared schema, one row for each line that is a JSON object.

    A folder that does not exist gives an empty table of that schema; any other
    failure, such as an unreadable file, is raised.
    """
    schema = RECORD_SCHEMAS[topic]
    text = _folder_text(spark, f"{root.rstrip('/')}/{topic}/date={day}")
    if text is None:
        return spark.createDataFrame([], schema)
    return _records(text.select(F.col("value").alias("line")), schema)


def record_day(topic: Column) -> Column:
    """UTC date of a landed record's own time: window start for VWAP records, else its timestamp."""
    ts_text = F.when(
        topic == F.lit(config.VWAP_TOPIC), F.get_json_object(F.col("line"), "$.window_start")
    ).otherwise(F.get_json_object(F.col("line"), "$.timestamp"))
    return utc_date(parse_iso_instant(ts_text))
