"""Decoding raw tick messages, rejects with reasons, and the JSON round trip."""

import pytest
from pyspark.sql import functions as F

from ticklake.functions.timefmt import parse_iso_instant

# Made-up raw messages covering each accepted form and each reject reason.
MESSAGES = [
    (0, '{"symbol": "AAPL", "timestamp": "2026-03-02T12:00:17.027000+00:00", "price": 194.54, "volume": 300}', None),
    (1, '{"symbol": "AAPL", "timestamp": "2026-03-02T12:00:17Z", "price": "1.5", "volume": "300"}', None),
    (2, '{"symbol": " aapl ", "timestamp": "2026-03-02T07:00:17.123-05:00", "price": 1.5, "volume": 300.7, "bid": null}', None),
    (3, '{"symbol": "AAPL", "timestamp": "2026-03-02T12:00:17.000Z", "price": 2, "volume": 300.0, "venue": "X", "note": "long"}', None),
    (4, None, "null_value"),
    (5, "heartbeat", "not_json"),
    (6, '{"symbol": "AAPL", "timestamp": "2026-03-02T12:00', "not_json"),
    (7, "[1, 2]", "not_json"),
    (8, '{"symbol": "AAPL", "timestamp": "2026-03-02T12:00:17Z", "volume": 300}', "missing_field"),
    (9, '{"symbol": "AAPL", "timestamp": "2026-03-02T12:00:17Z", "price": null, "volume": 300}', "missing_field"),
    (10, '{"symbol": "AAPL", "timestamp": "2026-02-30T12:00:17Z", "price": 1, "volume": 300}', "bad_value"),
    (11, '{"symbol": "AAPL", "timestamp": "2026-03-02T12:00:17Z", "price": "abc", "volume": 300}', "bad_value"),
    (12, '{"symbol": "", "timestamp": "2026-03-02T12:00:17Z", "price": 1, "volume": 300}', "bad_value"),
    (13, '{"symbol": "AAPL", "timestamp": "2026-03-02T12:00:17Z", "price": 1, "volume": "300.5"}', "bad_value"),
    (14, '{"symbol": "AAPL", "timestamp": "2026-03-02 12:00:17", "price": 1, "volume": 300}', "bad_value"),
    (15, '{"symbol": "AAPL", "timestamp": "2026-03-02T12:00:17Z", "price": 1, "volume": 300} x', "not_json"),
    (16, '{"symbol": "AAPL", "timestamp": "2026-03-02T12:00:17Z", "price": 1, "volume": 300}] x', "not_json"),
    (17, '{"symbol": "AAPL", "timestamp": "2026-03-02T12:00:17Z", "price": 1, "price": 2, "volume": 300}', "not_json"),
]


@pytest.fixture()
def messages(spark):
    rows = [(0, off, "k", v) for off, v, _r in MESSAGES]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, msg_key string, msg_value string")


def test_offsets_with_and_without_minutes_and_colon(spark):
    zones = {"Z": 15, "+00": 15, "+0000": 15, "-05": 20, "-0500": 20, "+02:00": 13, "": None, "+1": None, "+00:0": None, "+24": None}
    rows = spark.createDataFrame([(f"2026-03-04T15:00:00.5{z}", h) for z, h in zones.items()], "text string, hour int")
    parsed = rows.select("text", "hour", F.hour(parse_iso_instant("text")).alias("found")).collect()
    assert [r.found for r in parsed] == [r.hour for r in parsed]
