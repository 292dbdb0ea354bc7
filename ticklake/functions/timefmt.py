"""Time parsing, formatting and event-time windows.

Instants are Spark timestamps; the session zone is UTC (see ``session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with a Z or numeric offset; the fraction and the offset's minutes and colon are optional.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)$"

# Output format of instants in JSON records: microseconds and a +00:00 offset.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso_instant(col: Column | str) -> Column:
    """ISO-8601 text with an offset to a timestamp; null when it does not parse.

    Text without an offset is rejected rather than read in a local zone, and an
    impossible date such as February 30 gives null.
    """
    c = _c(col)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(c))


def iso_utc_text(col: Column | str) -> Column:
    """Timestamp to ISO-8601 UTC text with 6 fraction digits and ``+00:00``."""
    return F.date_format(_c(col), ISO_UTC_FORMAT)


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(_c(col))


def window_start(col: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``col``."""
    size = int(seconds) * 1_000_000
    us = F.unix_micros(_c(col))
    return F.timestamp_micros(us - F.pmod(us, F.lit(size)))


def add_seconds(col: Column | str, seconds: int) -> Column:
    """Instant plus a whole number of seconds."""
    return F.timestamp_micros(F.unix_micros(_c(col)) + F.lit(int(seconds) * 1_000_000))
