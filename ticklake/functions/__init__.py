"""Column expressions shared by the batch and streaming jobs."""

from ticklake.functions.numeric import r2, r4, round_half_up
from ticklake.functions.timefmt import (
    iso_utc_text,
    parse_iso_instant,
    utc_date,
    window_start,
)

__all__ = [
    "iso_utc_text",
    "parse_iso_instant",
    "r2",
    "r4",
    "round_half_up",
    "utc_date",
    "window_start",
]
