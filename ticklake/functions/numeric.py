"""Rounding and guarded arithmetic.

All rounding is half up on doubles, ``floor(x * 10^n + 0.5) / 10^n``. Spark's
``round`` and ``bround`` round the decimal expansion instead and disagree with
this on ties such as the mid of two 4-place quotes, so they are not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, places: int) -> Column:
    """Round half up to ``places`` decimals; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    return (F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)).cast("double")


def r4(col: Column | str) -> Column:
    """Round half up to 4 places, the precision of prices."""
    return round_half_up(col, 4)


def r2(col: Column | str) -> Column:
    """Round half up to 2 places, the precision of volume ratios."""
    return round_half_up(col, 2)


def exact_sum_4dp(col: Column | str) -> Column:
    """Order-independent sum of values with at most 4 decimals.

    Summing doubles depends on the order rows arrive in; the decimal sum does
    not, so results agree across partitionings and engines.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(18,4)"))


def exact_mean_4dp(col: Column | str) -> Column:
    """Mean of non-null values with at most 4 decimals, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return (exact_sum_4dp(c).cast("double") / F.count(c)).cast("double")
