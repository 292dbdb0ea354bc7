"""What a word is, as column expressions: a run of characters other than space, tab, \\n, \\v, \\f and \\r."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def computed_once(value: Column) -> Column:
    """The same value, marked so that the planner computes it in one place.

    Spark moves a filter on a derived column below the projection by copying the column's whole expression into the
    filter. It doesn't copy one that depends on the partition, as this always true condition does.
    """
    return F.when(F.spark_partition_id() >= 0, value)
