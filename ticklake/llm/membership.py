"""Finding the rows of a large table that belong to a set of keys, without shuffling all the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Two to this power bits mark the keys: 4 MB at most to broadcast, however many keys there are.
BITS = 24


def with_possible_members(rows: DataFrame, key: Column, keys: DataFrame, own_key: Column) -> DataFrame:
    """Append ``possible``: false for rows whose key is surely not among ``keys``.

    Every key sets one bit by its hash, and the bits are broadcast as a table of 64-bit words. A few other rows share a
    bit with a key, so a join must follow for the possible ones. The more keys there are, the fewer rows are ruled out.
    """
    place = lambda k: F.pmod(F.xxhash64(k), F.lit(1 << BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_place").bitwiseAND(63).cast("int"))
    word = F.shiftright("_place", 6).alias("_word")
    words = keys.select(place(own_key).alias("_place")).groupBy(word).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.withColumn("_place", place(key)).withColumn("_word", F.shiftright("_place", 6)).join(F.broadcast(words), "_word", "left")
    return marked.withColumn("possible", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).drop("_place", "_word", "_bits")
