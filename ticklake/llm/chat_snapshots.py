"""Logged conversations collapsed to the longest snapshot of each, then rendered as chat text.

Chat services log the whole conversation again after every turn. A hash rolls over the turns of each conversation; one
whose final hash is also a hash part way through a longer conversation is an earlier snapshot of it and is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written, and what follows it.
OPENING, CLOSING = "<|{role}|>\n", "\n"


def _prefixes(turns: Column) -> Column:
    """Pairs of hashes after the first turn, the first two turns and so on."""
    start = F.array(F.struct(F.lit(0).cast("long").alias("x"), F.lit(1).cast("long").alias("y")))
    step = lambda seen, t: F.concat(seen, F.array(F.struct(
        F.xxhash64(F.element_at(seen, -1)["x"], t["x"]).alias("x"), F.xxhash64(F.element_at(seen, -1)["y"], t["y"], F.lit(7)).alias("y")
    )))
    return F.slice(F.aggregate(turns, start, step), F.lit(2), F.size(turns))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, n_turns) of the conversations that no other one continues.

    Input rows are (conv_id, turn, role, text); turns follow their number and repeated rows count once. Of equal
    conversations the smallest id stays. A null role or text equals only null. Rows without an id are left out.
    """
    part = lambda c: F.struct(F.col(c).isNull(), F.col(c))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(part("role"), part("text")).alias("x"), F.xxhash64(F.lit(3), part("text"), part("role")).alias("y")
    ).distinct()
    listed = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "x", "y"))).alias("turns"))
    rolled = listed.select("conv_id", F.size("turns").alias("n_turns"), _prefixes(F.col("turns")).alias("hashes"))
    whole = rolled.groupBy("n_turns", F.element_at("hashes", -1).alias("hash")).agg(F.min("conv_id").alias("conv_id"))
    inner = rolled.select(F.posexplode(F.slice("hashes", F.lit(1), F.col("n_turns") - 1)).alias("at", "hash"))
    inner = inner.select((F.col("at") + 1).alias("n_turns"), "hash").distinct()
    return whole.join(inner, ["n_turns", "hash"], "left_anti").select("conv_id", "n_turns")


def render_maximal(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, n_turns, text): every maximal conversation as one text, each turn behind its role."""
    role = F.coalesce("role", F.lit("unknown"))
    before, after = OPENING.split("{role}")
    written = F.concat(F.lit(before), role, F.lit(after), F.coalesce("text", F.lit("")), F.lit(CLOSING))
    kept = turns.select("conv_id", "turn", "role", "text").join(maximal_conversations(turns), "conv_id").distinct()
    shown = kept.groupBy("conv_id", "n_turns").agg(F.sort_array(F.collect_list(F.struct("turn", written.alias("written")))).alias("all"))
    return shown.select("conv_id", "n_turns", F.array_join("all.written", "").alias("text"))
