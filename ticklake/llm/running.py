"""Running totals over large groups, dealt out so that no task holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 20_000


def with_running_start(rows: DataFrame, group: str, order: Sequence[str], amount: Column, name: str) -> DataFrame:
    """Append ``name``: the sum of ``amount`` over the rows of the same group that come before this one.

    Rows lie in shards by a hash of the ``order`` columns, and by those columns within a shard, so the sequence is a
    fixed shuffle of each group. A shard holds about 20,000 rows; a group of any size is many shards, whose totals
    give each its start. Null groups are one group.
    """
    counts = rows.groupBy(F.col(group).alias("_group")).agg(F.ceil(F.count("*") / SHARD_ROWS).alias("_shards"))
    dealt = rows.join(counts, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
    dealt = dealt.withColumns({"_amount": amount.cast("long"), "_shard": F.pmod(F.xxhash64(*order), "_shards")}).drop("_shards")
    sums = dealt.groupBy(F.col(group).alias("_group"), F.col("_shard").alias("_at")).agg(F.sum("_amount").alias("_sum"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_base", F.coalesce(F.sum("_sum").over(before(Window.partitionBy("_group").orderBy("_at"))), F.lit(0))).drop("_sum")
    within = before(Window.partitionBy(group, "_shard").orderBy(*order))
    started = dealt.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    started = started.join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_shard") == F.col("_at")))
    return started.withColumn(name, F.col("_base") + F.col("_within")).drop("_group", "_at", "_base", "_within", "_amount", "_shard")
