"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

Sources share a budget by weight; a source that would be used more often than allowed stops there, and its excess goes
to the others. The budget is then dealt out in equal blocks: the next block always goes to the source with the highest
quotient ``target / (2 * blocks so far + 1)``. A source's blocks are apportioned over its shards in the same way. Each
shard lies in a seeded order, and the mix takes its first blocks, going round again where it is used more than once.

Where a shard's selection ends is found on hashes and sizes alone. A small table of these ends then decides on every
document where it lies, so no text is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ticklake.llm.components import stored
from ticklake.llm.running import SHARD_ROWS
from ticklake.llm.words import words_of

BLOCK_WORDS = 64
#: Up to so many sources, the driver plans their quotas; the same plan for more of them is found by sums over a stored table.
DRIVER_SOURCES = 100_000


def share_targets(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float) -> list[float]:
    """Split the budget by weight; a target ends at ``most`` times its size and the others share what is over."""
    targets, open_ = [0.0] * len(sizes), list(range(len(sizes)))
    while open_:
        level = budget / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * level > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * level
        budget -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def apportion(targets: Sequence[float], blocks: int) -> list[int]:
    """Sainte-Laguë: deal out the blocks one by one to the highest quotient ``target / (2 * quota + 1)``.

    Starts from slightly less than each exact share, which the method always reaches, and deals out only the rest.
    """
    total = sum(targets)
    if not total:
        return [0] * len(targets)
    low = max(0.0, 1 - len(targets) / (2 * max(blocks, 1)))
    quotas = [max(0, int(t / total * blocks * low - 0.5)) for t in targets]
    heap = [(-t / (2 * q + 1), i) for i, (t, q) in enumerate(zip(targets, quotas)) if t]
    heapq.heapify(heap)
    for _ in range(blocks - sum(quotas)):
        i = heap[0][1]
        quotas[i] += 1
        heapq.heapreplace(heap, (-targets[i] / (2 * quotas[i] + 1), i))
    return quotas


def mix(
    docs: DataFrame,
    cycle: Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    most: float = 2,
    seed: int = 17,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Append ``size`` (words), ``source_size``, ``target`` and ``taken``, the words of the document that the mix takes.

    Sources in the order of their names, null last, weigh as ``cycle`` repeats; ``budget`` is the mix's share of all
    words. A document is taken whole as often as its shard goes round; one document of each shard may be taken in part,
    with all its copies if its row is repeated. None is taken more than ``most`` times its size. Texts without words have
    size 0. Equal input gives an equal mix, whatever the order of rows.
    """
    sized = docs.withColumns({"size": F.size(words_of(F.col(text))).cast("long"), "_seed": F.xxhash64(F.lit(seed), id_column, text)})
    totals = sized.groupBy(F.col(source).alias("_source")).agg(F.sum("size").alias("n"), F.count("*").alias("rows"))
    few = totals.limit(DRIVER_SOURCES + 1).collect()
    if len(few) > DRIVER_SOURCES:
        plan = _plan_many(totals, cycle, budget, most)
    else:
        plan = F.broadcast(docs.sparkSession.createDataFrame(_plan_few(few, cycle, budget, most), f"_source {docs.schema[source].dataType.simpleString()}, {PLAN}"))

    named = F.col(source).eqNullSafe(F.col("_source"))
    dealt = sized.drop("source_size", "target", "taken").join(plan, named).withColumn("_shard", F.pmod("_seed", "_shards"))
    cuts = _shard_cuts(dealt.select("_k", "_blocks", "_shard", F.struct("_seed", id_column).alias("_at"), "size"), most)
    found = dealt.withColumn("_at", F.struct("_seed", id_column)).join(cuts, ["_k", "_shard"], "left")
    part = F.when(F.col("_at") < F.col("_cut"), F.col("size")).when(F.col("_at") == F.col("_cut"), F.col("_words")).otherwise(0)
    taken = F.coalesce(F.col("_rounds") * F.col("size") + part, F.lit(0)).cast("long")
    return found.withColumn("taken", taken).select(*sized.drop("_seed", "source_size", "target", "taken").columns, "source_size", "target", "taken")


PLAN = "_k long, source_size long, target double, _blocks long, _shards long"


def _plan_few(totals: list[Row], cycle: Sequence[float], budget: float, most: float) -> list[tuple]:
    """Each source's name, rank, size, target, quota in blocks and number of shards, from rows (_source, n, rows)."""
    totals = sorted(totals, key=lambda r: (r["_source"] is None, r["_source"] or ""))
    sizes = [r["n"] for r in totals]
    targets = share_targets(sizes, [cycle[i % len(cycle)] for i in range(len(sizes))], budget * sum(sizes), most)
    quotas = apportion(targets, round(sum(targets) / BLOCK_WORDS))
    return [(r["_source"], k, r["n"], float(targets[k]), quotas[k], -(-r["rows"] // SHARD_ROWS)) for k, r in enumerate(totals)]


def _plan_many(totals: DataFrame, cycle: Sequence[float], budget: float, most: float) -> DataFrame:
    """The plan of ``_plan_few`` for any number of sources; only sums over all of them reach the driver.

    The level up to which sources fill, the lowest quotient that still wins a block, and the last source that wins one at
    just that quotient are each narrowed down by such sums.
    """
    part = F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_at")
    rows = stored(totals.sort(F.col("_source").isNull(), "_source").select("*", *part), "sources")
    counts = {r["_part"]: r["count"] for r in rows.groupBy("_part").count().collect()}  # one row for each partition
    starts = [F.lit(x) for p in sorted(counts) for x in (p, sum(n for q, n in counts.items() if q < p))]
    rows = rows.withColumn("_k", F.create_map(*starts)[F.col("_part")] + F.col("_at"))
    rows = rows.withColumn("_weight", F.array(*[F.lit(float(w)) for w in cycle])[(F.col("_k") % len(cycle)).cast("int")])

    words, level, before = rows.agg(F.sum("n")).first()[0], 0.0, -1.0
    while level != before:
        full = F.col("_weight") * level > most * F.col("n")
        sums = rows.agg(F.sum(F.when(full, F.col("n")).otherwise(0)).alias("full"), F.sum(F.when(~full, F.col("_weight"))).alias("open")).first()
        before = level
        if sums["open"]:
            level = (budget * words - most * sums["full"]) / sums["open"]
    rows = rows.withColumn("target", F.least(most * F.col("n"), F.col("_weight") * level).cast("double"))

    blocks = round(min(budget, most) * words / BLOCK_WORDS)
    quota = F.lit(0)
    if blocks:
        won = lambda quotient: F.greatest(F.lit(0), F.ceil((F.col("target") / quotient - 1) / 2))
        top = rows.agg(F.max("target")).first()[0]
        low, high = _narrow(rows, won, blocks, min(budget, most) * words / (2 * blocks + sum(counts.values()) + 1), top)
        tied = won(low) - won(high)
        rest = blocks - rows.agg(F.sum(won(high))).first()[0]
        last, _ = _narrow(rows, lambda k: F.when(F.col("_k") <= -k, tied).otherwise(0), rest, -sum(counts.values()), 1)
        quota = won(high) + F.when(F.col("_k") <= -last, tied).otherwise(0)
    shards = F.ceil(F.col("rows") / SHARD_ROWS)
    return rows.select("_source", "_k", F.col("n").alias("source_size"), "target", quota.cast("long").alias("_blocks"), shards.cast("long").alias("_shards"))


def _narrow(rows: DataFrame, amount: Callable[[float], Column], wanted: int, low: float, high: float) -> tuple[float, float]:
    """Neighbouring numbers between which the sum of ``amount(number)`` over all rows, which falls, passes below ``wanted``."""
    while tried := sorted({type(low)(low + (high - low) * j / 32) for j in range(1, 32)} - {low, high}):
        sums = rows.agg(*[F.sum(amount(x)).alias(f"sum{j}") for j, x in enumerate(tried)]).first()
        low = max([low, *(x for x, n in zip(tried, sums) if n >= wanted)])
        high = min([high, *(x for x in tried if x > low)])
    return low, high


def _shard_cuts(slim: DataFrame, most: float) -> DataFrame:
    """Rows ``(_k, _shard, _rounds, _cut, _words)``: what each shard gives to the mix.

    A source's blocks are apportioned over its shards by their words. A shard is taken whole so many rounds, then up to
    the document ``_cut`` in seeded order, and of that one so many words.
    """

    def share(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("_shard")
        sizes = shards["n"].to_pylist()
        quotas = [min(q * BLOCK_WORDS, int(most * n)) for q, n in zip(apportion(sizes, shards["_blocks"][0].as_py()), sizes)]
        return shards.select(["_k", "_shard", "n"]).append_column("quota", pa.array(quotas, pa.int64()))

    shards = slim.groupBy("_k", "_blocks", "_shard").agg(F.sum("size").alias("n")).where("n > 0")
    shards = shards.groupBy("_k").applyInArrow(share, "_k long, _shard long, n long, quota long")
    before = Window.partitionBy("_k", "_shard").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    started = slim.where("size > 0").withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    rest = F.col("quota") % F.col("n")
    found = started.join(shards, ["_k", "_shard"]).where((F.col("start") <= rest) & (rest < F.col("start") + F.col("size")))
    return found.select("_k", "_shard", F.floor(F.col("quota") / F.col("n")).alias("_rounds"), F.col("_at").alias("_cut"), (rest - F.col("start")).alias("_words"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to and with its first n words and the white space behind them."""
    starts = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    blank = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(starts, F.lit(1), (n + blank).cast("int")), "")


def taken_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time cut to the words that are taken of it."""
    whole = F.floor(F.col("taken") / F.col("size")).cast("int")
    rest = F.col("taken") % F.col("size")
    copies = F.array_repeat(F.col(text), whole)
    cut = F.when(rest > 0, F.array(first_words(F.col(text), rest))).otherwise(F.array().cast("array<string>"))
    return mixed.where("taken > 0").withColumn(text, F.explode(F.concat(copies, cut)))
