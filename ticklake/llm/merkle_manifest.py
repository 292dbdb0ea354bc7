"""Merkle manifest of a dataset: one digest for all rows, and for every row the proof that it belongs to it.

Rows become leaves. The leaves of one group, such as a language, form a tree in the order of their ids, and the groups'
roots form one tree more. Every inner node is the digest of up to 8 consecutive nodes.

A node's rank, written in base 8, tells its place on each level. Blocks of 512 consecutive nodes are rolled up at once:
grouping drops the lowest digit three times, and each time nests the nodes below as structs. The row of a block then
holds its whole subtree, and the proofs of its nodes unfold from that row without a join. Blocks are the nodes of the
next round; only their own places above are joined to them, one row for 512 nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.components import stored

FANOUT = 8
#: Levels rolled up at once: a block holds 8 ** 3 nodes.
DIGITS = 3
BLOCK = FANOUT**DIGITS
STEPS = "array<struct<before:string,after:string>>"


def field_text(value: Column) -> Column:
    """A value as unambiguous text: ``-`` for null, else its length in UTF-8 bytes, a colon and the value."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row's fields in the given order."""
    return F.sha2(F.concat(*map(field_text, fields)), 256)


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, from the lowest level up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def ranked(nodes: DataFrame, order: str) -> DataFrame:
    """Nodes ``(tree, n, rank, digest, item)`` with their rank within their tree of ``n`` nodes, by ``order`` and digest.

    Nodes are sorted in ranges over all trees, so a tree that holds most of them is many ranges. The sorted nodes are
    stored: ranks don't change when an executor is lost.
    """
    keys = ("tree", order, "digest")
    lined_up = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    lined_up = stored(lined_up.select("tree", "digest", "item", "at", F.shiftright("at", 33).alias("part")), "leaves")
    parts = lined_up.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return lined_up.join(parts, ["tree", "part"]).select("tree", "n", (F.col("at") + F.col("shift")).alias("rank"), "digest", "item")


def roll_up(nodes: DataFrame) -> DataFrame:
    """Blocks ``(tree, n, rank, digest, below)`` of nodes ``(tree, n, rank, digest, item)``; n stays that of the nodes.

    Once a tree is down to one node, that is its root, and its digest passes on unchanged.
    """
    digits = {f"d{k}": F.shiftright("rank", 3 * k).bitwiseAND(FANOUT - 1) for k in range(DIGITS)}
    level = nodes.withColumns(digits | {"block": F.shiftright("rank", 3 * DIGITS)}).withColumnRenamed("item", "below")
    level = level.repartition("tree", "block")
    for k in range(DIGITS):
        higher = [f"d{j}" for j in range(k + 1, DIGITS)]
        children = F.collect_list(F.struct(F.col(f"d{k}").alias("digit"), "digest", "below"))
        level = level.groupBy("tree", "n", "block", *higher).agg(F.sort_array(children).alias("below"))
        joined = F.sha2(F.array_join("below.digest", ""), 256)
        level = level.withColumn("digest", F.when(F.col("n") > FANOUT**k, joined).otherwise(F.col("below.digest")[0]))
    return level.select("tree", "n", F.col("block").alias("rank"), "digest", "below")


def unfold(blocks: DataFrame) -> DataFrame:
    """The nodes inside blocks: each row's ``below`` is a node's item, and ``proof`` starts with the steps to its block."""
    for k in reversed(range(DIGITS)):
        digests = F.col("below.digest")
        side = lambda start, length: F.array_join(F.slice(digests, start, length), "")
        step = lambda i: F.struct(side(F.lit(1), i).alias("before"), side(i + 2, F.lit(FANOUT)).alias("after"))
        steps = lambda i: F.when(F.col("n") > FANOUT**k, F.concat(F.array(step(i)), F.col("proof"))).otherwise(F.col("proof"))
        nodes = F.transform("below", lambda node, i: F.struct(node["below"].alias("below"), steps(i).alias("proof")))
        blocks = blocks.withColumn("node", F.explode(nodes)).withColumns({"below": F.col("node.below"), "proof": F.col("node.proof")}).drop("node")
    return blocks


def rounds(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, blocks of those blocks and so on, until each tree is one block."""
    blocks = stored(roll_up(nodes), "blocks")
    if blocks.where(F.col("n") > BLOCK).isEmpty():
        return [blocks]
    inner = blocks.select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), "rank", "digest", F.col("rank").alias("item"))
    return [blocks, *rounds(inner)]


def descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Unfold the blocks of all rounds. ``tops`` has one row for each tree: its proof and what else each node gets."""
    places = tops.withColumn("rank", F.lit(0).cast("long"))
    for blocks in reversed(levels):
        places = unfold(blocks.drop("digest").join(places, ["tree", "rank"])).drop("rank", "n").withColumnRenamed("below", "rank")
    return places.withColumnRenamed("rank", "item")


def manifest(rows: DataFrame, columns: Sequence[str], group: str, order: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows ``(*keep, leaf, subroot, root, proof)``, one for each row of the input.

    ``columns`` go into a row's leaf. ``subroot`` is the root of its group's tree, whose leaves ascend by ``order``;
    ``root`` is that of the tree over all groups, ascending with null first. ``proof`` lists, from the leaf up to the
    root, the joined digests of the siblings before and after; both are empty for a node without siblings. Rows with
    equal ``order`` ascend by their leaf, so equal tables have equal roots, whatever the order of their rows. Null is a
    group like any other. An empty table has no rows here.
    """
    leaf = leaf_digest(*map(F.col, columns))
    leaves = rows.select(F.struct(group).alias("tree"), F.col(order).alias("by"), leaf.alias("digest"), F.struct(*keep, leaf.alias("leaf")).alias("item"))
    levels = rounds(ranked(stored(leaves, "digests"), "by"))  # else the sampling of ranges would read all texts once more
    subroots = levels[-1].select("tree", F.col("digest").alias("subroot"))
    groups = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("by"), F.col("subroot").alias("digest"), F.col("tree").alias("item"))
    crown = rounds(ranked(groups, "by"))
    above = descend(crown, crown[-1].select("tree", F.col("digest").alias("root"), F.array().cast(STEPS).alias("proof")))
    tops = subroots.join(above.select(F.col("item").alias("tree"), "root", "proof"), "tree")
    return descend(levels, tops).select("item.*", "subroot", "root", "proof")
