"""Set-similarity join of documents on word shingles, by an R-tree over count vectors.

Each document is the set of its distinct five-word shingles. Two documents link when the Jaccard similarity of their
sets reaches a threshold; the join returns the connected components of those links.

1. Equal sets are one node, so exact copies cost nothing further.
2. Shingle hashes fall into groups; how many fall into each makes the set a point. Two sets share at most the sum of the
   smaller counts over all groups, which bounds their similarity from above. Longer sets have more groups.
3. Points meet in blocks, one for each of a set's 24 smallest shingle hashes. Two sets of similarity s share none of
   those with a chance below ``(1 - s) ** 24``: under 4e-15 at 0.75, the order of a hash collision.
4. In a block, an R-tree over the points finds the pairs whose bound reaches the threshold. A bitmap of each set, eight
   times as fine as its groups, then rules out most pairs below it. Large blocks are dealt out as tiles of bounded size.
5. Surviving pairs are verified on the whole sets.

Quick passes come first: they take one partner for each point, and compare a chunk of a large block with itself and its
neighbours only. That connects large groups of copies with about one pair for each copy. The last pass compares all
chunks of the blocks that still hold several components, and takes every surviving pair between two of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.components import connected_components, stored
from ticklake.llm.membership import with_possible_members
from ticklake.llm.slices import in_slices
from ticklake.llm.words import ASCII_UPPER, let, words_of

GROUPS = 128
BLOCK_KEYS = 24
TILE_ROWS = 4096
LEAF = 32
#: Block keys used by each pass, and whether it is a quick one.
PASSES = ((4, True), (BLOCK_KEYS, True), (BLOCK_KEYS, False))


def shingles(text: Column, width: int = 5) -> Column:
    """Distinct hashed shingles of ``width`` words, A-Z lower-cased; a shorter text is one shingle, a blank one none."""
    words = words_of(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))
    long = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
    short = lambda w: F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
    return F.array_distinct(let(words, lambda w: F.when(F.size(w) >= width, long(w)).otherwise(short(w))))


def group_count(size: int) -> int:
    """Groups for a set of that size, so that they hold 4 shingles at most on average."""
    groups = GROUPS
    while size > 4 * groups:
        groups *= 4
    return groups


def bitmap(hashes: np.ndarray, groups: int) -> bytes:
    """A bit for each eighth of a group: whether any of the hashes falls there."""
    bits = np.zeros(8 * groups, bool)
    bits[hashes & (8 * groups - 1)] = True
    return np.packbits(bits).tobytes()


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set: its size, a digest, its block keys, its counts by group and its bitmap."""
    for batch in in_slices(batches):
        sets = batch.column(1)
        flat, ends = sets.flatten().to_numpy(zero_copy_only=False), sets.offsets.to_numpy()
        ends = ends - ends[0]
        rows = []
        for start, end in zip(ends[:-1], ends[1:]):
            s = np.sort(flat[start:end])
            groups = group_count(len(s))
            # One byte each: hashes spread evenly, so no group comes near 255.
            counts = np.bincount(s & (groups - 1), minlength=groups).astype("u1")
            rows.append((len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), s[:BLOCK_KEYS], counts.tobytes(), bitmap(s, groups)))
        size, node, keys, counts, bits = zip(*rows) if rows else ((), (), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size, pa.int64()), pa.array(node, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(counts, pa.binary()), pa.array(bits, pa.binary())],
            names=["key", "size", "node", "keys", "counts", "bits"],
        )


class CountTree:
    """R-tree over count vectors: leaves of points of similar size, boxed by their largest counts."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        narrow = len(sizes) and sizes.max() < 2**15  # then no sum of counts leaves 16 bits
        self.points, self.sizes = points[self.order].astype("i2" if narrow else "i4"), sizes[self.order]
        self.by_group = np.ascontiguousarray(self.points.T)
        starts = np.arange(0, len(sizes), LEAF)
        self.leaves = [np.arange(k, min(k + LEAF, len(sizes))) for k in starts]
        self.boxes = np.maximum.reduceat(self.points, starts) if len(sizes) else self.points
        self.least, self.most = self.sizes[starts], self.sizes[[x[-1] for x in self.leaves]]

    def near(self, other: CountTree, k: int, percent: int) -> np.ndarray:
        """Points in the leaves that may hold a partner for a point of the other tree's leaf k."""
        fits = (100 * self.most >= percent * other.least[k]) & (100 * other.most[k] >= percent * self.least)
        shared = np.minimum(self.boxes, other.boxes[k]).sum(1, dtype=np.int64)
        fits &= (100 + percent) * shared >= percent * (self.least + other.least[k])
        return np.concatenate([np.array([], int), *(self.leaves[x] for x in np.flatnonzero(fits))])

    def pairs(self, other: CountTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each leaf of ``other``: its point indices, indices here, and a matrix of bounds (0: below the threshold)."""
        for k, own in enumerate(other.leaves):
            found = self.near(other, k, percent)
            if not len(found):
                continue
            counts = self.by_group[:, found]
            shared = np.stack([np.minimum(counts, p[:, None]).sum(0, dtype=counts.dtype) for p in other.points[own]]).astype(np.int64)
            total = other.sizes[own][:, None] + self.sizes[found][None, :]
            bound = np.where((100 + percent) * shared >= percent * total, shared / np.maximum(total - shared, 1), 0.0)
            yield other.order[own], self.order[found], bound


class Bitmaps:
    """Bitmaps of sets, folded to one width in bytes, and how many shingles of each set share a bit with another one."""

    def __init__(self, stored: list[bytes], sizes: np.ndarray, width: int):
        fold = lambda bits: np.bitwise_or.reduce(np.frombuffer(bits, "u8").reshape(-1, width // 8))
        self.bits = np.array([fold(bits) for bits in stored], "u8").reshape(-1, width // 8)
        self.sizes, self.spare = sizes, sizes - np.bitwise_count(self.bits).sum(1, dtype=np.int64)

    def lower(self, bound: np.ndarray, i: np.ndarray, other: Bitmaps, j: np.ndarray, percent: int) -> None:
        """Lower the matrix of bounds between sets i and the other's sets j to what their bits allow (0: below the threshold).

        A bit that only one of two sets has stands for a shingle that the other one lacks.
        """
        for row, k in zip(bound, i):
            near = np.flatnonzero(row)
            to = j[near]
            shared = np.bitwise_count(self.bits[k] & other.bits[to]).sum(1, dtype=np.int64) + np.minimum(self.spare[k], other.spare[to])
            total = self.sizes[k] + other.sizes[to]
            row[near] = np.where((100 + percent) * shared >= percent * total, np.minimum(row[near], shared / np.maximum(total - shared, 1)), 0.0)


def _near_pairs(
    counts: list[bytes], sizes: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int, bits: list[bytes] | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Indices of right points, of left points, and their bounds. Two points are compared by the groups of the smaller one.

    Bitmaps, if given, sharpen the bounds.
    """
    groups = np.array([len(c) for c in counts])
    for width in np.unique(groups):
        x, y = left[groups[left] >= width], right[groups[right] >= width]
        fold = lambda stored: np.frombuffer(stored, "u1").reshape(-1, width).sum(0, dtype="i4")
        folded = lambda which: np.array([fold(counts[k]) for k in which], "i4").reshape(-1, width)
        tree, other = CountTree(folded(x), sizes[x]), CountTree(folded(y), sizes[y])
        if bits is not None:
            marks, other_marks = (Bitmaps([bits[k] for k in which], sizes[which], int(width)) for which in (x, y))
        for i, j, bound in tree.pairs(other, percent):
            if bits is not None:
                other_marks.lower(bound, i, marks, j, percent)
            i, j = y[i], x[j]
            finer = (groups[i] > width)[:, None] & (groups[j] > width)[None, :]
            yield i, j, np.where(finer, 0.0, bound)


def _search(percent: int, quick: bool):
    """Candidate pairs of one tile between different components: each point's best partner, or all of them."""

    def search(tile: pa.Table) -> pa.Table:
        sizes, side, rank, part = (tile[c].to_numpy() for c in ("size", "side", "rank", "part"))
        left, right = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
        out = [(np.array([], int), np.array([], int), np.array([], float))]
        for i, j, bound in _near_pairs(tile["counts"].to_pylist(), sizes, left, right, percent, tile["bits"].to_pylist()):
            bound = np.where(part[i][:, None] == part[j][None, :], 0.0, bound)
            if not quick and not side.any():  # one chunk with itself: each pair once
                bound = np.where(rank[j][None, :] < rank[i][:, None], bound, 0.0)
            if quick:
                # A partner further back first: chains of copies then hang on few points.
                bound = np.where((rank[j][None, :] < rank[i][:, None]) & (bound > 0), bound + 2, bound)
                x, y = np.arange(len(i)), bound.argmax(1)
                x, y = x[bound[x, y] > 0], y[bound[x, y] > 0]
            else:
                x, y = np.nonzero(bound)
            out.append((i[x], j[y], bound[x, y]))
        x, y, bound = (np.concatenate(c) for c in zip(*out))
        pa.default_memory_pool().release_unused()  # workers live on beside the JVM
        return pa.table({"a": tile["node"].take(pa.array(x)), "b": tile["node"].take(pa.array(y)), "bound": bound})

    return search


def _shared_keys(nodes: DataFrame) -> DataFrame:
    """Rows ``(node, place, block)``: the block keys that several sets have, with their place among the set's keys.

    Most shingles occur in one text only, so few keys remain.
    """
    keys = nodes.select("node", F.posexplode("keys").alias("place", "block"))
    shared = keys.groupBy("block").agg(F.count("*").alias("n")).where("n > 1").select("block")
    return keys.join(shared, "block", "left_semi").select("node", "place", "block")


def _tiles(entries: DataFrame, quick: bool) -> DataFrame:
    """Rows ``(tile, side, node, part)`` of entries ``(node, part, block)``: blocks in which several components meet.

    Blocks with the same members are searched once. The members of a large block are dealt out over chunks. A quick pass
    compares each chunk with itself and the next one, the exact one every two chunks. ``side`` tells the chunk, 0 where a
    tile compares one chunk with itself.
    """
    members = [F.bit_xor(F.xxhash64(F.lit(seed), "node")).alias(f"m{seed}") for seed in (1, 2)]
    blocks = entries.groupBy("block").agg(F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high"), *members)
    blocks = blocks.where("low <> high").groupBy("n", "m1", "m2").agg(F.min("block").alias("block"))
    chunks = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    dealt = entries.join(blocks.select("block", chunks.alias("chunks")), "block").withColumn("own", F.pmod(F.hash("node"), "chunks"))
    beside = F.array_distinct(F.transform(F.array(F.lit(0), F.lit(1), F.lit(-1)), lambda k: F.pmod(F.col("own") + k, "chunks")))
    other = beside if quick else F.sequence(F.lit(0), F.col("chunks") - 1)
    dealt = dealt.select("block", "node", "part", "own", F.explode(other).alias("other"))
    tile = F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other"))
    return dealt.select(tile.alias("tile"), F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "node", "part")


def similar_components(docs: DataFrame, percent: int = 75, width: int = 5, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``(id, n_shingles, component_id)``, one for each document.

    Two documents link when ``100 * |A & B| >= percent * |A | B|`` over their shingle sets. ``component_id`` is the
    smallest id reachable by links, the document's own included. Blank and null texts have no shingles and stay alone;
    rows with a null id get their component's smallest id, or null when alone. Repeated rows come out repeated.
    """
    spark = docs.sparkSession
    texts = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text)).alias("mark")).alias("key"), F.col(text).alias("text"))
    key_type = texts.schema["key"].dataType.simpleString()
    hashed = texts.select("key", shingles(F.col("text"), width).alias("shingles"))
    points = stored(hashed.mapInArrow(_points, f"key {key_type}, size long, node binary, keys array<long>, counts binary, bits binary"), "points")

    sets = points.where("size > 0")
    first_ids = sets.groupBy("node").agg(F.min("key.id").alias("first_id"))
    nodes = sets.select("node", "size", "keys", "counts", "bits").dropDuplicates(["node"])
    nodes = stored(nodes.withColumn("rank", F.xxhash64("node")), "nodes")
    shared_keys = stored(_shared_keys(nodes), "keys")
    points_of = nodes.join(shared_keys.select("node").distinct(), "node", "left_semi").select("node", "rank", "size", "counts", "bits")
    points_of = stored(points_of, "sharing")

    parts = links = checked = full = None
    for keys, quick in PASSES:
        entries = shared_keys.where(F.col("place") < keys)
        if parts is not None:
            entries = entries.join(parts, "node", "left")
        root = F.col("node") if parts is None else F.coalesce("root", "node")
        tiles = _tiles(entries.select("node", F.xxhash64(root).alias("part"), "block"), quick)
        pairs = tiles.join(points_of, "node").groupBy("tile").applyInArrow(_search(percent, quick), "a binary, b binary, bound double")
        if quick:
            pairs = pairs.groupBy("a").agg(F.max_by("b", F.struct("bound", "b")).alias("b"))
        pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        if checked is not None:
            pairs = pairs.join(checked, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        if full is not None:
            ends = ends.join(full.select("node"), "node", "left_anti")
        if full is None or not ends.isEmpty():
            wanted = points.join(ends, "node", "left_semi").groupBy("node").agg(F.min("key").alias("one"))
            same = F.col("key.id").eqNullSafe(F.col("one.id")) & (F.col("key.mark") == F.col("one.mark"))
            possible = with_possible_members(texts, F.col("key"), wanted, F.col("one")).where("possible")
            found = possible.join(wanted, same).dropDuplicates(["node"])
            found = stored(found.select("node", shingles(F.col("text"), width).alias("shingles")), "sets")
            full = found if full is None else full.union(found)
        shared = F.size(F.array_intersect("x.shingles", "y.shingles"))
        verified = (
            pairs.join(full.alias("x"), F.col("a") == F.col("x.node")).join(full.alias("y"), F.col("b") == F.col("y.node"))
            .where((100 + percent) * shared >= percent * (F.size("x.shingles") + F.size("y.shingles"))).select("a", "b")
        )
        links = stored(verified if links is None else links.union(verified), "links")
        checked = pairs if checked is None else checked.union(pairs)
        parts = stored(connected_components(links).select(F.col("node"), "root"), "parts")

    smallest = first_ids.join(parts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = smallest.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = smallest.join(lowest, "root").select("node", "component_id")
    return points.join(component, "node", "left").select(
        F.col("key.id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key.id").alias("component_id")
    )


def one_of_each(docs: DataFrame, percent: int = 75, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of each component, the one with the smallest id stays.

    Rows without an id stay, and so do repeated rows of an id that stays.
    """
    copies = similar_components(docs, percent, id_column=id_column, text=text).where(F.col(id_column) > F.col("component_id"))
    copies = stored(copies.select(id_column), "copies")
    sifted = with_possible_members(docs, F.col(id_column), copies, F.col(id_column))
    others = sifted.where("possible").join(copies, id_column, "left_anti")
    return sifted.where("NOT possible").select(docs.columns).union(others.select(docs.columns))
