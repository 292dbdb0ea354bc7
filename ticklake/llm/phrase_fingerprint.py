"""Fingerprints of whole texts by locally consistent parsing.

A text is cut into phrases where deterministic coin tossing says so: each symbol compares itself with its neighbour, and
cuts depend on a few symbols around them only. Phrases get names from their contents and are parsed again, level by
level. Equal passages therefore get equal phrase names inside, wherever they stand. The fingerprint is the sample of
smallest phrase names; two texts are as alike as their samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.words import let

SAMPLE = 128
#: Names are sampled from this level on; below it, phrases are a few letters long and occur in any text.
LOWEST_LEVEL = 3
STEP = np.uint64(0x9E3779B97F4A7C15)
PLACES = np.array([1, 2, 3], np.uint64) * STEP


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tossed(labels: np.ndarray) -> np.ndarray:
    """One round of coin tossing: the lowest bit in which a label differs from the one before, and its value there."""
    before = labels[:-1]
    differ = labels[1:] ^ before
    place = np.bitwise_count((differ - np.uint8(1)) & ~differ)  # zeros below the lowest bit that is set
    return place * np.uint8(2) + ((labels[1:] >> np.minimum(place, 31).astype(labels.dtype)) & np.uint8(1)).astype(np.uint8)


def _parsed(names: np.ndarray) -> np.ndarray:
    """Names of the phrases of one level: runs become one symbol, then phrases begin where labels are smallest."""
    symbols = names
    changes = names[1:] != names[:-1]
    if not changes.all():
        starts = np.flatnonzero(np.concatenate([[True], changes]))
        lengths = np.diff(np.append(starts, len(names))).astype(np.uint64)
        symbols = names[starts]
        symbols[lengths > 1] = _mixed(symbols[lengths > 1] + lengths[lengths > 1] * STEP)
    if len(symbols) < 3:
        return _mixed(np.add.reduce(_mixed(symbols + PLACES[: len(symbols)]), keepdims=True))
    labels = _tossed(symbols.astype(np.uint32))
    low = (labels[1:-1] < labels[:-2]) & (labels[1:-1] <= labels[2:])
    cuts = np.concatenate([[0], np.flatnonzero(low) + 2])
    # Each symbol counts with its successor, which fixes their order within the phrase.
    pairs = symbols * STEP
    pairs[:-1] ^= symbols[1:] >> np.uint64(7)
    pairs[cuts[1:] - 1] = symbols[cuts[1:] - 1] * STEP
    return _mixed(np.add.reduceat(pairs ^ (pairs >> np.uint64(29)), cuts))


def fingerprint(text: str) -> str:
    """The smallest phrase names of all levels as hexadecimal digits, 8 for each; empty for an empty text."""
    if not text:
        return ""
    names = _mixed(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + STEP)
    found, level = [], 0
    while len(names) > 1:
        names = _parsed(names)
        level += 1
        if level >= LOWEST_LEVEL:
            found.append(names)
    sample = np.unique(np.concatenate([*found, names]) >> np.uint64(32))[:SAMPLE]
    return sample.astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated share of phrases that two texts have in common, from 0 to 1; two empty texts are alike."""
    x, y = ({f[k : k + 8] for k in range(0, len(f), 8)} for f in (a, b))
    union = sorted(x | y)[:SAMPLE]
    return sum(n in x and n in y for n in union) / len(union) if union else 1.0


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Append the fingerprint of each text; null texts count as empty. A column of that name is replaced."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(prints, pa.string())], names=["row", "print"])

    packed = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != name]).alias("row"), F.col(text).alias("text"))
    schema = f"row {packed.schema['row'].dataType.simpleString()}, print string"
    return packed.mapInArrow(run, schema).select("row.*", F.col("print").alias(name))


def with_likeness(docs: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Append the likeness of two fingerprint columns, in built-in functions; null if either is null."""
    names = lambda f: F.regexp_extract_all(F.col(f), F.lit("[0-9a-f]{8}"), F.lit(0))
    share = let(F.struct(names(a).alias("x"), names(b).alias("y")), lambda p: let(
        F.slice(F.sort_array(F.array_union(p["x"], p["y"])), 1, SAMPLE),
        lambda union: F.try_divide(F.size(F.array_intersect(union, F.array_intersect(p["x"], p["y"]))), F.size(union)),
    ))
    return docs.withColumn(name, F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.coalesce(share, F.lit(1.0))))
