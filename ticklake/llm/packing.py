"""Packing documents into training sequences of fixed length by best-two-fit.

Only lengths decide how documents pack, and there are no more of them than a sequence has tokens. So the plan is made
on the counts of lengths: a sequence is filled with the longest pieces that fit, then its shortest piece makes way for
two pieces that fill the widened gap more tightly. The same filling repeats as often as the counts allow. The plan's
size depends on the sequence length alone; each piece finds its place by its length and its rank among equals.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.components import stored
from ticklake.llm.running import with_running_start
from ticklake.llm.slices import in_slices
from ticklake.llm.tokens import encoder, vocabulary_path

SEQUENCE_TOKENS = 2048
END = b"\0\0\0\0"


def pieces(docs: DataFrame, capacity: int, vocabulary: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (id, piece, start, length, ids_crc32): each text's ids and a closing 0, cut only where longer than a sequence.

    Pieces of a cut document are full sequences but for the first, which takes what is over.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            row, numbers = [], []
            for k, value in enumerate(batch.column("text")):
                ids = encoder(vocabulary).encode(value.as_py() or "") + END
                total = len(ids) // 4
                ends = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    row.append(k)
                    numbers.append((piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
            columns = np.array(numbers, "i8").reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row, pa.int64())), pa.array(columns[0].astype("i4")), *map(pa.array, columns[1:])],
                names=["id", "piece", "start", "length", "ids_crc32"],
            )

    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Fillings as (repeats, lengths), which together use every length as often as counted."""
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    sizes = np.arange(capacity + 1)
    plan = []
    while left.any():
        free, filling, gap = left.copy(), [], capacity
        while (fits := np.flatnonzero(free[: gap + 1])).size:
            filling.append(int(fits[-1]))
            free[fits[-1]] -= 1
            gap -= int(fits[-1])
        if gap and len(filling) > 1:
            shortest = filling[-1]
            room = gap + shortest
            longest = np.maximum.accumulate(np.where(free > 0, sizes, 0))  # the longest free length up to each size
            first = np.flatnonzero(free[: room + 1])
            second = longest[room - first]
            sums = np.where((second > 0) & ((second != first) | (free[first] > 1)), first + second, 0)
            if sums.size and sums.max() > shortest:
                best = int(sums.argmax())
                filling[-1:] = [int(first[best]), int(second[best])]
        used = np.bincount(filling, minlength=capacity + 1)
        repeats = int((left[used > 0] // used[used > 0]).min())
        left -= repeats * used
        plan.append((repeats, filling))
    return plan


def pack(cut: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to stored pieces; each sequence is filled without gaps from 0.

    Every piece is placed once. Equal pieces, as of repeated rows, get places of their own.
    """
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}  # capacity rows at most
    slots, ranks, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for repeats, filling in plan_sequences(counts, capacity):
        offset = 0
        for length in filling:
            slots.append((length, ranks[length], sequence, offset))
            ranks[length] += repeats
            offset += length
        sequence += repeats
    table = np.array(sorted(slots), "i8").reshape(-1, 4)
    key = lambda length, rank: (length.astype("i8") << 48) | rank
    kept = cut.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = table[np.searchsorted(key(table[:, 0], table[:, 1]), key(length, rank), "right") - 1]
            columns = {n: batch.column(n) for n in kept}
            yield pa.RecordBatch.from_pydict(columns | {"sequence_id": pa.array(slot[:, 2] + rank - slot[:, 1]), "offset": pa.array(slot[:, 3])})

    ranked = with_running_start(cut, "length", ["id", "piece", "ids_crc32"], F.lit(1), "rank")
    schema = ", ".join(f"{n} {t}" for n, t in cut.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenise, cut and pack all documents; one row for each piece, with its place.

    Null and empty texts are the closing 0 alone. ``vocabulary`` is a tokenizer file that every executor can read.
    """
    cut = stored(pieces(docs, capacity, vocabulary or vocabulary_path(), id_column, text), "pieces")
    return pack(cut, capacity).withColumnRenamed("id", id_column)
