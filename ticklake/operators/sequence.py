"""Per-symbol sequential logic that stays parallel when one symbol is hot.

The previous price and the volume average depend on each symbol's rows in
``(event_time, tick_id)`` order. Partitioning by symbol alone would put a hot
symbol, possibly a third of all ticks, into a single task.

So every symbol is cut into ranges of a fixed length, whatever its size:

1. Every row gets ``_pos``, its 0-based rank within its symbol. Ranks are built
   from per-millisecond counts (an aggregate), running sums over those counts
   (per hour, then within the hour) and a row number inside each (symbol,
   millisecond), so no task sorts more than one millisecond of one symbol.
2. ``_pos`` cuts each symbol into ranges of ``range_rows`` rows. The last
   ``warmup`` rows of a range are copied into the next range as warm-up rows.
3. Each range is processed independently: a ``lag`` window for the previous
   price (one warm-up row makes it exact), or an Arrow-batched pandas function
   for the volume average, started from the warm-up rows.

The average decays by 0.9 per row, so a range started ``warmup`` rows early
agrees with the sequential value. The exact job also checks every boundary:
the state reached after a range's warm-up must equal, bit for bit, the state
its predecessor ended with. A range with a mismatch, as after long runs of equal
or zero volumes, is run again from its predecessor's end state, until all agree;
the result is always that of the sequential definition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake import config
from ticklake.session import ensure_checkpoint_dir

ORDER = ("event_time", "tick_id")


def with_positions(
    df: DataFrame,
    *,
    key: str = "symbol",
    order: tuple[str, ...] = ORDER,
) -> DataFrame:
    """Add ``_pos``, the 0-based rank of each row within ``key`` in ``order``.

    The first ``order`` column must be a timestamp. Rows are counted per key and
    millisecond; a running sum over those counts gives each millisecond's first
    rank, and a row number inside the millisecond finishes the rank. The running
    sum is itself split: hours are summed per key (a few rows per key and day),
    and milliseconds are summed within each key and hour, so no window holds
    more than one hour of one key, and a burst only ever groups one millisecond.
    Rows equal in every order column (redelivered copies) get consecutive ranks
    in arbitrary order, which is harmless because they are identical.
    """
    ms = F.floor(F.unix_micros(F.col(order[0])) / F.lit(1000))
    # The key wrapped in a struct compares null to null as equal, so rows with a
    # null key keep their ranks through the join below.
    tagged = df.withColumns({"_kk": F.struct(F.col(key).alias("k")), "_ms": ms})
    counts = (
        tagged.groupBy("_kk", "_ms")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_h", F.floor(F.col("_ms") / F.lit(3_600_000)))
    )
    hours = counts.groupBy("_kk", "_h").agg(F.sum("_n").alias("_hn"))
    earlier_hours = Window.partitionBy("_kk").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    hour_offsets = hours.select("_kk", "_h", F.coalesce(F.sum("_hn").over(earlier_hours), F.lit(0)).alias("_ho"))
    earlier_ms = Window.partitionBy("_kk", "_h").orderBy("_ms").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counts.withColumn("_mo", F.coalesce(F.sum("_n").over(earlier_ms), F.lit(0)))
        .join(hour_offsets, on=["_kk", "_h"])
        .select("_kk", "_ms", (F.col("_ho") + F.col("_mo")).alias("_offset"))
    )
    joined = tagged.join(offsets, on=["_kk", "_ms"])
    in_ms = Window.partitionBy("_kk", "_ms").orderBy(*order)
    return joined.withColumn("_pos", F.col("_offset") + F.row_number().over(in_ms) - 1).drop(
        "_kk", "_ms", "_offset"
    )


def with_ranges(df: DataFrame, *, range_rows: int, warmup: int) -> DataFrame:
    """Add ``_range`` and ``_warm``: rows of each range plus copies of warm-up rows.

    A row whose rank is among the last ``warmup`` of its range appears a second
    time in the next range with ``_warm = true``.
    """
    if range_rows < max(warmup, 1):
        raise ValueError("range_rows must be at least warmup")
    size = F.lit(int(range_rows))
    base = F.floor(F.col("_pos") / size)
    tail = (F.col("_pos") - base * size) >= F.lit(int(range_rows) - int(warmup))
    shifts = F.when(F.lit(warmup > 0) & tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (
        df.withColumn("_base", base)
        .withColumn("_shift", F.explode(shifts))
        .withColumn("_range", F.col("_base") + F.col("_shift"))
        .withColumn("_warm", F.col("_shift") == 1)
        .drop("_base", "_shift")
    )


def previous_value(
    df: DataFrame,
    column: str = "price",
    *,
    key: str = "symbol",
    order: tuple[str, ...] = ORDER,
    alias: str = "prev_price",
    range_rows: int = config.MAX_RANGE_ROWS,
) -> DataFrame:
    """Each row's preceding ``column`` within ``key`` in ``order``; null first.

    Runs entirely in the JVM: a ``lag`` window over each range, which has its
    predecessor's last row as a single warm-up row.
    """
    positioned = with_positions(df, key=key, order=order)
    ranged = with_ranges(positioned, range_rows=range_rows, warmup=1)
    w = Window.partitionBy(key, "_range").orderBy("_pos")
    return (
        ranged.withColumn(alias, F.lag(column).over(w))
        .where(~F.col("_warm"))
        .drop("_pos", "_range", "_warm")
    )


def _averages(volumes: list[float], state: float, alpha: float) -> list[float]:
    """The average each volume is compared with, and last the one stored at the end; nan: none stored yet."""
    seen = []
    for v in volumes:
        a = state if (state == state and state != 0.0) else v
        seen.append(a)
        state = (1.0 - alpha) * a + alpha * v
    return [*seen, state]


def _average_function(volume: str, alpha: float, names: list[str]):
    """Append ``avg_volume`` to rows that arrive range by range in ``_pos`` order, and drop the warm-up rows.

    A range starts from its ``_seed``. Its state is carried from one Arrow batch to the next, so memory holds a batch,
    however long the range is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, last_range, last_pos = math.nan, -1, -1
        for batch in batches:
            if not batch.num_rows:
                continue
            ranges, pos = batch.column("_range").to_numpy(), batch.column("_pos").to_numpy()
            # Within a range the ranks have no gap, and a range of another key starts at a lower rank.
            starts = np.flatnonzero((np.diff(ranges, prepend=last_range) != 0) | (np.diff(pos, prepend=last_pos) != 1)).tolist()
            last_range, last_pos = ranges[-1], pos[-1]
            volumes = batch.column(volume).cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False).tolist()
            seeds = batch.column("_seed").to_numpy(zero_copy_only=False)
            *seen, state = _averages(volumes[: starts[0] if starts else None], state, alpha)
            for start, end in pairwise([*starts, len(volumes)]):
                *more, state = _averages(volumes[start:end], float(seeds[start]), alpha)
                seen += more
            columns = [*(batch.column(n) for n in names), pa.array(seen, pa.float64(), from_pandas=True)]
            live = pc.invert(batch.column("_warm"))
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "avg_volume"]).filter(live)

    return run


def _with_averages(ranged: DataFrame, key: str, volume: str, alpha: float) -> DataFrame:
    """``avg_volume`` of each range's rows, from rows with ``_range``, ``_pos``, ``_warm`` and ``_seed``, partitioned by range."""
    kept = [f for f in ranged.schema.fields if f.name not in ("_warm", "_seed")]
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in kept), T.StructField("avg_volume", T.DoubleType())])
    in_order = ranged.sortWithinPartitions(key, "_range", "_pos")
    return in_order.mapInArrow(_average_function(volume, alpha, [f.name for f in kept]), schema)


def _wrong_starts(scanned: DataFrame, key: str, volume: str, alpha: float, range_rows: int) -> DataFrame:
    """Ranges (``_k``, ``_r``) whose first average doesn't follow from their predecessor's end state, ``_seed``."""
    place = F.col("_pos") % range_rows
    number = F.col(volume).cast("double")
    number = F.when(~F.isnan(number), number)
    stored = F.lit(1.0 - alpha) * F.col("avg_volume") + F.lit(alpha) * number
    edges = scanned.where((place == 0) | (place == range_rows - 1))
    edges = edges.withColumn("_seed", F.lag(stored).over(Window.partitionBy(key).orderBy("_pos")))
    right = F.when(F.col("_seed") != 0, F.col("_seed")).otherwise(number)
    wrong = edges.where((place == 0) & (F.col("_pos") > 0) & ~F.col("avg_volume").eqNullSafe(right))
    return wrong.select(F.col(key).alias("_k"), F.col("_range").alias("_r"), "_seed")


def volume_average(
    ticks: DataFrame,
    *,
    key: str = "symbol",
    price: str = "price",
    volume: str = "volume",
    alpha: float = config.VOLUME_EMA_ALPHA,
    warmup: int = config.EMA_WARMUP_EXACT,
    range_rows: int = config.MAX_RANGE_ROWS,
    order: tuple[str, ...] = ORDER,
    position: str | None = None,
) -> DataFrame:
    """Add ``prev_price`` and ``avg_volume``, the average each row is compared with.

    Per symbol in ``order`` (by default ``(event_time, tick_id)``), across days without reset:
    ``a`` is the stored average, or the row's own volume when none is stored or
    it is 0; the row sees ``a``, then ``(1 - alpha) * a + alpha * volume`` is
    stored. Symbols are cut into ranges of ``range_rows``, each started from
    ``warmup`` earlier rows and run again where that start was not exact, so
    the result equals the sequential recurrence and Python holds no more than an Arrow batch. ``position`` names a column for
    each row's rank within its symbol, from 0.
    """
    ensure_checkpoint_dir(ticks.sparkSession)
    ranged = with_ranges(with_positions(ticks, key=key, order=order), range_rows=range_rows, warmup=warmup)
    before = F.lag(F.col(price).cast("double")).over(Window.partitionBy(key, "_range").orderBy("_pos"))
    ranged = ranged.repartition(key, "_range").withColumns({"prev_price": before, "_seed": F.lit(None).cast("double")})
    scanned = _with_averages(ranged, key, volume, alpha).checkpoint(eager=True)
    while True:
        broken = _wrong_starts(scanned, key, volume, alpha, range_rows).checkpoint(eager=True)
        if broken.isEmpty():
            rows = scanned.drop("_range")
            return rows.withColumnRenamed("_pos", position) if position else rows.drop("_pos")
        same = F.col(key).eqNullSafe(F.col("_k")) & (F.col("_range") == F.col("_r"))
        again = scanned.drop("avg_volume").join(broken, same).drop("_k", "_r").withColumn("_warm", F.lit(False))
        again = _with_averages(again.repartition(key, "_range"), key, volume, alpha)
        scanned = scanned.join(broken, same, "left_anti").unionByName(again).checkpoint(eager=True)


def volume_ratio(avg_volume: str = "avg_volume", volume: str = "volume"):
    """``volume / a`` when ``a > 0``, else 1.0."""
    return F.when(F.col(avg_volume) > 0, F.col(volume) / F.col(avg_volume)).otherwise(F.lit(1.0))


def warmup_checks(ticks: DataFrame, range_rows: int, warmup_rows: int, alpha: float = config.VOLUME_EMA_ALPHA) -> DataFrame:
    """Whether each range of a symbol's ticks could start from an average warmed up on the rows before it.

    ``end_state`` is the unbroken average behind the preceding range, ``start_state`` the one that starts afresh so many
    rows earlier; ``agrees`` compares them bit for bit. A group holds the warm-up rows of one range, never a symbol.
    """
    next_state = lambda seen, volume: F.lit(1.0 - alpha) * seen + F.lit(alpha) * volume
    rows = volume_average(ticks, alpha=alpha, position="pos")
    first, last = F.floor(F.col("pos") / range_rows) + 1, F.floor((F.col("pos") + warmup_rows) / range_rows)
    warms = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    starts = F.when(F.col("pos") % range_rows == 0, F.array(first - 1)).otherwise(F.array().cast("array<bigint>"))
    volume = F.col("volume").cast("double")
    row = F.struct("pos", volume.alias("volume"), next_state(F.col("avg_volume"), volume).alias("state"))
    seen = rows.select("symbol", row.alias("row"), F.explode(F.concat(warms, starts)).alias("range_no"))
    is_start = F.col("row.pos") == F.col("range_no") * range_rows
    ranges = seen.where("range_no > 0").groupBy("symbol", "range_no").agg(
        F.sort_array(F.collect_list(F.when(~is_start, F.col("row")))).alias("before"), F.max(is_start).alias("exists")
    ).where("exists")
    afresh = F.aggregate(
        "before", F.lit(None).cast("double"), lambda s, r: next_state(F.when(s != 0, s).otherwise(r["volume"]), r["volume"])
    )
    states = ranges.select("symbol", "range_no", F.element_at("before", -1)["state"].alias("end_state"), afresh.alias("start_state"))
    return states.withColumn("agrees", F.col("end_state") == F.col("start_state"))
