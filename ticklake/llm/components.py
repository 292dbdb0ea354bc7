"""Connected components of a large graph, and stored intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.session import ensure_checkpoint_dir, run_folder, small_footprint


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a new folder below the shared checkpoint folder and read back.

    Later steps then start from files that every executor reaches, whatever executors are lost.
    """
    path = run_folder(df.sparkSession, name)
    with small_footprint(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every node of the links ``(a, b)``; root is the component's smallest node.

    Alternating star contraction: each pass hangs the neighbours of a node on its smallest neighbour, until every
    component is one star. Passes grow with the logarithm of a component's size, rows stay in proportion to the links,
    and a node with very many links is split by Spark's skew join. Null ends and self links are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    state = lambda e: e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    with small_footprint(links.sparkSession):
        edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
        before, now = None, state(edges)
        while now != before:
            both = edges.union(edges.select("b", "a"))
            low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
            hung = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
            low = hung.groupBy("a").agg(F.min("b").alias("low"))
            edges = (
                hung.join(low, "a")
                .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                .select("e.*").where("a <> b").distinct().checkpoint()
            )
            before, now = now, state(edges)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", "node"))
