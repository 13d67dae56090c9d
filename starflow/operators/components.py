"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.sources import storage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the node's least one, itself included."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its lesser neighbours to the least of them. Edges lead from the
    greater to the lesser end."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    lesser = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lesser.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Every node that isn't the least of its component, as ``node``, with that least
    one as ``component``. Nodes may be of any type that sorts; repeated edges and
    loops change nothing, and an edge with a NULL end is no edge.

    Large and small stars take turns until no edge changes, which takes about as many
    turns as the logarithm of the longest path. Each turn is stored, so a lost executor
    repeats one turn only, and no node's neighbours are ever collected.
    """
    spark = edges.sparkSession
    ends = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("_a"), F.col(b).alias("_b"))
    now = ends.where("_a <> _b").select("a", "b").distinct()
    before, seen = None, None
    while True:
        path = storage.new_run_dir(spark, "components")
        now.write.parquet(path)
        now = spark.read.schema(now.schema).parquet(path)
        # Two different edge sets agree in number and in the sum of their hashes by
        # a chance of one in 2**64.
        mark = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if before:
            storage.remove_own_output(spark, before)
        if mark == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, seen = path, mark
        now = _small_star(_large_star(now))
