"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stuntlens.work import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to its smallest neighbour (itself included)."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("hub"), F.least("a", "low").alias("low"))
    return (both.where("b > a").join(least, F.col("a") == F.col("hub"))
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them; edges have a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "hub")
    tied = edges.join(least, F.col("a") == F.col("hub")).where("b > low").select(
        F.col("b").alias("a"), F.col("low").alias("b"))
    return tied.unionByName(least.select(F.col("hub").alias("a"), F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of an edge with two different ends; component is the
    smallest node reachable. Rows with a null end are ignored.

    Alternates large-star and small-star steps, which need a number of rounds that grows with
    the logarithm of the graph's size, not with the length of its chains. Each round is
    checkpointed, and the loop ends when a round leaves the edges as they were.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    now = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    before = None
    while True:
        now = _small_star(now if before is None else _large_star(now)).checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
