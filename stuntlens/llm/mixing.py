"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. As many complete passes over the source as fit into it are
taken whole; the rest is sampled: each document draws an exponential key divided by its quality
weight (Efraimidis and Spirakis), and the documents with the least keys are taken until the
budget is used up.

The order by keys is never sorted as a whole. Keys fall into even ranges of about RANGE_ROWS
documents; the sums of the ranges are added up first, then those of the documents within each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stuntlens.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 1000


@dataclass(frozen=True)
class MixRule:
    """Weights that the sources get in turn, in the order of their names; the percent of all words
    that the mix holds; and how many times a source may be taken at most."""

    weights: tuple[int, ...] = (5, 2, 1)
    percent: int = 150
    most_passes: int = 2
    seed: int = 17


def source_targets(sized: DataFrame, rule: MixRule) -> DataFrame:
    """(source, source_size, documents, target) for each source of sized (source, size).

    Targets are in proportion to the weights, but for sources that would be taken more than
    `most_passes` times: those stop there, and the others share what is left by weight.
    """
    # One row for each source from here on. Sources are capped in the order of cap over weight:
    # `level` is the words for each unit of weight if all sources before are capped.
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, rule.weights))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")).select(
        "*", F.get(weights, (F.row_number().over(named) - 1) % len(rule.weights)).alias("weight"),
        (rule.most_passes * F.col("source_size")).alias("cap"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    levels = sources.select("*", F.row_number().over(order).alias("place"), (
        (F.sum("source_size").over(everything) * rule.percent / 100 - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        / F.sum("weight").over(after)).alias("level"))
    free = F.col("level") * F.col("weight") < F.col("cap")
    level = F.min_by(F.when(free, F.col("level")), F.when(free, F.col("place"))).over(everything)
    return levels.select("source", "source_size", "documents", F.least(
        F.col("cap").cast("double"), F.coalesce(level * F.col("weight"), F.col("cap").cast("double"))).alias("target"))


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, rule: MixRule = MixRule()) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for each row of docs (doc_id, text, source;
    more columns are ignored).

    `size` is the document's number of words (null: 0), `taken` how many words of it the mix
    takes, repeats counted: the last document sampled from a source is taken in part. `quality`
    (doc_id, weight) gives documents a weight above 0; others have 1. A null source is one of
    its own, last in order. Equal keys are ordered by doc_id; reruns give the same mix.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", words.alias("size"))
    if quality is not None:
        sized = sized.join(quality.groupBy("doc_id").agg(F.max("weight").alias("weight")), "doc_id", "left")
    else:
        sized = sized.withColumn("weight", F.lit(1.0))
    # With u even between 0 and 1, -ln(u) / weight is exponential; 1 - u^(1 / weight) has the same
    # order and lies between 0 and 1.
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(rule.seed)), 11) + 0.5) / F.lit(2.0**53)
    sized = stored(sized.withColumn("key", 1 - F.pow(u, 1 / F.coalesce("weight", F.lit(1.0)))).drop("weight"), "document-sizes")
    sources = stored(source_targets(sized, rule).withColumnRenamed("source", "name"), "source-targets")

    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.expr("CAST(round(target) AS BIGINT) DIV source_size")).otherwise(0)
    ranged = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", "key", passes.alias("passes"),
        (budget - passes * F.col("source_size")).alias("rest"),
        F.floor(F.col("key") * F.ceil(F.col("documents") / RANGE_ROWS)).alias("range"))
    totals = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = totals.select(F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("range_size").over(
        Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = F.sum("size").over(Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("size")
    sampled = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before") - F.col("within")))
    return ranged.withColumn("within", within).join(
        before, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("passes") * F.col("size") + sampled).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, quality: DataFrame | None = None, rule: MixRule = MixRule()) -> DataFrame:
    """The mix itself: each document as often as it is taken, with docs' own columns. Texts stay
    whole: one taken in part is in the mix if that is at least half of it."""
    taken = mix_sources(docs, quality, rule).where("size > 0").groupBy("doc_id").agg(
        F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies")).where("copies > 0")
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row")).join(taken, F.col("id") == F.col("doc_id"))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
