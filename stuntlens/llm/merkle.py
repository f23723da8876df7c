"""A Merkle tree over all documents: one root hash that vouches for every text, and for each document
a short proof that it belongs to it.

Each source has a tree of its own, with documents in ascending order of doc_id; the trees' roots are
the leaves of the tree above. A document's place among its source's is the rank of its doc_id in a
bitmap: the ids of 64 neighbouring numbers are the bits of one word, words without ids aren't stored,
and a directory holds how many bits are set before each word. So a place takes one lookup and a count
of bits, and documents are never sorted.

Places then group the nodes of each level: those that share all but the last digit fill the slots of
one array, whose hash is their parent. Only hashes travel, and no array has more than FANOUT slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stuntlens.llm.stored import stored

FANOUT_BITS = 4
FANOUT = 1 << FANOUT_BITS
WORD_BITS = 6  # 64 ids to a word
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts' text, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_of(values: list[Column]) -> Column:
    """The hash of a row: each value as its length in bytes, a colon and its text; a null as a dash."""
    texts = [value.cast("string") for value in values]
    return digest_of(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def running_totals(rows: DataFrame, order: list[str], amount: str) -> DataFrame:
    """rows with `before`: the sum of `amount` over all rows earlier in `order`. Each task adds up one
    range of the order, and only the ranges' totals meet in one."""
    ranged = stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(F.sum(amount).alias("total")).select(
        "range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.withColumn("inside", F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(totals, "range").withColumn(
        "before", F.col("base") + F.col("inside")).drop("range", "base", "inside")


def _places(rows: DataFrame) -> DataFrame:
    """rows (tree, doc_id and more) with `place`, the rank of doc_id among the tree's, and `n`, how many
    different ones the tree has."""
    at = f"CAST(doc_id & {(1 << WORD_BITS) - 1} AS INT)"
    rows = rows.withColumn("word", F.shiftright("doc_id", WORD_BITS))
    words = rows.groupBy("tree", "word").agg(F.bit_or(F.expr(f"shiftleft(1L, {at})")).alias("bits")).withColumn("ids", F.bit_count("bits"))
    directory = stored(running_totals(words, ["tree", "word"], "ids"), "bitmap-words")
    trees = directory.groupBy("tree").agg(F.min("before").alias("start"), F.sum("ids").alias("n"))
    lower = F.bit_count(F.expr(f"bits & ~shiftleft(-1L, {at})"))
    return rows.join(directory.join(trees, "tree"), ["tree", "word"]).withColumn(
        "place", F.col("before") - F.col("start") + lower).drop("word", "bits", "ids", "before", "start")


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The slot arrays (tree, array, n, digests) of each level above nodes (tree, place, n, digest), and
    each tree's root as (tree, digest). A level's only node goes up as it is."""
    levels = []
    slots = F.array(*[F.min(F.when(F.col("slot") == k, F.col("digest"))) for k in range(FANOUT)])
    while True:
        keyed = nodes.select("tree", "n", "digest", F.shiftright("place", FANOUT_BITS).alias("array"),
                             F.col("place").bitwiseAND(F.lit(FANOUT - 1)).alias("slot"))
        levels.append(stored(keyed.groupBy("tree", "array", "n").agg(F.array_compact(slots).alias("digests")), "merkle-level"))
        parent = F.when(F.col("n") == 1, F.get("digests", F.lit(0))).otherwise(digest_of(F.array_join("digests", "")))
        nodes = levels[-1].select("tree", F.col("array").alias("place"), F.ceil(F.col("n") / FANOUT).alias("n"),
                                  parent.alias("digest"))
        if levels[-1].where(F.col("n") > FANOUT).isEmpty():
            return levels, nodes.select("tree", "digest")


def _with_proofs(nodes: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """nodes (tree, place and more) with the columns of their tree in roots (tree, proof and more); their
    own siblings, level by level, come before those in `proof`."""
    at = F.col("place").bitwiseAND(F.lit(FANOUT - 1)).cast("int")
    step = F.struct(F.array_join(F.slice("digests", F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice("digests", at + 2, F.lit(FANOUT)), "").alias("right"))
    proof = F.when(F.col("level_n") == 1, F.col("proof")).otherwise(F.concat(F.array(step), "proof")).alias("proof")
    more = [c for c in roots.columns if c not in ("tree", "proof")]
    above = roots.withColumn("array", F.lit(0).cast("long"))
    for level in levels[:0:-1]:
        arrays = level.withColumnRenamed("n", "level_n").join(above, ["tree", "array"])
        above = arrays.withColumn("k", F.explode(F.sequence(F.lit(0), F.size("digests") - 1))).withColumn(
            "place", F.shiftleft("array", FANOUT_BITS) + F.col("k")).select("tree", F.col("place").alias("array"), *more, proof)
    arrays = levels[0].withColumnRenamed("n", "level_n").join(above, ["tree", "array"])
    return nodes.withColumn("array", F.shiftright("place", FANOUT_BITS)).join(arrays, ["tree", "array"]).select(
        *nodes.columns, *more, proof)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    leaf, proof = (F.col(c) if isinstance(c, str) else c for c in (leaf, proof))
    return F.aggregate(proof, leaf, lambda digest, step: digest_of(step["left"], digest, step["right"]))


def merkle_proofs(docs: DataFrame, presented: Column | str = "text") -> DataFrame:
    """(doc_id, source, leaf, presented_leaf, subroot, root, proof) for each row of docs (doc_id,
    source, lang, n_chars, text; more columns are ignored).

    `leaf` is the row's hash, `subroot` the root of its source's tree and `root` that of all. `proof`
    lists, from the leaf's level to the root's, the joined hashes to the left and right of the row's own.
    `presented_leaf` is the row's hash with the text `presented`, a column of docs: a copy to be checked.

    A null source is one of its own, the first. A doc_id names one leaf of its source: rows that repeat
    it with equal values share that leaf, and of different ones that with the least hash is in the tree,
    so the others don't pass the check. Rows without a doc_id are in no tree: they have no roots and no
    proof.
    """
    text = F.col(presented) if isinstance(presented, str) else presented
    values = [F.col(c) for c in LEAF_COLUMNS]
    hashed = stored(docs.select("doc_id", "source", leaf_of(values).alias("digest"), leaf_of([*values[:-1], text]).alias("claim")),
                    "leaf-hashes")
    named = hashed.where("doc_id IS NOT NULL")
    ranked = running_totals(named.select("source").distinct().withColumn("one", F.lit(1)), ["source"], "one")
    sources = stored(ranked.select(F.col("source").alias("name"), F.col("before").alias("tree")), "sources")
    rows = stored(_places(named.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")), "leaf-places")

    levels, subroots = _levels(rows)
    subroots = stored(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest"), "source-roots")
    subroots = subroots.withColumn("n", F.lit(subroots.count()))
    upper, top = _levels(subroots)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    of_sources = _with_proofs(subroots, upper, top.select("tree", F.col("digest").alias("root"), nothing.alias("proof")))
    proven = _with_proofs(rows, levels, of_sources.select(
        F.col("place").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"))
    columns = ["doc_id", "source", F.col("digest").alias("leaf"), F.col("claim").alias("presented_leaf")]
    return proven.select(*columns, "subroot", "root", "proof").unionByName(
        hashed.where("doc_id IS NULL").select(*columns), allowMissingColumns=True)
