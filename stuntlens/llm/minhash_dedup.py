"""Near-duplicate documents by circulant MinHash.

Two permutations of the 32-bit integers give a whole signature: the first scatters a
document's word shingles, the second, shifted by k, gives coordinate k as the least value it
takes on them. Documents that agree on all coordinates of a band are candidates, and a link
needs the exact Jaccard similarity of the full shingle sets.

Documents with equal word sequences are joined first and compared once. Candidates are then
tied to the smallest document of their bucket, which parts them into groups; within a group,
sets are compared in blocks of bounded size, so neither a huge group of copies nor a frequent
passage puts its pairs into rows or into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stuntlens.llm import text_arrays as ta
from stuntlens.llm.blocks import block_pairs, local_roots
from stuntlens.llm.stored import stored
from stuntlens.operators.components import connected_components
from stuntlens.work import ensure_checkpoint_dir

BLOCK_SHINGLES = 2_000_000
MATRIX_CELLS = 4_000_000


@dataclass(frozen=True)
class NearDuplicates:
    """Shingle length in words, least similarity in percent, and the signature's shape.

    A pair at 80 % similarity is missed by all 28 bands of 5 coordinates with a probability of
    about 1 in 70,000.
    """

    words: int = 5
    percent: int = 80
    bands: int = 28
    band_rows: int = 5


def signatures(shingles: list[np.ndarray], bands: int, band_rows: int) -> np.ndarray:
    """One row of band keys for each set; sets must not be empty."""
    places = (np.concatenate(shingles) >> np.uint64(32)).astype(np.uint32)  # the first permutation
    starts = np.cumsum([0, *map(len, shingles[:-1])])
    keys = np.empty((len(shingles), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(shingles), band + 1, np.uint64)
        for row in range(band_rows):
            x = places + np.uint32(band * band_rows + row)  # the shift wraps around at 2^32
            x ^= x >> np.uint32(16)
            x *= np.uint32(0x85EBCA6B)
            x ^= x >> np.uint32(13)
            x *= np.uint32(0xC2B2AE35)
            x ^= x >> np.uint32(16)
            key = ta.mix64(key + np.minimum.reduceat(x, starts))
        keys[:, band] = key
    return keys


def _shingled(batches: Iterator[pa.RecordBatch], words: int):
    for batch, data, offsets in ta.text_slices(batches, "text"):
        data = ta.FOLD_CASE[data]
        starts, before = ta.word_starts(data, offsets)
        hashes = ta.segment_hashes(data, starts)
        yield batch, hashes, before, ta.shingle_hashes(hashes, before, words)


def _sign(rule: NearDuplicates):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes, before, sets in _shingled(batches, rule.words):
            full = [k for k, s in enumerate(sets) if len(s)]
            keys = iter(signatures([sets[k] for k in full], rule.bands, rule.band_rows) if full else ())
            content = [hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None
                       for a, b in zip(before[:-1], before[1:])]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "content": pa.array(content, pa.binary()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "bands": ta.list_column([next(keys).view(np.int64) if len(s) else np.zeros(0, np.int64)
                                         for s in sets], pa.int64()),
            })
    return sign


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _, found in _shingled(batches, words):
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "part": batch.column("part"),
                "n_shingles": pa.array([len(s) for s in found], pa.int64()),
                "shingles": ta.list_column([s.view(np.int64) for s in found], pa.int64()),
            })
    return sets


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of sets has in common."""
    n = len(sets)
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.concatenate([[0], np.cumsum(values[1:] != values[:-1])])
    shared = np.bincount(column)[column] > 1  # an element of one set only adds to no pair
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    width = max(1, MATRIX_CELLS // n)
    counts = np.zeros((n, n), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        has = np.zeros((n, min(width, int(column[-1]) + 1 - low)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        counts += has @ has.T
    return counts


def _compare(percent: int):
    def compare(rows: pa.Table) -> pa.Table:
        ids = rows["doc_id"].to_numpy()
        sets = rows["shingles"].combine_chunks()
        flat, ends = sets.flatten().to_numpy(), np.cumsum([0, *sets.value_lengths().to_numpy()])
        sets = [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]
        sizes, both = np.array([len(s) for s in sets]), shared_counts(sets)
        roots = local_roots(100 * both >= percent * (sizes[:, None] + sizes - both), ids)
        tied = roots != ids
        return pa.table({"a": ids[tied], "b": roots[tied]})
    return compare


def near_duplicate_classes(docs: DataFrame, rule: NearDuplicates = NearDuplicates()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of docs (doc_id, text; more columns
    are ignored).

    component_id is the smallest doc_id that links lead to, and kept marks that document. A
    document without text or words has no shingles and links with nothing. Rows that repeat a
    doc_id with the same text count as copies of it.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select("doc_id", "text")
    signed = docs.mapInArrow(
        _sign(rule), "doc_id long, content binary, n_shingles long, bands array<long>").checkpoint()
    first = signed.where("content IS NOT NULL").groupBy("content").agg(
        F.min("doc_id").alias("same"), F.count("*").alias("copies"))
    copied = first.where("copies > 1").select("content", "same")
    members = signed.select("doc_id", "n_shingles", "content").join(copied, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("same", "doc_id").alias("same"))

    keyed = signed.join(first.select(F.col("same").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", F.explode("bands").alias("band"))
    buckets = keyed.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    near = keyed.join(buckets.where("low < high"), "band").where("doc_id > low").select(
        "doc_id", "low").distinct()
    groups = connected_components(near, "doc_id", "low").select(
        F.col("node").alias("doc_id"), F.col("component").alias("part"))

    sets = docs.join(groups, "doc_id").mapInArrow(
        _sets(rule.words), "doc_id long, part long, n_shingles long, shingles array<long>")
    sets = sets.checkpoint()
    links = block_pairs(sets, ["part"], "doc_id", "n_shingles", BLOCK_SHINGLES).select(
        "part", "block_a", "block_b", "doc_id", "shingles"
    ).groupBy("part", "block_a", "block_b").applyInArrow(_compare(rule.percent), "a long, b long")
    classes = connected_components(links, "a", "b")
    return members.join(classes, F.col("same") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "same").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, rule: NearDuplicates = NearDuplicates()) -> DataFrame:
    """The documents without all but the first of each class, with docs' own columns. Of rows that
    repeat a doc_id with the same text, one stays."""
    ids = stored(near_duplicate_classes(docs, rule).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.every("kept").alias("kept"), F.count("*").alias("rows")).where("NOT kept OR rows > 1"), "repeated-documents")
    repeated = docs.join(ids.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(docs.columns).unionByName(
        repeated.select(docs.columns))
