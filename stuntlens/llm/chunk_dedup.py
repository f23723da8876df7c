"""Removal of passages that documents share, by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk starts at each word where the hash of the
bytes before it is lower than at the words around. Chunk borders so depend on nearby content
alone: inserting text moves no border further on. Chunks are then deduplicated by digest across
all documents.

A chunk has about seven words, and short phrases are common property. So chunks are removed only
in runs that can belong to a passage of the least length wanted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stuntlens.llm import text_arrays as ta
from stuntlens.llm.stored import stored

GEAR = np.random.default_rng(5).integers(0, 2**16, 256, dtype=np.uint16)
CHUNKS = "row long, doc_id long, place int, digest_a long, digest_b long, words int"


@dataclass(frozen=True)
class PassageRule:
    """How many words on either side a border's hash is compared with, words that a chunk has at
    most, and the length of the passages to remove: a run of repeated chunks counts if it has at
    least `least_run` words and, together with the chunks beside it, `passage_words`. Borders within
    `reach` words of a passage's ends depend on what lies around it, so as many may be missing."""

    reach: int = 3
    most_words: int = 64
    passage_words: int = 50
    least_run: int = 6


def chunk_starts(data: np.ndarray, offsets: np.ndarray, rule: PassageRule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all texts together: where words start, which of them start a chunk, and the number of
    words before each text."""
    starts, before = ta.word_starts(data, offsets)
    rolling, since = GEAR[data], np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for step in (1, 2, 4, 8):  # the hash of the last 2, 4, 8 and then 16 bytes of the text
        rolling[step:] += (rolling[:-step] << np.uint16(step)) * (since[step:] >= step)
    low = rolling[starts - 1].astype(np.uint32) * np.uint32(0x9E3779B1)
    first_words = before[:-1][before[:-1] < len(starts)]
    low[first_words] = 0  # what lies before them belongs to another text
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    cut = np.ones(len(starts), bool)
    for k in range(1, rule.reach + 1):
        apart = text[k:] != text[:-k]
        cut[k:] &= apart | (low[k:] < low[:-k])
        cut[:-k] &= apart | (low[:-k] <= low[k:])
    cut[first_words] = True
    gaps = np.flatnonzero(cut)
    for a, b in zip(gaps, np.append(gaps[1:], len(starts))):
        if b - a > rule.most_words:
            cut[a:b:rule.most_words] = True
    return starts, np.flatnonzero(cut), before


def _chunked(batches: Iterator[pa.RecordBatch], rule: PassageRule):
    for batch, data, offsets in ta.text_slices(batches, "text"):
        starts, cuts, before = chunk_starts(data, offsets, rule)
        yield batch, data, offsets, starts, cuts, np.searchsorted(cuts, before), len(starts)


def _chunks(rule: PassageRule):
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, _, starts, cuts, first, n in _chunked(batches, rule):
            words = [ta.segment_hashes(data, starts, which) for which in (0, 1)]
            counts, owner = np.diff(first), np.repeat(np.arange(len(batch)), np.diff(first))
            inside = np.arange(n) - np.repeat(cuts, np.diff(np.append(cuts, n)))
            spread = ta.mix64(inside.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
            digests = [ta.mix64(np.add.reduceat(w * spread, cuts)).view(np.int64) if n else np.zeros(0, np.int64) for w in words]
            yield pa.record_batch({
                "row": batch.column("row").take(pa.array(owner)), "doc_id": batch.column("doc_id").take(pa.array(owner)),
                "place": pa.array(np.arange(len(cuts)) - np.repeat(first[:-1], counts), pa.int32()),
                "digest_a": pa.array(digests[0]), "digest_b": pa.array(digests[1]),
                "words": pa.array(np.diff(np.append(cuts, n)), pa.int32())})
    return chunks


def passage_chunks(sizes: np.ndarray, repeated: np.ndarray, rule: PassageRule) -> np.ndarray:
    """Which of a text's chunks lie in runs of repeated ones long enough to be removed."""
    out = np.zeros(len(sizes), bool)
    out[repeated] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[0], out.view(np.int8), [0]])))
    for a, b in zip(edges[::2], edges[1::2]):
        run, around = sizes[a:b].sum(), sizes[max(0, a - 1):b + 1].sum()
        whole = a == 0 and b == len(sizes)
        if not whole and (run < rule.least_run or around < rule.passage_words - rule.reach):
            out[a:b] = False
    return out


def _cut_out(rule: PassageRule):
    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets, starts, cuts, first, n in _chunked(batches, rule):
            sizes, ends = np.diff(np.append(cuts, n)), np.append(starts, len(data))
            texts, removed, spans = [], [], []
            for k, repeated in enumerate(batch.column("repeated").to_pylist()):
                text = data[offsets[k]:offsets[k + 1]].tobytes()
                a, b = first[k], first[k + 1]
                gone = passage_chunks(sizes[a:b], np.array(repeated, int), rule) if repeated else np.zeros(b - a, bool)
                borders = np.append(ends[cuts[a:b]], offsets[k + 1]) - offsets[k]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
                pairs = [(int(borders[x]), int(borders[y])) for x, y in zip(edges[::2], edges[1::2])]
                kept = [text[x:y] for x, y in zip([0, *(y for _, y in pairs)], [*(x for x, _ in pairs), len(text)])]
                texts.append(b"".join(kept).decode("utf-8", "replace") if batch.column("text")[k].is_valid else None)
                removed.append(int(sizes[a:b][gone].sum()))
                spans.append([{"start": x, "end": y} for x, y in pairs])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()),
                "removed_words": pa.array(removed, pa.int64()),
                "removed_spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})
    return cut_out


def remove_shared_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """(doc_id, text, removed_words, removed_spans) for each row of docs (doc_id, text; more columns
    are ignored): the text without passages that stand in a document of a lower doc_id. removed_spans
    are byte positions in the UTF-8 text given.

    Chunks are equal if their words are; blanks between words don't count. What a document repeats
    of itself stays. A copy of an earlier document loses its whole text. A null text stays null.
    """
    numbered = docs.select("doc_id", "text").select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    chunks = numbered.where("text IS NOT NULL").mapInArrow(_chunks(rule), CHUNKS)
    document = F.struct("doc_id", "row")
    firsts = stored(chunks.groupBy("digest_a", "digest_b").agg(
        F.min(document).alias("first"), F.max(document).alias("last")).where("first < last").select(
        "digest_a", "digest_b", F.col("first.row").alias("first_row")), "shared-chunks")
    repeated = chunks.join(firsts, ["digest_a", "digest_b"]).where("row != first_row").groupBy("row").agg(
        F.collect_set("place").alias("repeated"))
    return numbered.join(repeated, "row", "left").select("doc_id", "text", "repeated").mapInArrow(
        _cut_out(rule), "doc_id long, text string, removed_words long, removed_spans array<struct<start:long,end:long>>")
