"""Token ids of documents in binary shards with a minimal perfect hash index.

A shard holds, one after the other:
- the ids of its documents in order, as little-endian unsigned integers of 2 or 4 bytes;
- the index: bit arrays of the hash's levels, and for each slot a fingerprint of its key, where
  its ids start and how many there are;
- the documents' keys in order;
- a JSON footer with the places of these arrays, its length in 4 bytes, and the magic bytes.

A key hashes to a bit of the first level; keys that met there go on to the next level, until
each has a bit of its own. A key's slot is the number of bits set before its own, so slots leave
no gaps, and a lookup costs the same whatever the shard holds. Only the index is read for it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stuntlens.llm.remote_files import committed, files_of, one_each, open_input, open_output
from stuntlens.llm.text_arrays import mix64
from stuntlens.llm.tokenize import END_ID, encoder

MAGIC = b"IDSHARD1"
SHARD_BYTES = 256 << 20
BATCH_BYTES = 8 << 20
WRITE_BYTES = 1 << 20
BATCH_KEYS = 16_384
BITS_PER_KEY = 2
RANK_BITS = 512


def _level_bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    shift = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    return (mix64(keys + shift) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps n distinct 64-bit keys to the slots 0 to n-1; other keys to any slot or to -1."""

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        words = np.unpackbits(bits, bitorder="little").reshape(-1, RANK_BITS)
        self.before = np.cumsum(np.append(0, words.sum(1, dtype=np.int64)))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = -(-len(keys) * BITS_PER_KEY // RANK_BITS) * RANK_BITS
            places = _level_bits(keys, len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[places]]
        bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        return cls(sizes, np.packbits(bits, bitorder="little"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        start = 0
        for level, size in enumerate(self.sizes):
            open_ = np.flatnonzero(found < 0)
            bit = start + _level_bits(keys[open_], level, size)
            is_set = self.bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
            found[open_[is_set]] = self._rank(bit[is_set])
            start += size
        return found

    def _rank(self, bit: np.ndarray) -> np.ndarray:
        block = bit // RANK_BITS
        width = RANK_BITS // 8
        words = self.bits[block[:, None] * width + np.arange(width)] if len(bit) else np.zeros((0, width), np.uint8)
        inside = np.unpackbits(words, axis=1, bitorder="little")
        return self.before[block] + (inside * (np.arange(RANK_BITS) < (bit % RANK_BITS)[:, None])).sum(1)


class _ShardWriter:
    def __init__(self, folder: str, width: int):
        self.path, self.file = open_output(folder, ".ids")
        self.width, self.keys, self.counts, self.bytes = width, [], [], 0
        self.waiting: list[np.ndarray] = []
        self.written = 0

    def add(self, key: int, ids: np.ndarray) -> None:
        self.keys.append(key)
        self.counts.append(len(ids))
        self.bytes += len(ids) * self.width
        self.waiting.append(ids)
        if self.bytes - self.written >= WRITE_BYTES:
            self._write()

    def _write(self) -> None:
        if self.waiting:
            ids = np.concatenate(self.waiting)
            if len(ids) and int(ids.max()) >> 8 * self.width:
                raise ValueError(f"id {ids.max()} needs more than {self.width} bytes")
            self.file.write(ids.astype(f"<u{self.width}").tobytes())
        self.waiting, self.written = [], self.bytes

    def close(self) -> dict:
        self._write()
        keys, counts = np.array(self.keys, np.int64), np.array(self.counts, np.int64)
        starts = np.cumsum(counts) - counts
        distinct, first = np.unique(keys, return_index=True)  # a repeated key leads to its first document
        hashing = PerfectHash.build(distinct.view(np.uint64))
        order = first[np.argsort(hashing.slots(distinct.view(np.uint64)))]
        arrays = {
            "bits": hashing.bits, "fingerprints": fingerprints(keys[order]),
            "starts": starts[order], "counts": counts[order], "keys": keys, "lengths": counts,
        }
        footer, place = {"width": self.width, "ids": int(counts.sum()), "sizes": hashing.sizes, "arrays": {}}, self.bytes
        for name, array in arrays.items():
            self.file.write(array.tobytes())
            footer["arrays"][name] = [place, len(array), array.dtype.str]
            place += array.nbytes
        text = json.dumps(footer).encode()
        self.file.write(text + len(text).to_bytes(4, "little") + MAGIC)
        self.file.close()
        return {"path": self.path, "first_key": self.keys[0], "last_key": self.keys[-1],
                "documents": len(keys), "ids": footer["ids"], "bytes": place}


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys.view(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype("<u4")


class TokenShard:
    """A shard opened for reading; nothing but its index is held in memory."""

    def __init__(self, path: str):
        self.file = open_input(path)
        size = self.file.size()
        tail = self.file.read_at(12, size - 12)
        if tail[4:] != MAGIC:
            raise ValueError(f"{path} isn't a token shard")
        length = int.from_bytes(tail[:4], "little")
        self.footer = json.loads(self.file.read_at(length, size - 12 - length))
        self.width = self.footer["width"]
        self.hashing = PerfectHash(self.footer["sizes"], self.array("bits"))
        self.fingerprints, self.starts, self.counts = map(self.array, ("fingerprints", "starts", "counts"))

    def array(self, name: str) -> np.ndarray:
        place, length, kind = self.footer["arrays"][name]
        return np.frombuffer(self.file.read_at(length * np.dtype(kind).itemsize, place), kind)

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each key start in the shard and how many there are; -1 for keys that it
        doesn't hold (one in 4 billion of them passes as held)."""
        slots = self.hashing.slots(keys.view(np.uint64))
        held = slots >= 0
        held[held] = self.fingerprints[slots[held]] == fingerprints(keys[held])
        return np.where(held, self.starts[slots], -1), np.where(held, self.counts[slots], -1)

    def ids(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(count * self.width, start * self.width), f"<u{self.width}").astype("<u4")

    def get(self, key: int) -> np.ndarray | None:
        """The ids of one document, or None."""
        start, count = (int(x[0]) for x in self.locate(np.array([key], np.int64)))
        return None if start < 0 else self.ids(start, count)


FILES = "path string, first_key long, last_key long, documents long, ids long, bytes long"


def write_token_shards(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Write docs (doc_id, text; more columns are ignored) in ascending order of doc_id, each as
    its ids and END_ID, and return a row for each shard. A null text is END_ID alone."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(tokenizer), None
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 else 4
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                shard = shard or _ShardWriter(folder, width)
                shard.add(doc_id, np.frombuffer(encode.ids(text.as_py()) + end, "<u4"))
                if shard.bytes >= SHARD_BYTES:
                    yield pa.RecordBatch.from_pylist([shard.close()])
                    shard = None
        if shard:
            yield pa.RecordBatch.from_pylist([shard.close()])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return committed(ordered.mapInArrow(write, FILES), folder)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
            shard = TokenShard(path)
            keys, lengths = shard.array("keys"), shard.array("lengths")
            starts = np.cumsum(lengths) - lengths
            repeated = np.append(False, keys[1:] == keys[:-1])  # the index leads to a key's first document
            a = 0
            while a < len(keys):
                b = max(a + 1, int(np.searchsorted(starts, starts[a] + BATCH_BYTES // 4)))
                b = min(b, a + BATCH_KEYS)
                places, counts = shard.locate(keys[a:b])
                places = np.where(repeated[a:b], starts[a:b], places)
                counts = np.where(repeated[a:b], lengths[a:b], counts)
                if places.min() < 0:
                    raise ValueError(f"the index of {path} lacks documents that the shard holds")
                low = int(places.min())
                flat = shard.ids(low, int((places + counts).max()) - low)
                yield pa.record_batch({
                    "doc_id": pa.array(keys[a:b]), "start": pa.array(places + before), "n_tokens": pa.array(counts),
                    "token_ids": pa.array([flat[x:x + n].tobytes() for x, n in zip(places - low, counts)], pa.binary())})
                a = b


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids) of every document in a folder's shards. `start` counts
    the ids of all documents before it in all shards; token_ids are little-endian unsigned 32-bit
    integers."""
    before = F.sum("ids").over(Window.orderBy("first_key", "path").rowsBetween(Window.unboundedPreceding, -1))
    files = files_of(spark, folder).select("path", F.coalesce(before, F.lit(0)).alias("before"))
    return one_each(files).mapInArrow(_read, "doc_id long, start long, n_tokens long, token_ids binary")


def ids_of(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, from the index of the one shard whose range holds it, or None."""
    for row in files_of(spark, folder).where(F.lit(doc_id).between(F.col("first_key"), F.col("last_key"))).collect():
        found = TokenShard(row.path).get(doc_id)
        if found is not None:
            return found
    return None
