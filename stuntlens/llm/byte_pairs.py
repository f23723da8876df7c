"""Byte-level byte-pair encoding by a file of ranks, and back.

Texts are split into pre-tokens by a pattern. Most of these are tokens themselves: a minimal
perfect hash leads from a pre-token to the only token that it can be, with one comparison. The
others start as single bytes, linked in a row; a heap of neighbours that form a token gives the pair
of the lowest rank to join next, so a pre-token of any length takes n log n steps.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

from stuntlens.llm.text_arrays import list_column, text_slices
from stuntlens.llm.token_shards import PerfectHash

# What the vocabulary's tokens were learnt from: contractions, words, numbers, other signs, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANK_AFTER_WORD = regex.compile(r"(?<=\S)\s")  # no pre-token reaches across such a place
PART = 1 << 20  # characters split at a time
HELD = 1 << 24  # characters of known pre-tokens
BATCH_ROWS = 500


class BytePairs:
    """A vocabulary of byte strings, in which each single byte is a token, and their ranks as ids."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.split = ranks, regex.compile(split)
        tokens = sorted(ranks, key=ranks.get)
        ids = np.array([ranks[t] for t in tokens], np.int64)
        keys = self._keys(tokens)
        self.hashing = PerfectHash.build(keys)
        order = np.argsort(self.hashing.slots(keys))
        self.slot_tokens, self.slot_ids = [tokens[k] for k in order], ids[order].tolist()
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.tokens = {rank: token for token, rank in ranks.items()}

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        """Ranks from lines of a token in Base64 and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    @staticmethod
    def _keys(tokens: list[bytes]) -> np.ndarray:
        return np.array([xxhash.xxh3_64_intdigest(t) for t in tokens], np.uint64)

    def whole(self, pieces: list[bytes]) -> list[int | None]:
        """The ids of those pieces that are tokens."""
        slots = self.hashing.slots(self._keys(pieces)).tolist()
        return [self.slot_ids[slot] if slot >= 0 and self.slot_tokens[slot] == piece else None
                for slot, piece in zip(slots, pieces)]

    def joined(self, piece: bytes) -> list[int]:
        """The ids of a piece from its single bytes, joined pair by pair, the lowest rank first and of
        equal ones the leftmost."""
        rank_of, size = self.ranks.get, len(piece)
        ends = list(range(1, size + 1))  # of the part that starts here; 0 once it is joined to another
        before = list(range(-1, size))
        pairs = [(rank, k) for k in range(size - 1) if (rank := rank_of(piece[k:k + 2])) is not None]
        heapify(pairs)
        while pairs:
            rank, left = heappop(pairs)
            right = ends[left]
            if not right or right == size:
                continue  # the part has been joined to another since
            end = ends[right]
            if rank_of(piece[left:end]) != rank:
                continue  # one of the two has grown since
            ends[left], ends[right], before[end] = end, 0, left
            if end < size and (rank := rank_of(piece[left:ends[end]])) is not None:
                heappush(pairs, (rank, left))
            if left and (rank := rank_of(piece[before[left]:end])) is not None:
                heappush(pairs, (rank, before[left]))
        ids, start = [], 0
        while start < size:
            end = ends[start]
            ids.append(self.ranks[piece[start:end]])
            start = end
        return ids

    def _learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self.known]
        if self.held > HELD and new:
            self.known.clear()
            self.held, new = 0, list(pieces)
        raw = [p.encode() for p in new]
        for text, piece, token in zip(new, raw, self.whole(raw)):
            self.known[text] = array("i", self.joined(piece) if token is None else (token,)).tobytes()
            self.held += len(text)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text. Each distinct pre-token is looked up once until there are too many."""
        found: list[list[bytes]] = [[] for _ in texts]
        for group in _groups(texts):
            split = [self.split.findall(part) for _, part in group]
            self._learn(set().union(*split))
            for (row, _), pieces in zip(group, split):
                found[row].append(b"".join(map(self.known.__getitem__, pieces)))
        return [np.frombuffer(b"".join(parts), "<i4") for parts in found]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for; an id that isn't in the vocabulary raises a KeyError."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _groups(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
    """(row, part) of all texts in order, in groups of about PART characters; longer texts are parted."""
    group, size = [], 0
    for row, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            cut = BLANK_AFTER_WORD.search(text, start + PART) if len(text) - start > PART else None
            end = cut.start() if cut else len(text)
            group.append((row, text[start:end]))
            size, start = size + end - start, end
            if size >= PART:
                yield group
                group, size = [], 0
    if group:
        yield group


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """This process's vocabulary of a file; Spark reuses its workers for many tasks."""
    return BytePairs.from_file(path)


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, token_ids) for each row of docs (doc_id, text; more columns are ignored), by the ranks
    in a file. A null or empty text has no ids. Nothing in a text counts as a special token."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks)
        for batch, _, _ in text_slices(batches, "text", PART):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "token_ids": list_column(
                pairs.encode(batch.column("text").to_pylist()), pa.int32())})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, token_ids, content) for each row of encoded (doc_id, token_ids; more columns are
    ignored): the bytes that the ids stand for, which are valid text where the ids are those of a whole
    text. Null ids count as none. Ids that the vocabulary lacks raise an error."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks)
        for whole in batches:
            for start in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                lists = batch.column("token_ids")
                ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
                ids = np.split(lists.flatten().to_numpy(), ends[:-1])
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "token_ids": lists,
                                       "content": pa.array(map(pairs.decode, ids), pa.binary())})

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids array<int>, content binary")
