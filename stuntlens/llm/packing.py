"""Packing tokenized documents into training sequences of one length, in the documents' order.

Where to cut is found by dynamic programming: the cost of a cutting is the padding it needs
plus a penalty for each cut inside a document. Only sentences that no sequence can hold are cut
within. The least cost up to each possible cut comes from a monotone queue of those one sequence
length before it, so the work is linear in the number of possible cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stuntlens.llm.tokenize import END_ID, encoder

STREAM_TOKENS = 1 << 20  # tokens whose cuts are chosen together
BATCH_PIECES = 2000


@dataclass(frozen=True)
class PackingRule:
    """Sequence length in tokens; penalties, in tokens of padding, for a cut between sentences
    and for one within a sentence that is longer than a sequence; and how far apart such cuts may lie."""

    length: int = 2048
    sentence_cut: int = 2
    inner_cut: int = 8
    inner_step: int = 32


def possible_cuts(document_ends: np.ndarray, sentence_ends: np.ndarray, rule: PackingRule
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, and the penalty of each."""
    ends = np.union1d(document_ends, sentence_ends)
    starts = np.append(0, ends[:-1])
    counts = np.where(ends - starts > rule.length, (ends - starts - 1) // rule.inner_step, 0)
    number = np.arange(1, counts.sum() + 1) - np.repeat(np.cumsum(counts) - counts, counts)
    cuts = np.union1d(ends, np.repeat(starts, counts) + number * rule.inner_step)
    penalty = np.full(len(cuts), rule.inner_cut)
    penalty[np.searchsorted(cuts, sentence_ends)] = rule.sentence_cut
    penalty[np.searchsorted(cuts, document_ends)] = 0
    return cuts, penalty


def best_cuts(cuts: np.ndarray, penalty: np.ndarray, length: int) -> list[int]:
    """The cuts of least padding and penalties that part [0, cuts[-1]) into sequences of at most
    `length`; neighbouring cuts must not lie further apart than that."""
    places, came_from = cuts.tolist(), []
    queue = deque([(0, 0, -1)])  # cost so far plus place, place, index
    for k, (place, extra) in enumerate(zip(places, penalty.tolist())):
        while place - queue[0][1] > length:
            queue.popleft()
        least = queue[0]
        came_from.append(least[2])
        value = least[0] + length + extra  # the padding is length - (place - start of the sequence)
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, k))
    chosen, k = [], len(places) - 1
    while k >= 0:
        chosen.append(places[k])
        k = came_from[k]
    return chosen[::-1]


def _sentence_ends(tokenizer) -> np.ndarray:
    """Which token ids end a sentence: those of a full stop, a question or exclamation mark, or a
    line end."""
    ids = range(tokenizer.get_vocab_size())
    return np.array([text.rstrip(" ").endswith((".", "!", "?", "\n"))
                     for text in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)])


class _Stream:
    """The tokens of documents in order, some of them already packed."""

    def __init__(self, ends_sentence: np.ndarray, rule: PackingRule):
        self.rule, self.ends_sentence = rule, ends_sentence
        self.docs: list[tuple[int, int, np.ndarray]] = []  # doc_id, ids packed before, ids
        self.size = 0
        self.sequence = TaskContext.get().partitionId() << 40

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, ids))
        self.size += len(ids)

    def pack(self, last: bool) -> Iterator[dict]:
        """Pieces of all sequences but the last one, which stays for the tokens to come; at the end,
        the rest goes to sequences of powers of two, which need no padding."""
        if not self.docs:
            return
        flat = np.concatenate([ids[done:] for _, done, ids in self.docs])
        doc_ends = np.cumsum([len(ids) - done for _, done, ids in self.docs])
        sentence_ends = np.flatnonzero(self.ends_sentence[np.minimum(flat, len(self.ends_sentence) - 1)]) + 1
        cuts = [0, *best_cuts(*possible_cuts(doc_ends, sentence_ends, self.rule), self.rule.length)]
        rest = cuts[-1] - cuts[-2]
        if not last:
            cuts.pop()
        elif rest < self.rule.length:
            cuts.pop()
            for bit in reversed(range(rest.bit_length())):
                if rest >> bit & 1:
                    cuts.append(cuts[-1] + (1 << bit))
        starts = np.union1d(cuts[:-1], np.concatenate([[0], doc_ends[:-1]]))
        starts = starts[starts < cuts[-1]]
        ends = np.append(starts[1:], cuts[-1])
        sequences = np.searchsorted(cuts, starts, "right") - 1
        owners = np.searchsorted(doc_ends, starts, "right")
        doc_starts = doc_ends - [len(ids) - done for _, done, ids in self.docs]
        for a, b, sequence, owner in zip(starts.tolist(), ends.tolist(), sequences.tolist(), owners.tolist()):
            doc_id, done, ids = self.docs[owner]
            start = done + a - int(doc_starts[owner])
            yield {"doc_id": doc_id, "start": start, "length": b - a,
                   "token_ids": ids[start:start + b - a].tobytes(), "doc_tokens": len(ids),
                   "sequence_id": self.sequence + sequence, "offset": a - cuts[sequence]}
        self.sequence += len(cuts) - 1
        self.size -= cuts[-1]
        left = int(np.searchsorted(doc_ends, cuts[-1], "right"))
        self.docs = self.docs[left:]
        if self.docs:
            doc_id, done, ids = self.docs[0]
            self.docs[0] = (doc_id, done + cuts[-1] - int(doc_starts[left]), ids)


PIECES = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
          "sequence_id long, offset long")
_ARROW = pa.schema([(c.split()[0], pa.binary() if "binary" in c else pa.int64()) for c in PIECES.split(", ")])


def pack_documents(docs: DataFrame, tokenizer: str, rule: PackingRule = PackingRule()) -> DataFrame:
    """Pieces of documents (doc_id, text; more columns are ignored) laid out in sequences.

    Each document is its ids followed by END_ID; a null or empty text is END_ID alone. Every id
    lies in exactly one piece, and each partition of docs is packed for itself, in its order.
    `token_ids` holds little-endian unsigned 32-bit integers, `start` the document's ids before
    the piece, `offset` the piece's place in its sequence. Sequences not of full length are to be
    padded, except where their length is a power of two.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        stream = _Stream(_sentence_ends(encode.tokenizer), rule)
        end = np.array([END_ID], "<u4").tobytes()

        def pieces() -> Iterator[dict]:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    stream.add(doc_id, np.frombuffer(encode.ids(text.as_py()) + end, "<u4"))
                    if stream.size >= STREAM_TOKENS:
                        yield from stream.pack(last=False)
            yield from stream.pack(last=True)

        some: list[dict] = []
        for piece in pieces():
            some.append(piece)
            if len(some) == BATCH_PIECES:
                yield pa.RecordBatch.from_pylist(some, _ARROW)
                some = []
        if some:
            yield pa.RecordBatch.from_pylist(some, _ARROW)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
