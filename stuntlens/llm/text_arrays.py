"""Whole columns of text as numpy arrays: bytes, words and their hashes, without a Python
loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE_BYTES = (0x20, *range(0x09, 0x0E))  # what parts words: the ASCII blanks
SLICE_BYTES = 1 << 18  # text handled at a time, so that temporary arrays stay small

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACE_BYTES)] = True
FOLD_CASE = np.arange(256, dtype=np.uint8)
FOLD_CASE[65:91] += 32  # A-Z to a-z

_RANDOM = np.random.default_rng(20240229)
BYTE_CODES = _RANDOM.integers(1, 2**63, (2, 256), dtype=np.uint64) | np.uint64(1)
PLACE_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that scatters them evenly."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column and the offsets of each; a null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch in slices of about `size` bytes of text, at least one text in each."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(text))
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield (batch.slice(start, end - start), data[offsets[start]:offsets[end]],
                   offsets[start:end + 1] - offsets[start])
            start = end


def segment_hashes(data: np.ndarray, starts: np.ndarray, which: int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next; blanks at a segment's end and
    between its words count only by the places they take."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    codes = BYTE_CODES[which].copy()
    codes[list(SPACE_BYTES)] = 0
    lengths = np.diff(starts, append=len(data))
    powers = np.full(int(lengths.max()), PLACE_BASES[which])
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    values = codes[data[starts[0]:]]
    values *= powers[np.arange(len(values)) - np.repeat(starts - starts[0], lengths)]
    return mix64(np.add.reduceat(values, starts - starts[0]))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and how many words lie before each text and the end."""
    solid = ~IS_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    begin = offsets[:-1][offsets[:-1] < len(data)]
    first[begin] = solid[begin]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, before: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `size` words. A text with fewer words
    has one for the whole; one without words has none."""
    factors = mix64(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(factors[:len(words)]):
        runs[:len(words) - k] += words[k:] * factor
    runs = mix64(runs)
    out = []
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            whole = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix64(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def list_column(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column from one array for each row."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, type=kind))
