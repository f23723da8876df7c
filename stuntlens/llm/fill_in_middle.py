"""Fill-in-the-middle training texts: documents cut at line ends into prefix, middle and suffix,
and written in another order between markers, so that a model learns to fill a gap.

The line ends of many texts lie in one learned index. Straight pieces fitted to them predict where
the k-th line end is, to within MOST_ERROR bytes, and one stored byte for each line end corrects
the prediction. So any cut is found from its number alone, in the same time in a text of any
length, and the index takes about a byte for each line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stuntlens.llm.text_arrays import text_slices

MOST_ERROR = 127
SLICE_BYTES = 1 << 20  # texts indexed together
LINE_END = 10


@dataclass(frozen=True)
class MiddleRule:
    """How many of 100 documents are rearranged, and how many of 100 of these start with the suffix;
    the markers before prefix, suffix and middle; and the seed of the draws."""

    percent: int = 100
    suffix_first_percent: int = 50
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    seed: int = 7


class RankIndex:
    """The value of each rank in a sorted array, by straight pieces and stored differences."""

    def __init__(self, first: np.ndarray, base: np.ndarray, slope: np.ndarray, differences: np.ndarray):
        self.first, self.base, self.slope, self.differences = first, base, slope, differences

    @classmethod
    def fit(cls, values: np.ndarray) -> RankIndex:
        """Pieces run through their first and last value; those that miss a value between them by
        more than MOST_ERROR are halved until none does."""
        differences = np.zeros(len(values), np.int8)
        first, size = np.array([0]), np.array([len(values)])
        found = []
        while len(first):
            base = values[first]
            slope = (values[first + size - 1] - base) / np.maximum(size - 1, 1)
            starts = np.cumsum(size) - size
            step = np.arange(size.sum()) - np.repeat(starts, size)
            places = np.repeat(first, size) + step
            off = values[places] - cls._predicted(np.repeat(base, size), np.repeat(slope, size), step)
            good = np.maximum.reduceat(np.abs(off), starts) <= MOST_ERROR
            inside = np.repeat(good, size)
            differences[places[inside]] = off[inside]
            found.append((first[good], base[good], slope[good]))
            first, size = first[~good], size[~good]
            half = size // 2
            first, size = np.concatenate([first, first + half]), np.concatenate([half, size - half])
        first, base, slope = map(np.concatenate, zip(*found))
        order = np.argsort(first)
        return cls(first[order], base[order], slope[order], differences)

    @staticmethod
    def _predicted(base: np.ndarray, slope: np.ndarray, step: np.ndarray) -> np.ndarray:
        return base + np.rint(slope * step).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        piece = np.searchsorted(self.first, ranks, "right") - 1
        return self._predicted(self.base[piece], self.slope[piece], ranks - self.first[piece]) + self.differences[ranks]


def _draws(doc_ids: list, seed: int) -> np.ndarray:
    """Four even 32-bit draws for each document."""
    digests = (hashlib.sha256(f"{seed}:{'' if d is None else d}".encode()).digest()[:16] for d in doc_ids)
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def _rearrange(rule: MiddleRule):
    marks = prefix, suffix, middle = [m.encode() for m in (rule.prefix, rule.suffix, rule.middle)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text", SLICE_BYTES):
            ends = data == LINE_END
            ends[offsets[1:][np.diff(offsets) > 0] - 1] = True  # a text's last line may lack its line end
            index = RankIndex.fit(np.append(0, np.flatnonzero(ends) + 1))
            before = np.append(0, np.cumsum(ends))[offsets]  # line ends before each text: the rank of its start
            lines = np.diff(before)
            draws = _draws(batch.column("doc_id").to_pylist(), rule.seed)
            cuts = np.sort(draws[:, :2] % (lines + 1)[:, None], axis=1)
            a, b = (index[before[:-1] + cut] for cut in cuts.T)
            characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))

            raw, texts, forms = data.tobytes(), [], []
            rows = zip(offsets[:-1].tolist(), a.tolist(), b.tolist(), offsets[1:].tolist(), draws[:, 2:].tolist())
            for start, low, high, end, (whether, order) in rows:
                text = raw[start:end]
                if not text or whether % 100 >= rule.percent or any(mark in text for mark in marks):
                    forms.append("plain")
                    texts.append(text)
                elif order % 100 < rule.suffix_first_percent:
                    forms.append("spm")
                    texts.append(b"".join([suffix, raw[high:end], prefix, raw[start:low], middle, raw[low:high]]))
                else:
                    forms.append("psm")
                    texts.append(b"".join([prefix, raw[start:low], suffix, raw[high:end], middle, raw[low:high]]))
            plain = np.array(forms) == "plain"
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "lines": pa.array(lines), "form": pa.array(forms, pa.string()),
                "prefix_chars": pa.array(characters[a] - characters[offsets[:-1]], mask=plain),
                "middle_chars": pa.array(characters[b] - characters[a], mask=plain),
                "text": pa.array(texts, pa.binary()).view(pa.string())})
    return rearrange


def fill_in_middle(docs: DataFrame, rule: MiddleRule = MiddleRule()) -> DataFrame:
    """(doc_id, lines, form, prefix_chars, middle_chars, text) for each row of docs (doc_id, text;
    more columns are ignored).

    `lines` counts the text's lines, each with its line end; cuts lie between lines, or before the
    first or after the last. `form` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or
    plain: a text left as it is, because it is empty, holds a marker or wasn't drawn. Plain texts have
    no lengths in characters. A null text counts as empty. Draws depend on doc_id alone, so rows that
    repeat one are cut alike.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _rearrange(rule), "doc_id long, lines long, form string, prefix_chars long, middle_chars long, text string")


def original_text(text: Column | str, form: Column | str, rule: MiddleRule = MiddleRule()) -> Column:
    """The text that fill_in_middle() rearranged."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))

    def between(mark: str, next_mark: str) -> Column:
        return F.split_part(F.split_part(text, F.lit(mark), F.lit(2)), F.lit(next_mark), F.lit(1))

    middle = F.split_part(text, F.lit(rule.middle), F.lit(2))
    return (F.when(form == "psm", F.concat(between(rule.prefix, rule.suffix), middle, between(rule.suffix, rule.middle)))
            .when(form == "spm", F.concat(between(rule.prefix, rule.middle), middle, between(rule.suffix, rule.prefix)))
            .otherwise(text))
