"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound into one vector
by multiplying its letters' vectors, each rotated by its place; a text's vector bundles (adds)
those of all its runs, and a language's prototype bundles the unit vectors of its texts. A text
gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
SYMBOLS = 128  # 0 is any run of other characters; letters beyond a-z share the rest
SLICE_CHARS = 1 << 18
UNDETERMINED = "und"


def _letter_symbols() -> np.ndarray:
    """The symbol of each character, upper case as lower case."""
    out = np.zeros(0x110000, np.uint8)
    for code in range(len(out)):
        if not 0xD800 <= code < 0xE000 and chr(code).isalpha():
            low = ord(chr(code).lower()[0])
            out[code] = low - 96 if 97 <= low <= 122 else 27 + low * 37 % 101
    return out


class Profiler:
    """Turns texts into vectors."""

    def __init__(self) -> None:
        self.symbols = _letter_symbols()
        letters = np.random.default_rng(11).integers(0, 2, (SYMBOLS, DIMENSIONS)).astype(np.float32) * 2 - 1
        self.places = [np.roll(letters, shift, axis=1) for shift in (2, 1, 0)]

    def _runs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The code of each run of three symbols, and the number of the text it lies in."""
        codes = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)
        symbols = self.symbols[codes]
        text = np.repeat(np.arange(-1, len(texts)), [1, *(len(t) + 1 for t in texts)])
        keep = symbols > 0
        keep[1:] |= (symbols[1:] == 0) & (symbols[:-1] > 0)
        keep[0] = True
        symbols, text = symbols[keep].astype(np.int64), text[keep]
        runs = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        letters = symbols[1:-1] > 0  # one run around each letter
        return runs[letters], text[1:-1][letters]

    def vectors(self, texts: list[str]) -> np.ndarray:
        """A unit vector for each text; zero for one without letters."""
        runs, text = self._runs(texts)
        seen = np.zeros(SYMBOLS**3, bool)
        seen[runs] = True
        kinds = np.flatnonzero(seen)
        place = np.zeros(SYMBOLS**3, np.int32)
        place[kinds] = np.arange(len(kinds))
        counts = np.bincount(text * len(kinds) + place[runs], minlength=len(texts) * len(kinds))
        first, rest = np.divmod(kinds, SYMBOLS**2)
        second, third = np.divmod(rest, SYMBOLS)
        bound = self.places[0][first] * self.places[1][second] * self.places[2][third]
        out = counts.reshape(len(texts), len(kinds)).astype(np.float32) @ bound
        return out / np.maximum(np.sqrt((out**2).sum(1, keepdims=True)), 1e-9)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], pa.RecordBatch]]:
    for batch in batches:
        texts, start, size = [], 0, 0
        for k, text in enumerate(batch.column("text").to_pylist()):
            texts.append(text or "")
            size += len(text or "")
            if size >= SLICE_CHARS or k == len(batch) - 1:
                yield texts, batch.slice(start, len(texts))
                texts, start, size = [], k + 1, 0


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    profiler, sums = Profiler(), {}
    for texts, batch in _slices(batches):
        vectors = profiler.vectors(texts)
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(0, dtype=np.float64)
    for lang, total in sums.items():
        yield pa.record_batch({"lang": pa.array([lang] * DIMENSIONS), "place": pa.array(range(DIMENSIONS), pa.int32()),
                               "value": pa.array(total)})


def language_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector for each value of lang, learnt from all rows of labelled (text, lang) whose
    lang is not null. The result is one vector of DIMENSIONS numbers for each language."""
    parts = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang").mapInArrow(
        _bundle, "lang string, place int, value double")
    rows = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).groupBy("lang").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x["value"]).alias("v"))
    vectors = {r.lang: np.array(r.v) for r in rows.collect()}
    return {k: v / np.linalg.norm(v) for k, v in sorted(vectors.items()) if v.any()}


def _predict(prototypes: dict[str, np.ndarray]):
    names = np.array([*prototypes, UNDETERMINED], object)
    known = np.array([*prototypes.values()], np.float32).reshape(-1, DIMENSIONS)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler()
        for texts, batch in _slices(batches):
            vectors = profiler.vectors(texts)
            likeness = np.full((len(texts), len(names)), -2.0)
            likeness[:, :-1] = vectors @ known.T
            likeness[~vectors.any(1), :-1] = -3
            best = likeness.argmax(1)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()),
                "score": pa.array(np.clip(likeness.max(1), 0, 1))})
    return predict


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of docs (doc_id, text): the nearest prototype's
    language and its cosine, from 0 to 1. Texts that are null or have no letter, and all texts if
    there are no prototypes, get `und` and 0."""
    return docs.select("doc_id", "text").mapInArrow(
        _predict(prototypes), "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: str) -> Column:
    """A quarter of all documents, chosen by a checksum of their id, that no prototype learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
