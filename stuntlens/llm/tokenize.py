"""Token ids of whole texts with a saved tokenizer, each distinct word encoded once per worker process."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

END_ID = 1  # appended to each document
# Blanks and the word after them, without the punctuation that follows. No token reaches from a
# word into blanks or punctuation after it, so the ids of a text are those of its pieces.
PIECE = re.compile(r"[^\S\x1c-\x1f]*+(?:[^\W_]++(?=[!-~\s]|\Z)|[\S\x1c-\x1f]++)|[^\S\x1c-\x1f]+")
CACHED_PIECES = 250_000  # about 60 MB, twice


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without adding special tokens. Their strings in a text give their ids, as the
    library has it, or with `literal` those of ordinary text."""

    def __init__(self, path: str, literal: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = literal
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # known before; those that recur become known again

    def ids(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED_PIECES:
            self.known, self.older = {}, self.known
        pieces = PIECE.findall(text or "")
        new = set(pieces).difference(self.known)
        if new:
            again = new & self.older.keys()
            self.known.update((piece, self.older[piece]) for piece in again)
            new = list(new - again)
            for start in range(0, len(new), 4096):
                part = new[start:start + 4096]
                for piece, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                    self.known[piece] = array("I", found.ids).tobytes()
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=2)
def encoder(path: str, literal: bool = False) -> Encoder:
    """This process's encoder for a tokenizer file; Spark reuses its workers for many tasks."""
    return Encoder(path, literal)
