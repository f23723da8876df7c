"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, IP addresses, e-mail addresses, dates and access tokens are found by
pattern and validated. Each is replaced by another value of its own format, given by a keyed
Feistel permutation of all values of that format: equal values get equal pseudonyms in all
documents, different values different ones, and nobody without the key can go back. A card number
that passes the check-digit test still does, and a date stays a date.
"""

from __future__ import annotations

import calendar
import datetime
import hashlib
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_CONF = "spark.stuntlens.pseudonym.secret"  # Spark hides settings of such names in its logs
ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

KINDS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "token": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![A-Za-z0-9])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "date": r"(?<!\d)(?:\d{4}(?P<a>[-/.])\d{2}(?P=a)\d{2}|\d{2}(?P<b>[-/.])\d{2}(?P=b)\d{4})(?!\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
#: Every kind starts with one of these, found much faster than the patterns.
HINT = re.compile(r"[@\d]|[0-9a-fA-F]{32}")


# Country codes of one and two digits; all others have three.
COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")


class Permutation:
    """Keyed permutations of the integers below any size."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _round(self, tweak: str, number: int, value: int) -> int:
        data = f"{tweak}|{number}|{value}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=16).digest(), "big")

    def of(self, value: int, size: int, tweak: str) -> int:
        """Where `value` goes among the integers below `size`; each tweak permutes in its own way.

        A Feistel network permutes a grid of at least `size` fields; a value that lands outside goes
        on until it lands inside.
        """
        if size < 2:
            return value
        rows = 1 << (size.bit_length() + 1) // 2
        columns = -(-size // rows)
        while True:
            a, b = divmod(value, columns)
            for number in range(0, ROUNDS, 2):
                a = (a + self._round(tweak, number, b)) % rows
                b = (b + self._round(tweak, number + 1, a)) % columns
            value = a * columns + b
            if value < size:
                return value


def passes_check_digit(digits: str) -> bool:
    """The test that card numbers are made to pass: from the right, every second digit counts double."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _refill(shape: str, digits: str) -> str:
    """The shape with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


class Pseudonymizer:
    def __init__(self, key: bytes):
        self.permutation = Permutation(key)
        self.pattern = re.compile("|".join(f"(?P<{kind}>{form})" for kind, form in KINDS.items()), re.ASCII)

    def _digits(self, digits: str, tweak: str) -> str:
        size = len(digits)
        return str(self.permutation.of(int(digits), 10**size, f"{tweak}{size}")).zfill(size) if digits else digits

    def _letters(self, text: str, alphabets: tuple[str, ...], tweak: str) -> str:
        """Permute a text among those with characters of the same alphabets in the same places."""
        places = [(k, next((a for a in alphabets if c in a), None)) for k, c in enumerate(text)]
        size, value = 1, 0
        for k, alphabet in places:
            if alphabet:
                value, size = value * len(alphabet) + alphabet.index(text[k]), size * len(alphabet)
        shape = "".join(str(alphabets.index(a)) if a else text[k] for k, a in places)
        value, out = self.permutation.of(value, size, f"{tweak}{shape}"), list(text)
        for k, alphabet in reversed(places):
            if alphabet:
                value, out[k] = value // len(alphabet), alphabet[value % len(alphabet)]
        return "".join(out)

    def _make(self, kind: str, found: str) -> str | None:
        """The pseudonym of a value, or None if it isn't valid."""
        digits = re.sub(r"\D", "", found)
        if kind == "email":
            name, _, domain = found.partition("@")
            new = self._letters(name.lower(), ("0123456789", "abcdefghijklmnopqrstuvwxyz"), kind)
            return "".join(c.upper() if old.isupper() else c for c, old in zip(new, name)) + "@" + domain
        if kind == "token":
            return self._letters(found, ("0123456789abcdef" if found.lower() == found else "0123456789ABCDEF",), kind)
        if kind == "ip":
            parts = [int(x) for x in found.split(".")]
            if max(parts) > 255:
                return None
            value = self.permutation.of(int.from_bytes(bytes(parts), "big"), 1 << 32, kind)
            return ".".join(map(str, value.to_bytes(4, "big")))
        if kind == "date":
            return self._date(found)
        if kind == "phone":
            country = COUNTRY.match(digits) if found.startswith("+") else None
            known = country.end() if country else 0
            return _refill(found, digits[:known] + self._digits(digits[known:], kind)) if 7 <= len(digits) <= 15 else None
        if not passes_check_digit(digits):
            return None
        body = self._digits(digits[:-1], kind)
        return _refill(found, body + next(d for d in "0123456789" if passes_check_digit(body + d)))

    def _date(self, found: str) -> str | None:
        separator = re.search(r"\D", found)[0]
        parts = found.split(separator)
        year_first = len(parts[0]) == 4
        year, month, day = map(int, parts if year_first else reversed(parts))
        swapped = month > 12 >= day  # month before day
        if swapped:
            month, day = day, month
        if not (1900 <= year <= 2099 and 1 <= month <= 12 and 1 <= day <= calendar.monthrange(year, month)[1]):
            return None
        at = datetime.date(year, month, day).toordinal() - FIRST_DAY
        new = datetime.date.fromordinal(FIRST_DAY + self.permutation.of(at, LAST_DAY - FIRST_DAY + 1, "date"))
        fields = [f"{new.year:04}", f"{new.month:02}", f"{new.day:02}"]
        if swapped:
            fields[1], fields[2] = fields[2], fields[1]
        return separator.join(fields if year_first else reversed(fields))

    def text(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were replaced."""
        if not HINT.search(text):
            return text, 0
        count = 0

        def replace(match: re.Match) -> str:
            nonlocal count
            new = self._make(match.lastgroup, match[0])
            count += new is not None
            return match[0] if new is None else new

        return self.pattern.sub(replace, text), count


def session_key(spark: SparkSession) -> bytes:
    """The secret key from the session's KEY_CONF. Without that setting a new random key is drawn:
    pseudonyms then link documents within one run, not across runs."""
    key = spark.conf.get(KEY_CONF, None)
    return key.encode() if key else secrets.token_bytes(32)


def pseudonymize(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """docs (text and any other columns) with personal data in text replaced, and the column
    n_pseudonyms, the number of values replaced, unless docs have a column of that name. A null text
    stays null. The forms of a phone number, and an address in capitals or not, keep one pseudonym."""
    key = key or session_key(docs.sparkSession)
    counted = "n_pseudonyms" not in docs.columns
    schema = docs.select("*", *[F.lit(0).cast("long").alias("n_pseudonyms")] * counted).schema

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Pseudonymizer(key)
        for batch in batches:
            pairs = [(None, 0) if x is None else own.text(x) for x in batch.column("text").to_pylist()]
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array([t for t, _ in pairs], pa.string())
            if counted:
                columns["n_pseudonyms"] = pa.array([n for _, n in pairs], pa.int64())
            yield pa.record_batch(columns)

    return docs.mapInArrow(replace, schema)
