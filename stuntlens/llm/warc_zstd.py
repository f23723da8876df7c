"""WARC archives of web pages, compressed with Zstandard: one frame for each record, and a
dictionary for the archive in a skippable frame at its start.

Pages with equal payloads are stored once: one is a response record, and the others are revisit
records, which hold the HTTP header but no payload and name the response's record.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stuntlens.llm.remote_files import committed, files_of, one_each, open_input, open_output

LEAST_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20  # of an archive's first records, for its dictionary
CHUNK = 64 << 10
BATCH_BYTES = 8 << 20
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"


class WarcError(ValueError):
    """An archive that breaks the format or doesn't hold what its headers state."""


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of the page `refers_to`."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": RECORD_ID.format(page_id),
               "WARC-Date": date, "Content-Type": "application/http;msgtype=response",
               "WARC-Payload-Digest": f"sha1:{_sha1(payload)}"}
    if url:
        headers["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        headers |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": IDENTICAL}
    block = http if refers_to is not None else http + payload
    head = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class _ArchiveWriter:
    def __init__(self, folder: str):
        self.path, self.file = open_output(folder, ".warc.zst")
        self.first: list[bytes] = []  # records kept back until there are enough for a dictionary
        self.frames, self.held, self.bytes, self.records = None, 0, 0, 0

    def add(self, record: bytes) -> None:
        self.records += 1
        if self.frames is None:
            self.first.append(record)
            self.held += len(record)
            if self.held >= SAMPLE_BYTES:
                self._start()
        else:
            self._write(self.frames.compress(record))

    def _write(self, data: bytes) -> None:
        self.file.write(data)
        self.bytes += len(data)

    def _start(self) -> None:
        words = None
        try:
            words = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:CHUNK] for r in self.first])
            frame = zstandard.ZstdCompressor(level=9).compress(words.as_bytes())
            self._write(DICTIONARY_FRAME + len(frame).to_bytes(4, "little") + frame)
        except zstandard.ZstdError:
            pass  # too few or too short records to learn from: the archive has no dictionary
        self.frames = zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=True)
        for record in self.first:
            self._write(self.frames.compress(record))
        self.first = []

    def close(self) -> dict:
        if self.frames is None:
            self._start()
        self.file.close()
        return {"path": self.path, "records": self.records, "bytes": self.bytes}


def frames(file: pa.NativeFile) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded with the dictionary at its start."""
    data, words = file.read(8), None
    if data[:4] == DICTIONARY_FRAME:
        words = file.read(int.from_bytes(data[4:], "little"))
        if words[:4] == ZSTD_FRAME:
            words = zstandard.ZstdDecompressor().decompress(words)
        words, data = zstandard.ZstdCompressionDict(words), b""
    decoder = zstandard.ZstdDecompressor(dict_data=words)
    while data := data or file.read(CHUNK):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not data:
                raise WarcError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(CHUNK)
        yield b"".join(parts)


def _headers(text: bytes, first_line: str) -> dict[str, str]:
    first, *lines = text.decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(first_line, first):
        raise WarcError(f"a header starts with {first[:80]!r}")
    pairs = [line.partition(":") for line in lines]
    if not all(colon for _, colon, _ in pairs):
        raise WarcError("a header line has no colon")
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> dict:
    """A record's fields, after checking that its lengths and its payload's digest are right."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head, r"WARC/1\.[01]")
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in warc:
            raise WarcError(f"a record has no {name}")
    if not warc["content-length"].isdigit() or len(rest) != int(warc["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise WarcError(f"{warc['warc-record-id']} isn't as long as it states")
    http_head, _, payload = rest[:-4].partition(b"\r\n\r\n")
    http = _headers(http_head, r"HTTP/\d(\.\d)? \d{3}.*")
    size, digest = int(http.get("content-length", len(payload))), warc.get("warc-payload-digest", "").removeprefix("sha1:")
    if warc["warc-type"] == "response" and (size != len(payload) or digest and digest != _sha1(payload)):
        raise WarcError(f"{warc['warc-record-id']} doesn't hold the payload that it states")
    return {"record_id": warc["warc-record-id"], "record_type": warc["warc-type"],
            "target_uri": warc.get("warc-target-uri"), "refers_to_id": warc.get("warc-refers-to"),
            "payload_bytes": size, "payload_digest": base64.b32decode(digest).hex() if digest else None,
            "payload": payload if warc["warc-type"] == "response" else None}


RECORDS = ("record_id string, record_type string, target_uri string, refers_to_id string, "
           "payload_bytes long, payload_digest string, payload binary")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of pages (page_id, url, html; more columns are ignored) and
    return a row for each archive. A null html is an empty payload. Of equal payloads of at least
    LEAST_REVISIT_BYTES, the one with the largest page_id is the response. `date` is when the pages
    were fetched."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    digests = pages.where(F.length("payload") >= LEAST_REVISIT_BYTES).select("page_id", F.sha1("payload").alias("digest"))
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(kept, "digest").where("page_id < refers_to").select("page_id", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "refers_to")]
            for row in zip(*columns):
                archive = archive or _ArchiveWriter(folder)
                archive.add(make_record(*(x.as_py() for x in row), date))
                if archive.bytes >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pylist([archive.close()])
                    archive = None
        if archive:
            yield pa.RecordBatch.from_pylist([archive.close()])

    joined = pages.join(revisits, "page_id", "left").select("page_id", "url", "payload", "refers_to")
    return committed(joined.mapInArrow(write, "path string, records long, bytes long"), folder)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                        for c in RECORDS.split(", ")])
    for batch in batches:
        for path in batch.column("path").to_pylist():
            some, size = [], 0
            with open_input(path) as file:
                for frame in frames(file):
                    some.append(parse_record(frame))
                    size += len(frame)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(some, schema)
                        some, size = [], 0
            if some:
                yield pa.RecordBatch.from_pylist(some, schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record of the archives that write_archives() wrote to a folder. A record that
    breaks the format, or whose payload isn't the one its headers state, raises WarcError."""
    return one_each(files_of(spark, folder)).mapInArrow(_read, RECORDS)


def page_id_of(record_id: str) -> Column:
    """The page_id in a column of record ids."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).cast("long")
