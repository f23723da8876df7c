"""Archives, token shards and packed sequences, written and read back; and the whole pipeline."""

from __future__ import annotations

import hashlib
import io
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stuntlens.llm import packing, token_shards, tokenize, warc_zstd
from stuntlens.llm.tokenize import tokenizer_path
from stuntlens.work import fresh_dir

TEXTS = [None, "", "  ", "It's one, two;  three.\n\nFour?", "<|endoftext|> é  x \x1c y", "a" * 9000, "Many words here. " * 4000,
         "no end " * 3000, "#*&! 123 4.5"] + [f"Text {i} has its own words. " * i for i in range(60)]


@pytest.fixture
def docs(spark):
    rows = [(1000 - i, t, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, path string").repartition(3)


def expected_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return {1000 - i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("literal", [False, True])
def test_pieces_have_the_ids_of_whole_texts(monkeypatch, name, literal):
    monkeypatch.setattr(tokenize, "CACHED_PIECES", 40)
    own, plain = tokenize.Encoder(tokenizer_path(name), literal), Tokenizer.from_file(tokenizer_path(name))
    plain.encode_special_tokens = literal
    for text in TEXTS * 2:
        assert np.frombuffer(own.ids(text), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 400
    html = {i: x for i, x in enumerate([None, "", "short", "short", long, long, "x" * 999, "x" * 999, "\r\n\r\n" * 400, long])}
    pages = spark.createDataFrame([(i, None if i % 2 else f"https://example.org/ä?q={i}\n", x) for i, x in html.items()],
                                  "page_id long, url string, html string")
    folder = fresh_dir(spark, "archives")
    warc_zstd.write_archives(pages, folder)
    got = {int(r.record_id[10:-1]): r for r in warc_zstd.read_archives(spark, folder).collect()}
    assert got.keys() == html.keys()
    for i, text in html.items():
        payload, row = (text or "").encode(), got[i]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.refers_to_id == ("<urn:page:9>" if i in (4, 5) else None)
        assert row.payload == (None if i in (4, 5) else payload)


def test_damaged_records_are_refused():
    record = warc_zstd.make_record(7, None, b"payload", None, "2024-01-01T00:00:00Z")
    assert warc_zstd.parse_record(record)["payload"] == b"payload"
    for bad in (record[:-1], record.replace(b"payload", b"pAyload"), record.replace(b"WARC-Date", b"WARC-Dote"), b"WARC/9" + record):
        with pytest.raises(warc_zstd.WarcError):
            warc_zstd.parse_record(bad)
    frame = warc_zstd.zstandard.ZstdCompressor().compress(record)
    assert list(warc_zstd.frames(io.BytesIO(frame * 3))) == [record] * 3
    with pytest.raises(warc_zstd.WarcError):
        list(warc_zstd.frames(io.BytesIO(frame[:-5])))


def test_token_shards_round_trip(spark, docs):
    folder, want = fresh_dir(spark, "shards"), expected_ids("word_bpe_49k.json")
    token_shards.write_token_shards(docs, tokenizer_path("word_bpe_49k.json"), folder)
    got = {r.doc_id: r for r in token_shards.read_token_shards(spark, folder).collect()}
    before = 0
    for doc_id in sorted(want):
        ids = np.frombuffer(got[doc_id].token_ids, "<u4").tolist()
        assert (got[doc_id].start, ids) == (before, want[doc_id])
        before += len(ids)
    assert token_shards.ids_of(spark, folder, 1000 - 3).tolist() == want[1000 - 3]
    assert token_shards.ids_of(spark, folder, 5) is None


def test_shards_are_read_through_their_index(tmp_path):
    shard = token_shards._ShardWriter(str(tmp_path), 2)
    documents = [(3, [5, 6, 1]), (4, [1]), (4, [7, 1]), (4, [8, 8, 1]), (9, [2, 1])]
    for key, ids in documents:
        shard.add(key, np.array(ids, "<u4"))
    path = shard.close()["path"]

    def read():
        files = pa.record_batch({"path": [path], "before": [10]})
        return [(r["doc_id"], r["start"], np.frombuffer(r["token_ids"], "<u4").tolist())
                for batch in token_shards._read(iter([files])) for r in batch.to_pylist()]

    assert read() == [(key, start, ids) for (key, ids), start in zip(documents, (10, 13, 14, 16, 19))]
    place, length, kind = token_shards.TokenShard(path).footer["arrays"]["fingerprints"]
    with open(path, "r+b") as file:  # damaged for this test
        file.seek(place)
        file.write(bytes(length * np.dtype(kind).itemsize))
    with pytest.raises(ValueError, match="index"):
        read()


def test_perfect_hash_fills_all_slots():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.arange(n, dtype=np.uint64) * np.uint64(977)
        assert sorted(token_shards.PerfectHash.build(keys).slots(keys)) == list(range(n))


def test_packed_pieces_hold_every_id_once(docs):
    want, rule = expected_ids("byte_bpe_50k.json"), packing.PackingRule(length=256)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), rule).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, ids in want.items():
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and own[0].doc_tokens == len(ids)
    padding = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        size = sum(r.length for r in own)
        assert size <= 256
        padding += 0 if size & (size - 1) == 0 else 256 - size
    assert padding < 0.05 * sum(map(len, want.values()))


def test_sentences_are_cut_only_where_none_else_fits():
    rule = packing.PackingRule(length=100)
    cuts, _ = packing.possible_cuts(np.array([90, 400]), np.array([40, 90, 350]), rule)
    assert cuts.tolist() == [40, 90, *range(122, 350, 32), 350, 400]


def test_best_cuts_equal_brute_force():
    rng = np.random.default_rng(6)
    for _ in range(30):
        cuts = np.cumsum(rng.integers(1, 9, 12))
        penalty = rng.integers(0, 6, 12)
        costs = {0: 0}
        for k, place in enumerate(cuts.tolist()):
            costs[place] = int(penalty[k]) + min(c + 10 - (place - p) for p, c in costs.items() if place - p <= 10)
        chosen, total = [0, *packing.best_cuts(cuts, penalty, 10)], 0
        for a, b in zip(chosen, chosen[1:]):
            total += 10 - (b - a) + int(penalty[np.searchsorted(cuts, b)])
        assert total == costs[int(cuts[-1])] and chosen[-1] == cuts[-1]


def test_pipeline_over_small_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    now = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, base)
        assert now.columns == docs.columns, name
    assert corpus_pipeline.run(spark, base).count() > 0
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, base).count() == 0, name
