"""Fill-in-the-middle texts, byte-pair ids and the Merkle tree, against plain versions of each."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
from functools import cache

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stuntlens.llm import jobs
from stuntlens.llm.byte_pairs import SPLIT, BytePairs, byte_pairs, decode_ids, encode_texts
from stuntlens.llm.fill_in_middle import MOST_ERROR, MiddleRule, RankIndex, fill_in_middle, original_text
from stuntlens.llm.merkle import folded, merkle_proofs
from stuntlens.llm.tokenize import tokenizer_path

RANKS = "byte_bpe_50k.tiktoken"
TEXTS = [None, "", "\n", "\n\n", "one line", "one\n", "one\ntwo", "é\nß<\n\nS>", "a <P> b\nc", "<M", "tail <S", "\r\nx y\n<P",
         "It's 1234 o'clock…  \t\n  now", "a" * 3000, " " * 500 + "x", "日本語 текст \U0001f600\x1c\x1f end",
         "\n".join("word " * (k % 90) for k in range(3000))]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 37 - 200, t, "clashes") for k, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id\nat all", "")], "doc_id long, text string, form string").repartition(3)


def cut_plainly(doc_id, text, rule):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"{rule.seed}:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in (rule.prefix, rule.suffix, rule.middle)) or h3 % 100 >= rule.percent:
        return len(units), "plain", None, None, text
    if h4 % 100 < rule.suffix_first_percent:
        return len(units), "spm", len(prefix), len(middle), f"{rule.suffix}{suffix}{rule.prefix}{prefix}{rule.middle}{middle}"
    return len(units), "psm", len(prefix), len(middle), f"{rule.prefix}{prefix}{rule.suffix}{suffix}{rule.middle}{middle}"


@pytest.mark.parametrize("rule", [MiddleRule(), MiddleRule(percent=60, suffix_first_percent=20, middle="|mid|", seed=1)])
def test_middles_equal_plain_cuts_and_restore(docs, rule):
    texts = {r.doc_id: r.text for r in docs.collect()}
    made = fill_in_middle(docs, rule)
    rows = made.withColumn("original", original_text("text", "form", rule)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.lines, r.form, r.prefix_chars, r.middle_chars, r.text) == cut_plainly(r.doc_id, texts[r.doc_id], rule)
        assert r.original == (texts[r.doc_id] or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0), rule).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=400))
def test_rank_index_finds_every_value(steps):
    values = np.cumsum(np.array(steps, np.int64))
    index = RankIndex.fit(values)
    ranks = np.random.default_rng(1).permutation(len(values))
    assert (index[ranks] == values[ranks]).all()


def test_rank_index_needs_few_pieces_for_even_lines():
    values = np.cumsum(np.random.default_rng(2).integers(55, 66, 100_000))
    index = RankIndex.fit(values)
    assert (index[np.arange(len(values))] == values).all()
    assert len(index.first) < len(values) / 100 and index.differences.itemsize == 1 and MOST_ERROR == 127


@cache
def reference_encoding():
    path = tokenizer_path(RANKS)
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_pairs(path).ranks, special_tokens={})


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=5))
def test_byte_pairs_equal_the_reference_encoder(texts):
    pairs = byte_pairs(tokenizer_path(RANKS))
    found = pairs.encode(texts)
    assert [ids.tolist() for ids in found] == [reference_encoding().encode_ordinary(t) for t in texts]
    assert [pairs.decode(ids).decode() for ids in found] == texts


def test_long_texts_are_split_where_no_token_reaches(monkeypatch):
    from stuntlens.llm import byte_pairs as module

    rng, want = random.Random(4), reference_encoding()
    texts = ["".join(rng.choice(["ab", " ", "\n", "'s", "7", "é", ".", " ", "x" * 40]) for _ in range(2000)) for _ in range(4)]
    monkeypatch.setattr(module, "PART", 50)
    monkeypatch.setattr(module, "HELD", 300)
    pairs = BytePairs.from_file(tokenizer_path(RANKS))
    assert [ids.tolist() for ids in pairs.encode([None, *texts, ""])] == [[], *map(want.encode_ordinary, texts), []]


def test_encoded_rows_and_unknown_ids(spark, docs):
    path, want = tokenizer_path(RANKS), reference_encoding()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = decode_ids(encode_texts(docs, path), path).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.token_ids == want.encode_ordinary(texts[r.doc_id]) and bytes(r.content).decode() == texts[r.doc_id]
    assert decode_ids(encode_texts(docs.limit(0), path), path).count() == 0
    nothing = spark.createDataFrame([(1, None)], "doc_id long, token_ids array<int>")
    assert bytes(decode_ids(nothing, path).first().content) == b""
    with pytest.raises(KeyError):
        byte_pairs(path).decode(np.array([50256]))


def plain_tree(leaves):
    """The root, and each leaf's siblings before and after it on every level."""
    paths, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, k in zip(paths, places):
            run = k // 16 * 16
            path.append(("".join(nodes[run:k]), "".join(nodes[k + 1:run + 16])))
        places = [k // 16 for k in places]
        nodes = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_proofs_equal_those_of_a_plain_tree(spark):
    rng = random.Random(5)
    names = [None, "", "ä", "z", "one"] + [f"s{k}" for k in range(20)]
    ids = sorted({rng.randrange(-2**63, 2**63) for _ in range(300)} | set(range(-70, 500)))
    rows = {(d, "one" if d == 3 else rng.choice(names[:4] if rng.random() < 0.8 else names)): (
        rng.choice([None, "id"]), rng.choice([None, 5]), rng.choice([None, "", "Text é", "lower"])) for d in ids}
    schema = "doc_id long, source string, lang string, n_chars long, text string, proof string"
    table = [(*key, *values, "clashes") for key, values in rows.items()]
    repeated, rival, lost = table[0], (*table[1][:4], "another text", ""), (None, "z", None, None, "no id", "")
    docs = spark.createDataFrame([*table, repeated, rival, lost], schema).repartition(4)

    if leaf(*rival[:5]) < leaf(*table[1][:5]):  # of two texts of an id, that of the lesser hash is in the tree
        rows[rival[:2]], rival = rival[2:5], table[1]
    sources = sorted({s for _, s in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted(d for d, of in rows if of == s) for s in sources}
    trees = {s: plain_tree([leaf(d, s, *rows[d, s]) for d in members[s]]) for s in sources}
    root, above = plain_tree([trees[s][0] for s in sources])
    want = {(d, s): (leaf(d, s, *rows[d, s]), trees[s][0], root, [*path, *up])
            for s, up in zip(sources, above) for d, path in zip(members[s], trees[s][1])}

    got = merkle_proofs(docs, F.lower("text")).withColumn("folds_to", folded("leaf", "proof")).withColumn(
        "copy_folds_to", folded("presented_leaf", "proof")).collect()
    assert len(got) == len(table) + 3
    seen = collections.Counter()
    for r in got:
        if r.doc_id is None:
            assert (r.root, r.proof) == (None, None)
            continue
        mine = r.leaf == want[r.doc_id, r.source][0]
        seen[mine] += 1
        assert (r.subroot, r.root, [tuple(s) for s in r.proof]) == want[r.doc_id, r.source][1:]
        assert (r.folds_to == root) == mine
        if mine:
            text = rows[r.doc_id, r.source][2]
            assert (r.copy_folds_to == root) == (text is None or text == text.lower())
    assert seen == {True: len(table) + 1, False: 1}


def test_tree_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle_proofs(empty).count() == 0


def test_jobs_give_the_stated_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    middles = jobs.fill_middles(spark, folder)
    assert middles.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    rows = middles.collect()
    assert len(rows) == len(texts) and all(r.restored_sha256 == sha(texts[r.doc_id]) for r in rows)
    assert all(r.output_sha256 == sha(cut_plainly(r.doc_id, texts[r.doc_id], MiddleRule())[4]) for r in rows)

    want = reference_encoding()
    rows = jobs.byte_pair_ids(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = want.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(texts[r.doc_id]))

    rows = jobs.check_manifest(spark, folder).collect()
    assert len(rows) == len(texts) and len({r.root for r in rows}) == 1
    assert all(r.verified == (r.folded_root == r.root) for r in rows) and {r.verified for r in rows} == {True, False}
