"""Jobs without a plain-SQL statement, checked against brute-force Python on the landed tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from itertools import product

import pytest
from stuntlens.plans import history, maps
from stuntlens.plans.context import ReportContext


@pytest.fixture(scope="module")
def base_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _vertices(geometry):
    return [(p["x"], p["y"]) for poly in geometry for ring in poly for p in ring]


def test_adjacency_equals_all_pairs_check(spark, small_dir):
    base_dir = small_dir
    lonlat = ReportContext(spark, base_dir).lonlat.collect()
    by_layer = defaultdict(list)
    for r in lonlat:
        by_layer[r.layer_id].append((r.feature_no, set(_vertices(r.geometry))))
    expected = set()
    for layer, polys in by_layer.items():
        for i, (fa, va) in enumerate(polys):
            for fb, vb in polys[i + 1:]:
                if fa == fb:
                    continue
                if any(abs(xa - xb) <= 1e-6 and abs(ya - yb) <= 1e-6
                       for xa, ya in va for xb, yb in vb):
                    expected.add((layer, min(fa, fb), max(fa, fb)))
    got = {(r.layer_id, r.feature_a, r.feature_b)
           for r in maps.village_adjacency(spark, base_dir).collect()}
    assert got == expected


def tiles(spark, n):
    """A layer of n x n square villages, each with 400 vertices, numbered row by row."""
    side = [k / 100 for k in range(100)]
    ring = [(t, 0.0) for t in side] + [(1.0, t) for t in side] + [(1 - t, 1.0) for t in side] + [(0.0, 1 - t) for t in side]
    return spark.createDataFrame(
        [("L", n * y + x, [[[((x + a) / 100, (y + b) / 100) for a, b in [*ring, ring[0]]]]]) for y in range(n) for x in range(n)],
        "layer_id string, feature_no long, geometry array<array<array<struct<x:double,y:double>>>>")


def test_hotspot_clusters_equal_graph_search(spark, small_dir):
    base_dir = small_dir
    ctx = ReportContext(spark, base_dir)
    layer = ctx.map_layer.where("persen_stunting > 20").select(
        "report_id", "layer_id", "feature_no").distinct().collect()
    edges = defaultdict(set)
    for r in maps.village_adjacency(spark, base_dir).collect():
        edges[(r.layer_id, r.feature_a)].add(r.feature_b)
        edges[(r.layer_id, r.feature_b)].add(r.feature_a)
    hot = defaultdict(set)
    layer_of = {}
    for r in layer:
        hot[r.report_id].add(r.feature_no)
        layer_of[r.report_id] = r.layer_id
    expected = {}
    for report, nodes in hot.items():
        seen = set()
        for start in sorted(nodes):
            if start in seen:
                continue
            comp, stack = {start}, [start]
            while stack:
                n = stack.pop()
                for m in edges[(layer_of[report], n)]:
                    if m in nodes and m not in comp:
                        comp.add(m)
                        stack.append(m)
            seen |= comp
            for n in comp:
                expected[(report, n)] = (min(comp), len(comp))
    got = {(r.report_id, r.feature_no): (r.cluster_id, r.cluster_size)
           for r in maps.hotspot_clusters(spark, base_dir).collect()}
    assert got == expected


def test_fuzzy_matches_equal_all_pairs_distances(spark, base_dir):
    ctx = ReportContext(spark, base_dir)
    polys = defaultdict(set)
    for r in ctx.boundaries.select("layer_id", "NAMOBJ").collect():
        if r.NAMOBJ is not None:
            polys[r.layer_id].add(r.NAMOBJ.strip().upper())
    reports = {r.report_id: r.layer_id for r in ctx.accepted.collect() if r.layer_id}
    facts = defaultdict(set)
    for r in ctx.facts.select("report_id", "desa").collect():
        if r.report_id in reports and r.desa is not None:
            facts[r.report_id].add(r.desa.strip().upper())
    expected = set()
    for report, names in facts.items():
        layer_names = polys.get(reports[report], set())
        for name in names - layer_names:
            for cand in layer_names:
                d = _levenshtein(name, cand)
                if 1 <= d <= 2:
                    expected.add((report, name, cand, d))
    got = {(r.report_id, r.desa_clean, r.candidate, r.distance)
           for r in maps.fuzzy_village_name_match(spark, base_dir).collect()}
    assert got == expected


def test_percentiles_equal_nearest_rank(spark, base_dir):
    ctx = ReportContext(spark, base_dir)
    groups = defaultdict(list)
    for r in ctx.curated.where("jumlah_ditimbang_d > 0").select(
            "regency_code", "period", "persen_stunting").collect():
        groups[(r.regency_code, r.period)].append(r.persen_stunting)
    got = {(r.regency_code, r.period): r for r in history.prevalence_percentiles(spark, base_dir).collect()}
    assert set(got) == set(groups)
    for key, rates in groups.items():
        rates.sort()
        n = len(rates)
        row = got[key]
        assert row.n == n and row.max_rate == rates[-1]
        for k in (25, 50, 75, 90):
            assert row[f"p{k}"] == rates[math.ceil(k * n / 100) - 1]


def test_upsert_is_idempotent_and_order_free(spark, base_dir, tmp_path):
    ctx = ReportContext(spark, base_dir)
    manifest = ctx.tables.manifest
    half_a, half_b = (
        ReportContext(spark, base_dir, ctx.tables.for_reports(manifest.where(f"report_id % 2 = {k}")))
        for k in (0, 1))
    once = history.merge_latest_revisions(ctx, str(tmp_path / "once")).read().collect()
    split = str(tmp_path / "split")
    for half in (half_b, half_a, half_b):
        again = history.merge_latest_revisions(half, split).read()
    again = again.collect()
    assert sorted(map(tuple, once), key=repr) == sorted(map(tuple, again), key=repr)
    expected = ctx.curated.collect()
    assert len(once) == len(expected)
