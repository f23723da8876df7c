"""Villages of one name on polygons of their own, and clusters of stunting among them."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest

from stuntlens.operators.maps import polygon_centroids
from stuntlens.operators.scan_clusters import strongest_cluster
from stuntlens.plans import maps
from stuntlens.schemas import GEOMETRY


def square(x, y):
    return [[[(x - 1.0, y - 1.0), (x + 1.0, y - 1.0), (x + 1.0, y + 1.0), (x - 1.0, y + 1.0), (x - 1.0, y - 1.0)]]]


def best_by_trying(x, y, d, s):
    """The greatest likelihood ratio over all circles, and its members."""
    total, children, best = sum(s), sum(d), (0, None)
    for i, j in itertools.product(range(len(x)), repeat=2):
        inside = [k for k in range(len(x)) if math.hypot(x[k] - x[i], y[k] - y[i]) <= math.hypot(x[j] - x[i], y[j] - y[i])]
        c, w = sum(s[k] for k in inside), sum(d[k] for k in inside)
        expected = total * w / children
        if w <= children / 2 and c > expected:
            llr = c * math.log(c / expected) + ((total - c) * math.log((total - c) / (total - expected)) if total > c else 0)
            best = max(best, (llr, inside), key=lambda b: b[0])
    return best


def test_cluster_and_its_chance_equal_trying_all_circles():
    rng, chances = np.random.default_rng(3), []
    for k in range(8):
        x, y = rng.integers(0, 5, (2, 14)).astype(float)  # many equal distances and some equal places
        d = rng.integers(5, 60, 14).astype(float)
        s = rng.binomial(d.astype(int), np.where((x < 2) & (k % 2 == 0), 0.6, 0.2)).astype(float)
        members, llr, chance = strongest_cluster(x, y, d, s, seed=k)
        want, inside = best_by_trying(x, y, d, s)
        assert llr == pytest.approx(want) and sorted(members) == inside
        trials = [best_by_trying(x, y, d, rng.multinomial(int(s.sum()), d / d.sum()))[0] for _ in range(150)]
        assert chance == pytest.approx(np.mean([t >= llr - 1e-9 for t in trials]), abs=0.15)
        chances.append(chance)
    assert min(chances) < 0.02 and max(chances) > 0.1
    assert strongest_cluster(np.zeros(3), np.zeros(3), np.full(3, 9.0), np.ones(3)) is None
    assert strongest_cluster(np.arange(4.0), np.zeros(4), np.full(4, 9.0), np.zeros(4)) is None


def test_clusters_of_reports(spark, data_root):
    found = maps.stunting_scan_clusters(spark, os.path.join(data_root, "sf0.001")).collect()
    assert found and len({r.report_id for r in found}) == len(found)
    for r in found:
        assert r.llr > 0 and r.stunted > r.expected and 0 < r.p_value <= 1
        assert r.feature_nos == sorted(set(r.feature_nos))


def test_a_cluster_beyond_chance_needs_no_trials():
    x, sick = np.arange(40.0), np.where(np.arange(40) < 5, 80.0, 5.0)
    assert strongest_cluster(x, np.zeros(40), np.full(40, 100.0), sick, trials=10**9)[2] == 1 / (1 + 10**9)


def test_centroids_weigh_parts_and_holes_by_area(spark):
    (outer,), (inner,) = square(5, 5)[0], [[(x / 2 + 3, y / 2 + 2.5) for x, y in square(5, 5)[0][0]]]
    shapes = [square(5, 5), square(5, 5) + square(9, 7), [[outer, inner]], [[[(1.0, 1.0), (1.0, 1.0)]]], None,
              [[[(1.0, 1.0), (None, 2.0), (3.0, 3.0)]]]]
    lonlat = spark.createDataFrame([("L", n, shape) for n, shape in enumerate(shapes)],
                                   "layer_id string, feature_no long, geometry " + GEOMETRY.simpleString())
    got = [(r.x, r.y) for r in polygon_centroids(lonlat).orderBy("feature_no").collect()]
    # The hole is a quarter of the square, its middle lies at (5.5, 5): x = (4 * 5 - 1 * 5.5) / 3.
    assert got[:2] == [(5, 5), (7, 6)] and got[2] == pytest.approx((14.5 / 3, 5)) and got[3:] == [(None, None)] * 3
