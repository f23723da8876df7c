"""Common areas of polygons and the villages they link."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from stuntlens.operators.village_lineage import common_area, village_lineage


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def edges(*rings):
    return np.array([(*p, *q) for ring in rings for p, q in zip(ring, ring[1:])], float)


def holds(lines, x, y):
    return sum((a < x) != (c < x) and y < b + (x - a) * (d - b) / (c - a) for a, b, c, d in lines) % 2 == 1


def test_common_area_of_boxes():
    frame = edges(box(0, 0, 4, 4), box(1, 1, 3, 3)[::-1])
    assert common_area(frame, frame) == pytest.approx(12)
    assert common_area(frame, edges(box(2, 2, 6, 6))) == pytest.approx(3)
    assert common_area(frame, edges(box(1, 1, 3, 3))) == pytest.approx(0)
    assert common_area(frame, edges(box(4, 0, 5, 4))) == pytest.approx(0)
    assert common_area(frame, np.empty((0, 4))) == 0


def test_common_area_of_stars_equals_counting_points():
    rng = random.Random(5)
    for _ in range(12):
        stars = []
        for _ in range(2):
            at, n = (rng.uniform(110, 110.5), rng.uniform(-7, -6.5)), rng.randint(3, 60)
            ring = [(at[0] + r * math.cos(t), at[1] + r * math.sin(t)) for t, r in
                    ((2 * math.pi * k / n, rng.uniform(0.2, 1)) for k in range(n))]
            stars.append(edges([*ring, ring[0]]))
        inside = sum(holds(stars[0], 109 + (i + 0.5) / 50, -8 + (j + 0.5) / 50) and
                     holds(stars[1], 109 + (i + 0.5) / 50, -8 + (j + 0.5) / 50) for i in range(125) for j in range(125))
        assert common_area(*stars) == pytest.approx(inside / 2500, abs=0.03)


def test_links_equal_comparing_all_pairs(spark):
    """Boxes of random sizes in three deliveries, one of them far larger than the rest."""
    rng, rows, boxes = random.Random(6), [], {}
    for k, path in enumerate(("z/L.shp", "a/L.shp", "b/L.shp")):
        for number in range(1, 31):
            x, y, size = rng.uniform(110, 111), rng.uniform(-7, -6), 2 if number == 30 else rng.uniform(0.02, 0.3)
            boxes[path, number] = None if number == 7 else (x, y, x + size, y + size / 2)
            shape = boxes[path, number] and [[[{"x": a, "y": b} for a, b in box(*boxes[path, number])]]]
            rows.append(("L", path, dt.datetime(2024, 1, 1 + (k > 0)), number, f"V{number}", "EPSG:4326", shape))
    rows.append(("M", "m/M.shp", dt.datetime(2024, 1, 1), 1, "alone", "EPSG:4326", None))
    table = spark.createDataFrame(rows, "layer_id string, source_path string, delivered_at timestamp, feature_no long, "
                                        "NAMOBJ string, crs string, geometry array<array<array<struct<x:double,y:double>>>>")
    want = {}
    for old, new in (("z/L.shp", "a/L.shp"), ("a/L.shp", "b/L.shp")):
        linked = set()
        for i in range(1, 31):
            for j in range(1, 31):
                a, b = boxes[old, i], boxes[new, j]
                common = a and b and max(0, min(a[2], b[2]) - max(a[0], b[0])) * max(0, min(a[3], b[3]) - max(a[1], b[1]))
                shares = common and [common / ((s[2] - s[0]) * (s[3] - s[1])) for s in (a, b)]
                if shares and max(shares) > 0.001:
                    want[old, new, i, j] = shares
                    linked |= {("old", i), ("new", j)}
        want |= {(old, new, i, None): None for i in range(1, 31) if ("old", i) not in linked}
        want |= {(old, new, None, j): None for j in range(1, 31) if ("new", j) not in linked}
    got = village_lineage(table).collect()
    assert {(r.old_path, r.new_path, r.old_feature_no, r.new_feature_no) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        shares = want[r.old_path, r.new_path, r.old_feature_no, r.new_feature_no]
        assert [r.share_of_old, r.share_of_new] == (pytest.approx(shares, rel=1e-6) if shares else [None, None])
        assert r.old_name == (r.old_feature_no and f"V{r.old_feature_no}")
        assert r.new_name == (r.new_feature_no and f"V{r.new_feature_no}")
    assert village_lineage(table.limit(0)).count() == 0
