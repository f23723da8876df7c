"""Merging of village polygons: areas, holes, islands and points inside."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import types as T
from stuntlens.plans import maps


def box(x0, y0, x1, y1, reverse=False):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return ring[::-1] if reverse else ring


def area(ring):
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))) / 2


def size(geometry):
    return sum(area(polygon[0]) - sum(map(area, polygon[1:])) for polygon in geometry)


def holds(geometry, x, y):
    crossed = sum((a[1] > y) != (b[1] > y) and x < a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
                  for polygon in geometry for ring in polygon for a, b in zip(ring, ring[1:]))
    return crossed % 2 == 1


def test_subdistricts_cover_exactly_their_villages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    villages = {}
    for r in maps.boundaries_to_lonlat(spark, folder).where("WADMKC IS NOT NULL AND geometry IS NOT NULL").collect():
        villages.setdefault(r.WADMKC, []).append([[[(p.x, p.y) for p in ring] for ring in polygon] for polygon in r.geometry])
    rows = maps.subdistrict_map(spark, folder).collect()
    rates = maps.map_subdistrict_rates(spark, folder).collect()
    assert {(r.report_id, r.WADMKC): r.persen_stunting for r in rows} == {(r.report_id, r.WADMKC): r.persen_stunting for r in rates}
    rng, shapes = random.Random(1), {r.WADMKC: r for r in rows}
    for name, own in villages.items():
        merged = [[[(p.x, p.y) for p in ring] for ring in polygon] for polygon in shapes[name].geometry]
        assert size(merged) == pytest.approx(sum(map(size, own)), rel=1e-6)
        points = [p for geometry in own for polygon in geometry for p in polygon[0]]
        for _ in range(60):
            (x, y), dx, dy = rng.choice(points), rng.gauss(0, 0.01), rng.gauss(0, 0.01)
            assert holds(merged, x + dx, y + dy) == any(holds(g, x + dx, y + dy) for g in own)
