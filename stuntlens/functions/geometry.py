"""Geometry expressions over nested vertex arrays.

A geometry is array<polygon>, a polygon is array<ring> (shell first, then holes) and a ring is
a closed array<struct<x, y>>. Everything here is a higher-order column expression, so it is
evaluated per row inside the JVM with no shuffle and no Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coordinate systems that can be brought to longitude and latitude.
WGS84 = "EPSG:4326"
WEB_MERCATOR = "EPSG:3857"
UTM_49S = "EPSG:32749"
SUPPORTED_CRS = (WGS84, WEB_MERCATOR, UTM_49S)

# Spherical Web Mercator radius in metres.
MERCATOR_RADIUS = 6378137.0

# WGS 84 ellipsoid and the UTM zone 49 south projection parameters.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
UTM_SCALE = 0.9996
UTM_49_CENTRAL_MERIDIAN = 111.0
UTM_FALSE_EASTING = 500000.0
UTM_SOUTH_FALSE_NORTHING = 10000000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_vertices(geometry, fn) -> Column:
    """Apply fn(point) -> struct(x, y) to every vertex, keeping polygon and ring structure."""
    return F.transform(
        _col(geometry),
        lambda poly: F.transform(poly, lambda ring: F.transform(ring, fn)),
    )


def vertices(geometry) -> Column:
    """All vertices of a geometry as one flat array."""
    return F.flatten(F.flatten(_col(geometry)))


def _point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def mercator_to_lonlat(geometry) -> Column:
    r = MERCATOR_RADIUS
    return map_vertices(geometry, lambda p: _point(
        F.degrees(p["x"] / r),
        F.degrees(F.lit(2.0) * F.atan(F.exp(p["y"] / r)) - F.lit(math.pi / 2)),
    ))


def _utm_constants():
    a = WGS84_A
    f = 1.0 / WGS84_INV_F
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    mu_den = a * (1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256)
    return a, e2, ep2, e1, mu_den


def utm_south_to_lonlat(geometry, central_meridian: float = UTM_49_CENTRAL_MERIDIAN) -> Column:
    """Inverse transverse Mercator on the WGS 84 ellipsoid (series of Snyder, USGS PP 1395)."""
    a, e2, ep2, e1, mu_den = _utm_constants()
    k0 = UTM_SCALE

    def footpoint(p):
        # Footpoint latitude from the meridian distance.
        mu = (p["y"] - F.lit(UTM_SOUTH_FALSE_NORTHING)) / F.lit(k0) / F.lit(mu_den)
        phi1 = (
            mu
            + F.lit(3 * e1 / 2 - 27 * e1 ** 3 / 32) * F.sin(2 * mu)
            + F.lit(21 * e1 ** 2 / 16 - 55 * e1 ** 4 / 32) * F.sin(4 * mu)
            + F.lit(151 * e1 ** 3 / 96) * F.sin(6 * mu)
            + F.lit(1097 * e1 ** 4 / 512) * F.sin(8 * mu)
        )
        return F.struct((p["x"] - F.lit(UTM_FALSE_EASTING)).alias("e"), phi1.alias("phi1"))

    def lonlat(q):
        phi1 = q["phi1"]
        s, c, t = F.sin(phi1), F.cos(phi1), F.tan(phi1)
        c1 = F.lit(ep2) * c * c
        t1 = t * t
        w = F.lit(1.0) - F.lit(e2) * s * s
        n1 = F.lit(a) / F.sqrt(w)
        r1 = F.lit(a * (1 - e2)) / F.pow(w, 1.5)
        d = q["e"] / (n1 * F.lit(k0))
        lat = phi1 - (n1 * t / r1) * (
            d * d / 2
            - (5 + 3 * t1 + 10 * c1 - 4 * c1 * c1 - 9 * ep2) * F.pow(d, 4) / 24
            + (61 + 90 * t1 + 298 * c1 + 45 * t1 * t1 - 252 * ep2 - 3 * c1 * c1)
            * F.pow(d, 6) / 720
        )
        lon = (
            d
            - (1 + 2 * t1 + c1) * F.pow(d, 3) / 6
            + (5 - 2 * c1 + 28 * t1 - 3 * c1 * c1 + 8 * ep2 + 24 * t1 * t1) * F.pow(d, 5) / 120
        ) / c
        return _point(F.lit(central_meridian) + F.degrees(lon), F.degrees(lat))

    return map_vertices(map_vertices(geometry, footpoint), lonlat)


def to_lonlat(geometry, crs) -> Column:
    """Geometry in longitude/latitude degrees; null for an unsupported coordinate system."""
    g, c = _col(geometry), _col(crs)
    return (
        F.when(c == WGS84, g)
        .when(c == WEB_MERCATOR, mercator_to_lonlat(g))
        .when(c == UTM_49S, utm_south_to_lonlat(g))
    )


def bounds(geometry) -> dict[str, Column]:
    """Bounding box of all vertices (holes and islands included)."""
    v = vertices(geometry)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return {"min_x": F.array_min(xs), "min_y": F.array_min(ys),
            "max_x": F.array_max(xs), "max_y": F.array_max(ys)}


def _ring_moments(ring: Column, ox: Column, oy: Column) -> Column:
    """Shoelace sums of one ring relative to (ox, oy): 2*area, 6*area*cx and 6*area*cy."""
    n = F.size(ring)
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def step(acc, i):
        p = F.element_at(ring, i)
        q = F.element_at(ring, F.pmod(i, n) + 1)
        px, py = p["x"] - ox, p["y"] - oy
        qx, qy = q["x"] - ox, q["y"] - oy
        cross = px * qy - qx * py
        return F.struct(
            (acc["a"] + cross).alias("a"),
            (acc["mx"] + (px + qx) * cross).alias("mx"),
            (acc["my"] + (py + qy) * cross).alias("my"),
        )

    idx = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(idx, zero, step)


def area_moments(geometry) -> Column:
    """Total area and first moments of a geometry, relative to its first vertex.

    Shells add and holes subtract whatever the ring direction. Coordinates are shifted to the
    first vertex before the shoelace sums, so small polygons far from the origin keep their
    precision. Returns struct(area, mx, my, ox, oy); the centroid is (ox + mx/area, oy + my/area).
    """
    g = _col(geometry)
    first = F.element_at(F.element_at(F.element_at(g, 1), 1), 1)
    ox, oy = first["x"], first["y"]
    rings = F.flatten(F.transform(
        g,
        lambda poly: F.transform(
            poly, lambda ring, k: F.struct(
                _ring_moments(ring, ox, oy).alias("m"),
                F.when(k == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("role"),
            )
        ),
    ))
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def add(acc, r):
        w = F.signum(r["m"]["a"]) * r["role"]
        return F.struct(
            (acc["a"] + w * r["m"]["a"]).alias("a"),
            (acc["mx"] + w * r["m"]["mx"]).alias("mx"),
            (acc["my"] + w * r["m"]["my"]).alias("my"),
        )

    tot = F.aggregate(rings, zero, add)
    return F.struct(
        (tot["a"] / 2).alias("area"),
        (tot["mx"] / 6).alias("mx"),
        (tot["my"] / 6).alias("my"),
        ox.alias("ox"),
        oy.alias("oy"),
    )
