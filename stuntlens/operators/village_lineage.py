"""Villages of successive deliveries of a layer, linked by the area they have in common.

Features whose bounding boxes share a grid cell are compared; the cells are about as large as the
layer's villages, so each feature meets only those around it. The common area is measured in vertical
strips between which no edge begins, ends or crosses another, where it is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stuntlens.functions import geometry as geo
from stuntlens.work import ensure_checkpoint_dir

MIN_SHARE = 0.001
BLOCK = 1_000_000  # values compared at once


def _crossings(edges: np.ndarray) -> np.ndarray:
    """The x at which edges (x1, y1, x2, y2) with x1 < x2 cross each other."""
    slope = (edges[:, 3] - edges[:, 1]) / (edges[:, 2] - edges[:, 0])
    found, step = [], max(1, BLOCK // len(edges))
    for at in range(0, len(edges), step):
        some, m = edges[at:at + step, None], slope[at:at + step, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            x = some[..., 0] + (edges[:, 1] + slope * (some[..., 0] - edges[:, 0]) - some[..., 1]) / (m - slope)
        found.append(x[(x > np.maximum(some[..., 0], edges[:, 0])) & (x < np.minimum(some[..., 2], edges[:, 2]))])
    return np.concatenate(found)


def common_area(a: np.ndarray, b: np.ndarray) -> float:
    """The area inside both of two features, given as the edges (x1, y1, x2, y2) of all their rings.

    A point is inside a feature if an odd number of its rings enclose it, whatever their direction.
    """
    a, b = (np.where(e[:, :1] < e[:, 2:3], e, e[:, [2, 3, 0, 1]])[e[:, 0] != e[:, 2]] for e in (a, b))
    if not len(a) or not len(b):
        return 0.0
    left, right = max(a[:, 0].min(), b[:, 0].min()), min(a[:, 2].max(), b[:, 2].max())
    edges, of_a = np.concatenate([a, b]), np.arange(len(a) + len(b)) < len(a)
    near = (edges[:, 0] < right) & (edges[:, 2] > left)
    edges, of_a = edges[near], of_a[near]
    if left >= right or not len(edges):
        return 0.0
    edges = edges - np.array([left, edges[0, 1]] * 2)  # near the origin, numbers keep their precision
    cuts = np.unique(np.clip(np.concatenate([edges[:, 0], edges[:, 2], _crossings(edges)]), 0, right - left))
    middle, width = (cuts[1:] + cuts[:-1]) / 2, np.diff(cuts)
    slope, top = (edges[:, 3] - edges[:, 1]) / (edges[:, 2] - edges[:, 0]), edges[:, [1, 3]].max()
    total, step = 0.0, max(1, BLOCK // len(edges))
    for at in range(0, len(middle), step):
        x = middle[at:at + step, None]
        y = np.where((edges[:, 0] < x) & (x < edges[:, 2]), edges[:, 1] + slope * (x - edges[:, 0]), top)
        order = np.argsort(y, axis=1, kind="stable")
        inside = (np.cumsum(of_a[order], axis=1) % 2 == 1) & (np.cumsum(~of_a[order], axis=1) % 2 == 1)
        heights = np.diff(np.take_along_axis(y, order, axis=1), axis=1)
        total += ((heights * inside[:, :-1]).sum(axis=1) * width[at:at + step]).sum()
    return float(total)


def _edges(geometry: str):
    """The edges of all rings as one flat array x1, y1, x2, y2, x1, ..."""
    def ring_edges(ring):
        return F.flatten(F.zip_with(
            F.slice(ring, 1, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 2, F.size(ring)),
            lambda p, q: F.array(p["x"], p["y"], q["x"], q["y"])))

    return F.flatten(F.transform(F.flatten(geometry), ring_edges))


@F.pandas_udf(T.DoubleType())
def _common_areas(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([common_area(x.reshape(-1, 4), y.reshape(-1, 4)) for x, y in zip(a, b)], dtype=float)


def _with_cells(features: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each feature once for every grid cell that its bounding box touches."""
    def cells(axis):
        first, last = (F.floor(F.col(f"{end}_{axis}") / F.col(f"size_{axis}")) for end in ("min", "max"))
        return F.explode(F.sequence(first, last)).alias(f"cell_{axis}")

    return features.where("area > 0").drop("edges", "area", "NAMOBJ").join(sizes, "layer_id").select(
        "*", cells("x")).select("*", cells("y")).drop("size_x", "size_y")


def _pairs(features: DataFrame, steps: DataFrame) -> DataFrame:
    """Features of successive deliveries whose bounding boxes overlap, each pair once."""
    sizes = features.where("area > 0").groupBy("layer_id").agg(
        *[F.avg(F.col(f"max_{a}") - F.col(f"min_{a}")).alias(f"size_{a}") for a in "xy"])
    cells = _with_cells(features, sizes)
    boxes = ["feature_no", "min_x", "min_y", "max_x", "max_y"]

    def side(name):
        return cells.select("layer_id", "cell_x", "cell_y", F.col("source_path").alias(f"{name}_path"),
                            *[F.col(c).alias(f"{name}_{c}") for c in boxes])

    overlap = " AND ".join(f"old_min_{a} < new_max_{a} AND new_min_{a} < old_max_{a}" for a in "xy")
    return side("old").join(steps, ["layer_id", "old_path"]).join(
        side("new"), ["layer_id", "new_path", "cell_x", "cell_y"]).where(overlap).select(
        "layer_id", "old_path", "new_path", "old_feature_no", "new_feature_no").distinct()


def village_lineage(features: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Each feature of a layer's delivery with those of the next that share its area.

    features are those of shapefile sets. A pair counts if its common area is more than min_share of
    either side's. A feature without such a partner, one without a shape included, gives a row with
    nulls on the other side.
    """
    ensure_checkpoint_dir(features.sparkSession)
    shapes = features.withColumn("geometry", geo.to_lonlat("geometry", "crs"))
    measured = shapes.select(
        "layer_id", "source_path", "delivered_at", "feature_no", "NAMOBJ",
        F.coalesce(_edges("geometry"), F.array().cast("array<double>")).alias("edges"),
        *[c.alias(name) for name, c in geo.bounds("geometry").items()],
    ).withColumn("area", _common_areas("edges", "edges")).checkpoint()
    order = Window.partitionBy("layer_id").orderBy("delivered_at", "source_path")
    steps = measured.select("layer_id", "delivered_at", "source_path").distinct().select(
        "layer_id", F.col("source_path").alias("old_path"), F.lead("source_path").over(order).alias("new_path"),
    ).where("new_path IS NOT NULL")

    def side(name, *columns):
        return measured.select("layer_id", *[F.col(c).alias(f"{name}_{alias}") for c, alias in (
            ("source_path", "path"), ("feature_no", "feature_no"), *columns)])

    shape = ("edges", "edges"), ("area", "area")
    links = (_pairs(measured, steps)
             .join(side("old", *shape), ["layer_id", "old_path", "old_feature_no"])
             .join(side("new", *shape), ["layer_id", "new_path", "new_feature_no"])
             .withColumn("common", _common_areas("old_edges", "new_edges"))
             .select("layer_id", "old_path", "new_path", "old_feature_no", "new_feature_no",
                     (F.col("common") / F.col("old_area")).alias("share_of_old"),
                     (F.col("common") / F.col("new_area")).alias("share_of_new"))
             .where(F.greatest("share_of_old", "share_of_new") > min_share).checkpoint())

    def alone(name):
        key = ["layer_id", "old_path", "new_path", f"{name}_feature_no"]
        return side(name).join(steps, ["layer_id", f"{name}_path"]).join(links, key, "left_anti").select(*key)

    rows = links.unionByName(alone("old"), allowMissingColumns=True).unionByName(alone("new"), allowMissingColumns=True)
    for name in ("old", "new"):
        rows = rows.join(side(name, ("NAMOBJ", "name")), ["layer_id", f"{name}_path", f"{name}_feature_no"], "left")
    return rows.select("layer_id", "old_path", "new_path", "old_feature_no", "new_feature_no",
                       "old_name", "new_name", "share_of_old", "share_of_new")
