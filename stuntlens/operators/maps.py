"""Village polygons joined to facts: the map layer and everything drawn or ranked from it.

Polygons are matched to facts by village name alone (trimmed, upper-cased, null matching
null), within the layer the report names. A name carried by m polygons and n facts gives
m x n map rows. Aggregates over the map are computed from per-name partial sums instead of
from the m x n rows, so a village name that repeats many times never becomes one large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stuntlens import functions as fx
from stuntlens.functions import geometry as geo

MAP_MEASURES = ("jumlah_ditimbang_d", "sasaran_total", "persentase_ds", "jumlah_stunting",
                "persen_stunting")
UNMATCHED_CENTRE = "N/A"
TOP_SIZE = 10


def _name_keys(name_col) -> list:
    """Equi-join keys for a name compared trimmed and upper-cased, with null equal to null."""
    k = fx.name_key(name_col)
    return [k.isNull().alias("nk_null"), F.coalesce(k, F.lit("")).alias("nk")]


def polygon_attributes(boundaries: DataFrame) -> DataFrame:
    """One row per polygon (copies removed) with its name keys, without geometry."""
    return boundaries.select("layer_id", "feature_no", "NAMOBJ", "WADMKC").distinct().select(
        "*", *_name_keys("NAMOBJ")
    )


def report_layers(reports: DataFrame) -> DataFrame:
    """(report_id, layer_id) of the given manifest rows that name a layer."""
    return reports.where(F.col("layer_id").isNotNull()).select("report_id", "layer_id")


def report_polygons(reports: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Every polygon of the layer each report names (attributes only)."""
    return report_layers(reports).join(polygon_attributes(boundaries), "layer_id")


def _fact_names(facts: DataFrame) -> DataFrame:
    return facts.select("*", *_name_keys("desa"))


def map_layer(reports: DataFrame, facts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Every polygon of each report's layer with each fact of the same name.

    reports are manifest rows; a report's polygons without a fact of their name (all of them,
    for a report without facts) get one row with centre 'N/A' and zero measures.
    """
    polys = report_polygons(reports, boundaries)
    f = _fact_names(facts).select(
        "report_id", "nk_null", "nk", "row_no", "target_row_no", "puskesmas", *MAP_MEASURES
    )
    joined = polys.join(f, ["report_id", "nk_null", "nk"], "left")
    matched = F.col("row_no").isNotNull()
    return joined.select(
        "report_id", "layer_id", "feature_no", "row_no", "target_row_no", "NAMOBJ", "WADMKC",
        F.when(matched, F.col("puskesmas")).otherwise(F.lit(UNMATCHED_CENTRE)).alias("puskesmas"),
        *[F.when(matched, F.col(m)).otherwise(F.lit(0.0)).alias(m) for m in MAP_MEASURES],
    )


def village_map_bands(layer: DataFrame) -> DataFrame:
    return layer.select(
        "report_id", "feature_no", "row_no", "target_row_no", "persen_stunting",
        fx.map_band_label("persen_stunting").alias("band"),
        fx.map_fill_color("persen_stunting").alias("fill_color"),
    )


def _name_sums(facts: DataFrame, by: list[str]) -> DataFrame:
    """Fact sums per report and name key (and optional extra columns)."""
    return _fact_names(facts).groupBy("report_id", "nk_null", "nk", *by).agg(
        F.sum("jumlah_stunting").alias("s"),
        F.sum("jumlah_ditimbang_d").alias("d"),
    )


def _polygon_counts(accepted: DataFrame, boundaries: DataFrame, by: list[str]) -> DataFrame:
    """Polygons per report, name key (and optional extra columns)."""
    return report_polygons(accepted, boundaries).groupBy("report_id", "nk_null", "nk", *by).agg(
        F.count(F.lit(1)).alias("polygons")
    )


def map_subdistrict_rates(accepted: DataFrame, facts: DataFrame,
                          boundaries: DataFrame) -> DataFrame:
    """Stunted and weighed sums per subdistrict over the map rows (repeated names multiply)."""
    polys = _polygon_counts(accepted, boundaries, ["WADMKC"]).where(F.col("WADMKC").isNotNull())
    sums = _name_sums(facts, [])
    per = polys.join(sums, ["report_id", "nk_null", "nk"], "left").groupBy(
        "report_id", "WADMKC"
    ).agg(
        F.coalesce(F.sum(F.col("s") * F.col("polygons")), F.lit(0.0)).alias("jumlah_stunting"),
        F.coalesce(F.sum(F.col("d") * F.col("polygons")), F.lit(0.0)).alias("jumlah_ditimbang_d"),
    )
    return per.withColumn("persen_stunting", fx.group_rate("jumlah_stunting", "jumlah_ditimbang_d"))


def map_centre_rates(accepted: DataFrame, facts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Stunted and weighed sums per centre over the map rows, with the unmatched 'N/A' group."""
    polys = _polygon_counts(accepted, boundaries, [])
    sums = _name_sums(facts, ["puskesmas"])
    matched = polys.join(sums, ["report_id", "nk_null", "nk"], "inner").groupBy(
        "report_id", "puskesmas"
    ).agg(
        F.sum(F.col("s") * F.col("polygons")).alias("jumlah_stunting"),
        F.sum(F.col("d") * F.col("polygons")).alias("jumlah_ditimbang_d"),
    )
    unmatched = polys.join(sums.select("report_id", "nk_null", "nk"),
                           ["report_id", "nk_null", "nk"], "left_anti").select(
        "report_id").distinct().select(
        "report_id", F.lit(UNMATCHED_CENTRE).alias("puskesmas"),
        F.lit(0.0).alias("jumlah_stunting"), F.lit(0.0).alias("jumlah_ditimbang_d"),
    )
    both = matched.unionByName(unmatched).groupBy("report_id", "puskesmas").agg(
        F.sum("jumlah_stunting").alias("jumlah_stunting"),
        F.sum("jumlah_ditimbang_d").alias("jumlah_ditimbang_d"),
    )
    return both.withColumn("persen_stunting", fx.group_rate("jumlah_stunting", "jumlah_ditimbang_d"))


def subdistrict_rates(accepted: DataFrame, facts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Per report and subdistrict: sums over every (fact, polygon) pair of the same name."""
    polys = _polygon_counts(accepted, boundaries, ["WADMKC"]).where(F.col("WADMKC").isNotNull())
    sums = _name_sums(facts, [])
    per = polys.join(sums, ["report_id", "nk_null", "nk"], "inner").groupBy(
        "report_id", F.col("WADMKC").alias("nama_kecamatan")
    ).agg(
        F.sum(F.col("d") * F.col("polygons")).alias("jumlah_balita_ditimbang"),
        F.sum(F.col("s") * F.col("polygons")).alias("jumlah_balita_stunting"),
    )
    return per.withColumn(
        "persentase_stunting",
        fx.group_rate("jumlah_balita_stunting", "jumlah_balita_ditimbang"),
    )


def _top(rows: DataFrame, order: list, n: int = TOP_SIZE) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("report_id").orderBy(*order))
    return rows.where(F.col("persen_stunting") > 0).withColumn("rank", rank).where(
        F.col("rank") <= n
    )


def top_villages(layer: DataFrame, n: int = TOP_SIZE) -> DataFrame:
    top = _top(layer, [F.col("persen_stunting").desc(), "feature_no",
                       F.col("row_no").asc_nulls_first(),
                       F.col("target_row_no").asc_nulls_first()], n)
    return top.select(
        "report_id", "rank", "feature_no", "NAMOBJ", "puskesmas", "persen_stunting",
        "jumlah_stunting", "jumlah_ditimbang_d",
        fx.count_of("jumlah_stunting", "jumlah_ditimbang_d").alias("detail"),
    )


def top_groups(rates: DataFrame, name: str, n: int = TOP_SIZE) -> DataFrame:
    top = _top(rates, [F.col("persen_stunting").desc(), F.col(name)], n)
    return top.select(
        "report_id", "rank", name, "persen_stunting", "jumlah_stunting", "jumlah_ditimbang_d",
        fx.count_of("jumlah_stunting", "jumlah_ditimbang_d").alias("detail"),
    )


def subdistrict_lookup(boundaries: DataFrame) -> DataFrame:
    """Per layer and cleaned village name: the subdistrict of the first polygon carrying it."""
    polys = polygon_attributes(boundaries).where(F.col("NAMOBJ").isNotNull())
    first = polys.groupBy("layer_id", F.col("nk").alias("name_clean")).agg(
        F.min(F.struct("feature_no", "WADMKC")).alias("first")
    )
    return first.select("layer_id", "name_clean", "first.WADMKC", "first.feature_no")


def village_table(accepted: DataFrame, facts: DataFrame, boundaries: DataFrame,
                  term: str = "", sort_by: str = "Nama") -> DataFrame:
    """The village detail table: subdistrict by lookup, category, search, sort and text formats.

    The subdistrict lookup is probed with the raw village name, so a village whose raw name is
    not already trimmed and upper-case gets 'N/A'.
    """
    lookup = subdistrict_lookup(boundaries).select(
        "layer_id", F.col("name_clean").alias("desa"), F.col("WADMKC").alias("kecamatan")
    )
    rows = facts.join(accepted.select("report_id", "layer_id"), "report_id").join(
        lookup, ["layer_id", "desa"], "left"
    )
    if term:
        rows = rows.where(F.coalesce(F.col("desa").rlike(term.upper()), F.lit(False)))
    keys = {
        "Nama": [F.col("desa").asc_nulls_last()],
        "% Stunting": [F.col("persen_stunting").desc_nulls_last()],
        "Jml Stunting": [F.col("jumlah_stunting").desc_nulls_last()],
        "Jml Ditimbang": [F.col("jumlah_ditimbang_d").desc_nulls_last()],
    }
    if sort_by not in keys:
        raise ValueError(f"unknown sort key {sort_by!r}; expected one of {tuple(keys)}")
    seq = F.row_number().over(Window.partitionBy("report_id").orderBy(
        *keys[sort_by], "row_no", F.col("target_row_no").asc_nulls_first()))
    return rows.select(
        "report_id", seq.alias("seq"),
        F.col("desa").alias("Desa"),
        F.coalesce("kecamatan", F.lit(UNMATCHED_CENTRE)).alias("Kecamatan"),
        F.col("puskesmas").alias("Puskesmas"),
        fx.grouped_int("sasaran_total").alias("Sasaran (Sa)"),
        fx.grouped_int("jumlah_ditimbang_d").alias("Ditimbang (D)"),
        fx.percent_text("persentase_ds").alias("Prevalensi Sasaran (D/Sa)"),
        fx.grouped_int("jumlah_stunting").alias("Stunting (S)"),
        fx.percent_text("persen_stunting").alias("Prevalensi Stunting (S/D)"),
        fx.grouped_int("jumlah_kurang_gizi").alias("Underweight (U)"),
        fx.percent_text("persen_kurang_gizi").alias("Prevalensi Underweight (U/D)"),
        fx.grouped_int("jumlah_wasting").alias("Wasting (W)"),
        fx.percent_text("persen_wasting").alias("Prevalensi Wasting (W/D)"),
        fx.table_category("persen_stunting").alias("Kategori"),
    )


def severity_flags(table: DataFrame) -> DataFrame:
    return table.select("report_id", "seq", "Kategori", fx.highlight("Kategori").alias("highlight"))


def village_names(boundaries: DataFrame) -> DataFrame:
    """Distinct raw polygon names per layer, numbered in code-point order."""
    names = boundaries.where(F.col("NAMOBJ").isNotNull()).select("layer_id", "NAMOBJ").distinct()
    seq = F.row_number().over(Window.partitionBy("layer_id").orderBy("NAMOBJ"))
    return names.select("layer_id", seq.alias("seq"), "NAMOBJ")


def boundary_match_audit(accepted: DataFrame, facts: DataFrame,
                         boundaries: DataFrame) -> DataFrame:
    """Per report with a layer: facts and polygons without a partner, repeated names, map rows."""
    layers = report_layers(accepted)
    fact_n = _fact_names(facts).join(layers, "report_id", "left_semi").groupBy(
        "report_id", "nk_null", "nk").agg(F.count(F.lit(1)).alias("n_f"))
    poly_n = _polygon_counts(accepted, boundaries, []).withColumnRenamed("polygons", "n_p")
    both = fact_n.join(poly_n, ["report_id", "nk_null", "nk"], "full_outer")
    n_f, n_p = F.coalesce("n_f", F.lit(0)), F.coalesce("n_p", F.lit(0))
    per = both.groupBy("report_id").agg(
        F.sum(n_f).alias("facts_total"),
        F.sum(F.when(n_p == 0, n_f).otherwise(0)).alias("facts_without_polygon"),
        F.sum(n_p).alias("polygons_total"),
        F.sum(F.when(n_f == 0, n_p).otherwise(0)).alias("polygons_without_fact"),
        F.count_if(~F.col("nk_null") & (n_p >= 2)).alias("repeated_names"),
        F.sum(F.when(n_f == 0, n_p).otherwise(n_p * n_f)).alias("map_rows"),
    )
    cols = ["facts_total", "facts_without_polygon", "polygons_total", "polygons_without_fact",
            "repeated_names", "map_rows"]
    return layers.select("report_id").join(per, "report_id", "left").select(
        "report_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def lonlat_boundaries(boundaries: DataFrame) -> DataFrame:
    """Polygons in lon/lat degrees; rows in unsupported coordinate systems are dropped."""
    return boundaries.where(F.col("crs").isin(*geo.SUPPORTED_CRS)).select(
        "layer_id", "feature_no", "NAMOBJ", "WADMKC", "WADMKK",
        geo.to_lonlat("geometry", "crs").alias("geometry"),
    )


def _centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Area-weighted planar centroids: shells add and holes subtract, whatever their direction.

    Coordinates are taken relative to a polygon's first vertex, so small polygons keep their precision.
    """
    for batch in batches:
        shapes = batch.column("geometry")
        parts = shapes.flatten()
        rings = parts.flatten()
        points = rings.flatten()
        n_parts, n_rings, n_points = (pc.fill_null(pc.list_value_length(c), 0).to_numpy(zero_copy_only=False)
                                      for c in (shapes, parts, rings))
        row = np.repeat(np.arange(len(shapes)), n_parts)
        row_of_ring = np.repeat(row, n_rings)
        ring = np.repeat(np.arange(len(rings)), n_points)
        owner = row_of_ring[ring]
        ends = np.cumsum(n_points)
        following = np.arange(1, len(points) + 1)
        following[ends[n_points > 0] - 1] = (ends - n_points)[n_points > 0]

        known = np.bincount(owner, minlength=len(shapes)) > 0
        known[row[parts.is_null().to_numpy(zero_copy_only=False)]] = False
        first = np.searchsorted(owner, np.arange(len(shapes)))
        moved, origins = [], []
        for axis in ("x", "y"):
            values = pc.struct_field(points, axis)
            known[owner[values.is_null().to_numpy(zero_copy_only=False)]] = False
            values = values.to_numpy(zero_copy_only=False)
            origins.append(np.append(values, np.nan)[first])
            moved.append(values - origins[-1][owner])
        x, y = moved
        cross = x * y[following] - x[following] * y
        double_area = np.bincount(ring, cross, len(rings))
        sign = np.sign(double_area) * np.where(np.arange(len(rings)) == np.repeat(np.cumsum(n_rings) - n_rings, n_rings), 1, -1)
        area = np.bincount(row_of_ring, sign * double_area, len(shapes)) / 2
        out = {name: batch.column(name) for name in ("layer_id", "feature_no")}
        for axis, v, origin in zip("xy", moved, origins):
            moment = np.bincount(row_of_ring, sign * np.bincount(ring, (v + v[following]) * cross, len(rings)), len(shapes)) / 6
            with np.errstate(divide="ignore", invalid="ignore"):
                out[axis] = pa.array(origin + moment / area, mask=~known | (area == 0))
        yield pa.record_batch(out)


def polygon_centroids(lonlat: DataFrame) -> DataFrame:
    """(layer_id, feature_no, x, y) of each polygon; x and y are null where it has no area."""
    return lonlat.select("layer_id", "feature_no", "geometry").mapInArrow(
        _centroids, "layer_id string, feature_no long, x double, y double")


def layer_extent(lonlat: DataFrame) -> DataFrame:
    b = geo.bounds("geometry")
    per = lonlat.select("layer_id", *[v.alias(k) for k, v in b.items()]).groupBy("layer_id").agg(
        F.min("min_x").alias("min_x"), F.min("min_y").alias("min_y"),
        F.max("max_x").alias("max_x"), F.max("max_y").alias("max_y"),
    )
    return per.withColumns({
        "centre_x": (F.col("min_x") + F.col("max_x")) / 2,
        "centre_y": (F.col("min_y") + F.col("max_y")) / 2,
    })


def subdistrict_centroids(lonlat: DataFrame) -> DataFrame:
    """Centroid of the union of each subdistrict's polygons (interiors assumed disjoint)."""
    m = geo.area_moments("geometry")
    parts = lonlat.where(F.col("WADMKC").isNotNull()).select(
        "layer_id", "WADMKC", m.alias("m")
    ).select(
        "layer_id", "WADMKC", F.col("m.area").alias("area"),
        (F.col("m.area") * F.col("m.ox") + F.col("m.mx")).alias("wx"),
        (F.col("m.area") * F.col("m.oy") + F.col("m.my")).alias("wy"),
    )
    tot = parts.groupBy("layer_id", "WADMKC").agg(
        F.sum("area").alias("area"), F.sum("wx").alias("wx"), F.sum("wy").alias("wy")
    )
    ok = F.col("area") != 0
    return tot.select(
        "layer_id", "WADMKC",
        F.when(ok, F.col("wx") / F.col("area")).alias("x"),
        F.when(ok, F.col("wy") / F.col("area")).alias("y"),
    )


def village_label_points(layer: DataFrame, centroids: DataFrame) -> DataFrame:
    label = F.concat(
        F.coalesce("NAMOBJ", F.lit("")), F.lit("\n"), fx.fixed("persen_stunting", 1), F.lit("%")
    )
    return layer.where(F.col("persen_stunting") > 0).join(
        centroids, ["layer_id", "feature_no"], "left"
    ).select("report_id", "feature_no", "row_no", "target_row_no", "x", "y", label.alias("label"))


def find_village(layer: DataFrame, centroids: DataFrame, name: str) -> DataFrame:
    """Per report, the first map row (by polygon, then fact order) whose raw name equals name."""
    first = F.row_number().over(Window.partitionBy("report_id").orderBy(
        "feature_no", F.col("row_no").asc_nulls_first(), F.col("target_row_no").asc_nulls_first()))
    hit = layer.where(F.col("NAMOBJ") == name).withColumn("k", first).where(F.col("k") == 1)
    return hit.join(centroids, ["layer_id", "feature_no"], "left").select(
        "report_id", "NAMOBJ", "feature_no", "persen_stunting",
        fx.truncated("jumlah_stunting").alias("jumlah_stunting"), "puskesmas", "x", "y",
    )


FOCUS_MARGIN = 0.02


def village_focus_box(accepted: DataFrame, boundaries: DataFrame, found: DataFrame,
                      extent: DataFrame) -> DataFrame:
    """Frame on the found village's centroid +/- 0.02 degrees, else on the layer's extent."""
    reports = report_polygons(accepted, boundaries).select("report_id", "layer_id").distinct()
    hits = found.select("report_id", F.lit(True).alias("hit"), F.col("x").alias("fx"),
                        F.col("y").alias("fy"))
    m = FOCUS_MARGIN
    hit = F.coalesce(F.col("hit"), F.lit(False))
    return reports.join(hits, "report_id", "left").join(extent, "layer_id", "left").select(
        "report_id",
        hit.alias("found"),
        F.when(hit, F.col("fx") - m).otherwise(F.col("min_x")).alias("min_x"),
        F.when(hit, F.col("fy") - m).otherwise(F.col("min_y")).alias("min_y"),
        F.when(hit, F.col("fx") + m).otherwise(F.col("max_x")).alias("max_x"),
        F.when(hit, F.col("fy") + m).otherwise(F.col("max_y")).alias("max_y"),
    )
