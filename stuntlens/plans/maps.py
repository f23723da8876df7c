"""Jobs over village polygons: the map layer, its bands, rankings, geometry and exports."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from stuntlens import functions as fx
from stuntlens.operators import maps, merged_polygons, placed_villages, scan_clusters, simplified_borders, spatial
from stuntlens.plans.context import ReportContext
from stuntlens.sinks.files import write_feature_collections
from stuntlens.sinks.geojson import feature_json, geometry_json
from stuntlens.work import ensure_checkpoint_dir, fresh_dir

# Village looked up by default by the search-box jobs.
DEFAULT_VILLAGE = "Sukalestari"


def map_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    return ReportContext(spark, base_dir).map_layer


def village_map_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps.village_map_bands(ReportContext(spark, base_dir).map_layer)


def map_subdistrict_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return maps.map_subdistrict_rates(ctx.tables.manifest, ctx.facts, ctx.boundaries)


def subdistrict_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subdistrict polygons merged from those of their villages, coloured by stunting rate."""
    ctx = ReportContext(spark, base_dir)
    return merged_polygons.subdistrict_map(ctx.tables.manifest, map_subdistrict_rates(spark, base_dir), ctx.lonlat)


def map_centre_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return maps.map_centre_rates(ctx.tables.manifest, ctx.facts, ctx.boundaries)


def top_villages(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps.top_villages(ReportContext(spark, base_dir).map_layer)


def top_subdistricts(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    rates = maps.map_subdistrict_rates(ctx.tables.manifest, ctx.facts, ctx.boundaries)
    return maps.top_groups(rates, "WADMKC")


def top_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    rates = maps.map_centre_rates(ctx.tables.manifest, ctx.facts, ctx.boundaries)
    return maps.top_groups(rates, "puskesmas")


def subdistrict_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps.subdistrict_lookup(ReportContext(spark, base_dir).boundaries)


def subdistrict_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return ReportContext(spark, base_dir).subdistricts


def village_table(spark: SparkSession, base_dir: str, term: str = "",
                  sort_by: str = "Nama") -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return maps.village_table(ctx.accepted, ctx.facts, ctx.boundaries, term, sort_by)


def severity_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps.severity_flags(village_table(spark, base_dir))


def village_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps.village_names(ReportContext(spark, base_dir).boundaries)


def boundary_match_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return maps.boundary_match_audit(ctx.tables.manifest, ctx.facts, ctx.boundaries)


def boundaries_to_lonlat(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every polygon in lon/lat degrees, stored once as a table and read back."""
    ctx = ReportContext(spark, base_dir)
    out = out_dir or fresh_dir(spark, "boundaries_lonlat")
    ctx.lonlat.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def layer_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps.layer_extent(ReportContext(spark, base_dir).lonlat)


def subdistrict_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps.subdistrict_centroids(ReportContext(spark, base_dir).lonlat)


def village_label_points(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return maps.village_label_points(ctx.map_layer, ctx.centroids)


def find_village(spark: SparkSession, base_dir: str, name: str = DEFAULT_VILLAGE) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return maps.find_village(ctx.map_layer, ctx.centroids, name)


def village_focus_box(spark: SparkSession, base_dir: str, name: str = DEFAULT_VILLAGE) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    found = maps.find_village(ctx.map_layer, ctx.centroids, name)
    return maps.village_focus_box(ctx.tables.manifest, ctx.boundaries, found,
                                  maps.layer_extent(ctx.lonlat))


def polygon_shapes(lonlat: DataFrame) -> DataFrame:
    """The GeoJSON geometry of each polygon."""
    return lonlat.select("layer_id", "feature_no", geometry_json("geometry").alias("shape"))


def map_features(layer: DataFrame, shapes: DataFrame) -> DataFrame:
    """A GeoJSON feature for each row of a map layer, with the keys that order a report's features."""
    rows = layer.withColumn("fill_color", fx.map_fill_color("persen_stunting")).join(
        shapes, ["layer_id", "feature_no"], "left")
    return rows.select("report_id", "feature_no", "row_no", "target_row_no", feature_json().alias("feature_json"))


def export_map_geojson(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """GeoJSON feature per map row; one FeatureCollection file per report is written too.

    Every report repeats the polygons of its layer, so map rows and polygons are kept apart until the
    features are written or read.
    """
    ctx = ReportContext(spark, base_dir)
    ensure_checkpoint_dir(spark)
    features = map_features(ctx.map_layer.checkpoint(), polygon_shapes(ctx.lonlat).checkpoint())
    out = out_dir or fresh_dir(spark, "map_geojson")
    write_feature_collections(features, out, ["feature_no", "row_no", "target_row_no"])
    return features


def village_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    return spatial.village_adjacency(ReportContext(spark, base_dir).lonlat)


def hotspot_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return spatial.hotspot_clusters(ctx.map_layer, spatial.village_adjacency(ctx.lonlat))


def neighbour_mean_prevalence(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return spatial.neighbour_mean_prevalence(ctx.map_layer, spatial.village_adjacency(ctx.lonlat))


def fuzzy_village_name_match(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return spatial.fuzzy_village_name_match(ctx.accepted, ctx.facts, ctx.boundaries)



def _place_villages(ctx: ReportContext, lonlat: DataFrame, out: str) -> DataFrame:
    villages = posixpath.join(out, "villages")
    placed_villages.place_repeated_villages(ctx.accepted, ctx.star.clean_status, lonlat).write.mode(
        "overwrite").parquet(villages)
    placed = ctx.spark.read.parquet(villages)
    placed_villages.placed_subdistrict_rates(placed).write.mode("overwrite").parquet(
        posixpath.join(out, "subdistrict_rates"))
    return placed


def place_repeated_villages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each village on a polygon of its own, and the subdistrict rates that follow; both are written."""
    ctx = ReportContext(spark, base_dir)
    ensure_checkpoint_dir(spark)
    return _place_villages(ctx, ctx.lonlat.checkpoint(), out_dir or fresh_dir(spark, "placed_villages"))


def stunting_scan_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each report's strongest spatial cluster of stunting, with the chance of one as strong."""
    ctx = ReportContext(spark, base_dir)
    ensure_checkpoint_dir(spark)
    lonlat = ctx.lonlat.checkpoint()
    placed = _place_villages(ctx, lonlat, fresh_dir(spark, "placed_villages"))
    return scan_clusters.stunting_scan_clusters(placed, maps.report_layers(ctx.tables.manifest), lonlat)


def simplified_map_layer(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         tolerance: float = simplified_borders.TOLERANCE) -> DataFrame:
    """Village polygons with simplified borders; one GeoJSON file of them per report is written too."""
    ctx = ReportContext(spark, base_dir)
    ensure_checkpoint_dir(spark)
    simple = simplified_borders.simplified_layers(ctx.lonlat, tolerance).checkpoint()
    write_feature_collections(map_features(ctx.map_layer, polygon_shapes(simple)), out_dir or fresh_dir(spark, "simplified_geojson"),
                              ["feature_no", "row_no", "target_row_no"])
    return simple
