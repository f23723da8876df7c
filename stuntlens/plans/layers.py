"""Jobs on delivered village layers: shapefile sets and the table of current layers."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stuntlens.functions import geometry as geo
from stuntlens.operators import village_lineage as lineage
from stuntlens.schemas import GEOMETRY
from stuntlens.sinks.files import write_partitioned_parquet
from stuntlens.sources.shapefiles import scan_shapefile_sets
from stuntlens.sources.tables import LandedTables
from stuntlens.work import ensure_checkpoint_dir, fresh_dir, path_exists

CURRENT = T.StructType([
    T.StructField("layer_id", T.StringType()), T.StructField("feature_no", T.LongType()),
    T.StructField("source_path", T.StringType()), T.StructField("NAMOBJ", T.StringType()),
    T.StructField("WADMKC", T.StringType()), T.StructField("WADMKK", T.StringType()),
    T.StructField("geometry", GEOMETRY), T.StructField("delivered_at", T.TimestampType()),
])


def scan_boundary_shapefiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The polygon features of every delivered shapefile set that can be read."""
    return scan_shapefile_sets(LandedTables(spark, base_dir).boundary_files).where(
        "error IS NULL").drop("error")


def unreadable_shapefile_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered shapefile sets that gave no features, with the reason."""
    return scan_shapefile_sets(LandedTables(spark, base_dir).boundary_files).where(
        "error IS NOT NULL").select("layer_id", "source_path", "delivered_at", F.col("error").alias("reason"))


def refresh_boundary_layers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep one current layer for each layer_id, in degrees: the latest delivery, or the landed
    polygons where none was delivered.

    A layer is replaced as a whole, and only by a later delivery than the table holds, so runs may
    repeat and deliveries may come in any order. Landed polygons are taken anew by each run.
    """
    ensure_checkpoint_dir(spark)
    table = posixpath.join(out_dir or fresh_dir(spark, "boundary_layers"), "layers")
    delivered = scan_boundary_shapefiles(spark, base_dir)
    landed = LandedTables(spark, base_dir).boundaries.select(
        "layer_id", "feature_no", F.lit(None).cast("string").alias("source_path"), "NAMOBJ", "WADMKC", "WADMKK",
        "crs", "geometry", F.lit(None).cast("timestamp").alias("delivered_at"))
    features = landed.unionByName(delivered).where(F.col("crs").isin(*geo.SUPPORTED_CRS)).checkpoint()
    version = F.struct("delivered_at", "source_path")  # nulls come first: landed layers are the oldest
    latest = features.groupBy("layer_id").agg(F.max(version).alias("version"))
    if path_exists(spark, table):
        held = spark.read.schema(CURRENT).parquet(table).groupBy("layer_id").agg(F.max(version).alias("held"))
        latest = latest.join(held, "layer_id", "left").where(
            "held IS NULL OR version > held OR version.delivered_at IS NULL AND held.delivered_at IS NULL").drop("held")
    new = features.join(latest, "layer_id").where(version.eqNullSafe(F.col("version"))).withColumn(
        "geometry", geo.to_lonlat("geometry", "crs")).select(*CURRENT.names).checkpoint()
    write_partitioned_parquet(new, table, ["layer_id"])
    return spark.read.schema(CURRENT).parquet(table).drop("delivered_at").select(*CURRENT.names[:-1])


def village_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The villages of each boundary delivery linked to those of the next by the area they share."""
    return lineage.village_lineage(scan_boundary_shapefiles(spark, base_dir))
