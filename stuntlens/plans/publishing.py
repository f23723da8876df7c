"""From uploaded files to published products: star schema, centre table, summary and map.

A run writes all products of its reports under a version number of its own and, last, the record of
which version of each report counts. Readers go by the newest complete record, so the products of a
report change together: after a crash between two writes the earlier ones still stand, and running
again replaces them. A report that fails has no products and stops no other.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stuntlens.operators import maps, rollups
from stuntlens.plans.context import ReportContext
from stuntlens.plans.layers import refresh_boundary_layers
from stuntlens.plans.maps import map_features, polygon_shapes
from stuntlens.schemas import CENTRE_COLUMNS, FACT_COLUMNS, REGION_COLUMNS, TIME_COLUMNS
from stuntlens.sinks.files import CSV_OPTIONS, write_feature_collections, write_partitioned_csv
from stuntlens.work import complete_versions, ensure_checkpoint_dir, fresh_dir, version_folder

MAP = "peta"
COUNTED = {"fact": "fact_rows", "dim_wilayah": "region_rows", "data_agregat_puskesmas": "centre_rows"}
RESULT = "report_id long, ok boolean, message string, fact_rows long, region_rows long, centre_rows long, map_features long, persen_stunting double"
RECORD = f"{RESULT}, version long"


def _record(spark: SparkSession, out_dir: str) -> DataFrame:
    """What became of each report, by the newest complete record."""
    path = posixpath.join(out_dir, "published")
    versions = complete_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], RECORD)
    return spark.read.schema(RECORD).parquet(version_folder(path, versions[-1]))


def published(spark: SparkSession, out_dir: str, product: str) -> DataFrame:
    """The current rows of a CSV product (all columns as text) or, for MAP, the lines of the GeoJSON
    files, with their report_id."""
    files = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
    folder = posixpath.join(out_dir, product)
    rows = files.text(folder) if product == MAP else files.csv(folder)
    current = _record(spark, out_dir).where("ok").select("report_id", "version")
    return rows.withColumns({c: F.col(c).cast("long") for c in ("report_id", "version")}).join(
        current, ["report_id", "version"], "left_semi").drop("version")


def publish_uploaded_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every report whose status file was uploaded; returns what became of each."""
    ensure_checkpoint_dir(spark)
    out = out_dir or fresh_dir(spark, "published_reports")
    reports, star = (ctx := ReportContext(spark, base_dir)).file_reports, ctx.file_reports.star
    star.wide = star.wide.checkpoint()
    status = reports.status.checkpoint()
    centres = rollups.centre_report(star.facts)
    headline = rollups.regency_headline(centres)
    layers = refresh_boundary_layers(spark, base_dir, posixpath.join(out, "boundary_layers"))
    features = map_features(maps.map_layer(reports.manifest, star.facts, layers), polygon_shapes(layers)).checkpoint()

    number = max(complete_versions(spark, posixpath.join(out, "published")), default=0) + 1
    tables = {
        "fact": (star.facts, FACT_COLUMNS, ["row_no", "target_row_no"]),
        "dim_wilayah": (star.regions, REGION_COLUMNS, ["id_wilayah"]),
        "dim_waktu": (star.times, TIME_COLUMNS, None),
        "data_agregat_puskesmas": (centres, CENTRE_COLUMNS, ["nama_kecamatan"]),
        "ringkasan_statistik": (rollups.summary_table(headline), ("Indikator", "Nilai"), ["seq"]),
    }
    counts = [features.groupBy("report_id").agg(F.count("*").alias("map_features"))]
    for name, (rows, columns, order) in tables.items():
        folder = posixpath.join(out, name, f"version={number}")
        write_partitioned_csv(rows, folder, columns, "report_id", order)
        if name in COUNTED:
            schema = T.StructType([*rows.select(*columns).schema.fields, T.StructField("report_id", T.LongType())])
            counts.append(spark.read.options(**CSV_OPTIONS).schema(schema).csv(folder).groupBy("report_id").agg(
                F.count("*").alias(COUNTED[name])))
    write_feature_collections(features, posixpath.join(out, MAP, f"version={number}"),
                              ["feature_no", "row_no", "target_row_no"])

    rows = reduce(lambda a, b: a.join(b, "report_id", "left"), counts, status).join(
        headline.select("report_id", "persen_stunting"), "report_id", "left")
    written = [F.coalesce(c, F.lit(0)).alias(c) for c in ("fact_rows", "region_rows", "centre_rows", "map_features")]
    new = rows.select("report_id", "ok", F.coalesce("reason", F.lit("published")).alias("message"), *written,
                      "persen_stunting", F.lit(number).cast("long").alias("version")).checkpoint()
    kept = _record(spark, out).join(new, "report_id", "left_anti")
    kept.unionByName(new).write.mode("overwrite").parquet(version_folder(posixpath.join(out, "published"), number))
    return new.drop("version")
