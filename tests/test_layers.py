"""Delivered village layers: rings put together, the latest delivery kept, in any order of runs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stuntlens.plans import layers


def box(x, y, size, clockwise=True):
    ring = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return ring if clockwise else ring[::-1]


def test_latest_delivery_is_current_whatever_the_order(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    files = spark.read.parquet(os.path.join(base, "boundary_files.parquet"))
    days = sorted(r[0] for r in files.selectExpr("date(modification_time)").distinct().collect())
    for name, part in (("early", files.where(files.modification_time < str(days[3]))),
                       ("late", files.where(files.modification_time >= str(days[3])))):
        (tmp_path / name).mkdir()
        part.write.parquet(str(tmp_path / name / "boundary_files.parquet"))
        (tmp_path / name / "village_boundaries.parquet").symlink_to(os.path.join(base, "village_boundaries.parquet"))

    def rows(table):
        return sorted(table.drop("geometry").collect(), key=str)

    whole = rows(layers.refresh_boundary_layers(spark, base, str(tmp_path / "whole")))
    for order in (("early", "late"), ("late", "early", "late")):
        out = str(tmp_path / "-".join(order))
        for name in order:
            table = layers.refresh_boundary_layers(spark, str(tmp_path / name), out)
        assert rows(table) == whole
    failed = layers.unreadable_shapefile_sets(spark, base).collect()
    good = {r.source_path for r in layers.scan_boundary_shapefiles(spark, base).select("source_path").distinct().collect()}
    assert failed and all(r.reason and r.source_path not in good for r in failed)


def test_landed_layers_follow_their_table(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    landed = spark.read.parquet(os.path.join(base, "village_boundaries.parquet")).withColumn("layer_id", F.lit("landed only"))
    for name, table in (("old", landed), ("new", landed.withColumn("NAMOBJ", F.lit("renamed")))):
        (tmp_path / name).mkdir()
        table.write.parquet(str(tmp_path / name / "village_boundaries.parquet"))
        (tmp_path / name / "boundary_files.parquet").symlink_to(os.path.join(base, "boundary_files.parquet"))
        current = layers.refresh_boundary_layers(spark, str(tmp_path / name), str(tmp_path / "out")).where("layer_id = 'landed only'")
    assert current.count() == landed.count() and current.where("NAMOBJ != 'renamed'").isEmpty()
