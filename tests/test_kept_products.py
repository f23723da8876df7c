"""Stores that outlast a run: lasting keys of the star schema, and published products of reports."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stuntlens.plans import files, history, publishing, warehouse
from stuntlens.work import fresh_dir

TABLES = ("report_manifest", "status_rows", "target_rows", "report_files", "village_boundaries", "boundary_files")


def copy_tables(spark, source, changes):
    """A folder with the tables of another, some of them changed."""
    folder = fresh_dir(spark, "tables")
    for name in TABLES:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        changes.get(name, lambda t: t)(table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_registry_keeps_and_never_reuses_keys(spark):
    def rows(values):
        return spark.createDataFrame([(v,) for v in values], "name string").repartition(4)

    registry = warehouse.KeyRegistry(spark, fresh_dir(spark, "keys"), "id", T.StructType([T.StructField("name", T.StringType())]))
    assert registry.add(rows(["b", "a", "a", None])).count() == 2
    first = {r.name: r.id for r in registry.read().collect()}
    assert sorted(first.values()) == [1, 2]
    registry.add(rows([f"n{k}" for k in range(200)] + ["a"]))
    registry.add(rows(["a"]))
    second = {r.name: r.id for r in registry.read().collect()}
    assert second.items() >= first.items() and sorted(second.values()) == list(range(1, 203))


def test_keys_outlast_new_reports_and_revisions(spark, data_root):
    base, out = os.path.join(data_root, "sf0.001"), fresh_dir(spark, "warehouse")
    last = spark.read.parquet(f"{base}/report_manifest.parquet").agg(F.max("submitted_at")).first()[0]
    early = copy_tables(spark, base, {"report_manifest": lambda t: t.where(F.col("submitted_at") < F.lit(last))})
    runs = [{(r.regency_code, r.puskesmas, r.desa): r for r in warehouse.maintain_star_schema(spark, folder, out).collect()}
            for folder in (early, base, base)]
    everything = {r.id_wilayah: r for r in warehouse.region_registry(spark, out).read().collect()}
    for run in runs:
        assert all((everything[r.id_wilayah].regency_code, everything[r.id_wilayah].puskesmas,
                    everything[r.id_wilayah].desa) == key for key, r in run.items())
    assert runs[1] == runs[2] and len(everything) == len({r[1:] for r in everything.values()})

    plain = history.upsert_latest_revision(spark, base)
    facts = warehouse.fact_store(spark, out).read()
    assert sum(r.fact_rows for r in runs[2].values()) == plain.count() == facts.count()
    same = ["report_id", "row_no", "target_row_no", "desa", "jumlah_stunting"]
    assert facts.select(*same).exceptAll(plain.select(*same)).isEmpty()
    months = {r.id_waktu: r.period for r in warehouse.month_registry(spark, out).read().collect()}
    assert all(months[r.id_waktu] == r.period for r in facts.select("id_waktu", "period").distinct().collect())


@pytest.fixture(scope="module")
def publications(spark, data_root):
    base, out = os.path.join(data_root, "sf0.001"), fresh_dir(spark, "publications")
    return base, out, {r.report_id: r for r in publishing.publish_uploaded_reports(spark, base, out).collect()}


def test_products_hold_what_the_result_counts(spark, publications):
    base, out, results = publications
    status = {r.report_id: r for r in files.file_report_status(spark, base).collect()}
    assert {i: r.ok for i, r in results.items()} == {i: r.ok for i, r in status.items()}
    assert all(r.message and (r.ok or (r.fact_rows, r.map_features, r.persen_stunting) == (0, 0, None)) for r in results.values())
    facts = {r.report_id: r for r in files.ingest_report_files(spark, base).groupBy("report_id").agg(
        F.count("*").alias("n"), F.sum("jumlah_stunting").alias("s"), F.sum("jumlah_ditimbang_d").alias("d")).collect()}
    for report, row in facts.items():
        assert results[report].fact_rows == row.n and results[report].persen_stunting == pytest.approx(100 * row.s / row.d)
    for product, column in publishing.COUNTED.items():
        held = dict(publishing.published(spark, out, product).groupBy("report_id").count().collect())
        assert held == {i: r[column] for i, r in results.items() if r[column]}
    maps = {}
    for r in publishing.published(spark, out, publishing.MAP).collect():
        maps.setdefault(r.report_id, []).append(r.value)
    assert {i: len(json.loads("\n".join(lines))["features"]) for i, lines in maps.items()} == {
        i: r.map_features for i, r in results.items() if r.map_features}


def test_a_crash_before_the_record_leaves_the_old_products(spark, publications, monkeypatch):
    base, out, results = publications
    before = sorted(publishing.published(spark, out, "fact").collect())
    broken = min(i for i, r in results.items() if r.ok)
    path = spark.read.parquet(f"{base}/report_manifest.parquet").where(F.col("report_id") == broken).first().status_path
    damaged = copy_tables(spark, base, {"report_files": lambda t: t.withColumn(
        "content", F.when(F.col("path") == path, F.lit(b"made up: no table").cast("binary")).otherwise(F.col("content")))})

    def crash(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(publishing, "write_feature_collections", crash)
        with pytest.raises(RuntimeError):
            publishing.publish_uploaded_reports(spark, damaged, out)
    assert sorted(publishing.published(spark, out, "fact").collect()) == before

    again = {r.report_id: r for r in publishing.publish_uploaded_reports(spark, damaged, out).collect()}
    assert not again[broken].ok and "no table" in again[broken].message
    assert {i: r for i, r in again.items() if i != broken} == {i: r for i, r in results.items() if i != broken}
    assert sorted(publishing.published(spark, out, "fact").collect()) == [r for r in before if r.report_id != broken]
