"""Tables for display and download, compared with values worked out by hand from the worked example."""

from __future__ import annotations

import math

import pytest

from stuntlens.operators import maps, rollups
from stuntlens.operators.cleaning import clean_status_rows
from stuntlens.operators.star import StarSchema
from stuntlens.schemas import STATUS_COUNTS
from tests import worked_example as wx


@pytest.fixture(scope="module")
def star(spark):
    return StarSchema(wx.manifest(spark), wx.status_rows(spark), wx.target_rows(spark))


@pytest.fixture(scope="module")
def facts(star):
    return star.facts.cache()


@pytest.fixture(scope="module")
def comparison(spark, star, facts):
    centres = rollups.centre_report(facts)
    return rollups.comparison_table(
        centres, maps.subdistrict_rates(star.accepted, facts, wx.boundaries(spark)), facts).cache()


def test_summary_lines(facts):
    rows = rollups.summary_table(rollups.regency_headline(rollups.centre_report(facts))).orderBy("seq").collect()
    assert [(r.seq, r.Indikator, r.Nilai) for r in rows] == [
        (1, "Total Balita Ditimbang", "242"), (2, "Total Stunting", "22"),
        (3, "Persentase Stunting Rata-rata", "inf%"), (4, "Total Kurang Gizi", "21"),
        (5, "Total Wasting", "6"), (6, "Jumlah Puskesmas", "3")]


def test_comparison_levels(comparison):
    got = {(r.level, r.seq): (r.name, r.jumlah_balita_ditimbang, r.jumlah_balita_stunting)
           for r in comparison.collect()}
    assert got == {
        ("Puskesmas", 1): ("ALFA", 150, 15), ("Puskesmas", 2): ("BETA", 92, 5), ("Puskesmas", 3): ("GAMA", 0, 2),
        ("Kecamatan", 1): ("Selatan", 122, 15), ("Kecamatan", 2): ("Utara", 190, 19),
        ("Desa", 1): ("SATU", 100, 5), ("Desa", 2): ("KEMBAR", 50, 10), ("Desa", 3): ("KEMBAR", 40, 4),
        ("Desa", 4): ("Dua", 32, 1), ("Desa", 5): ("NOL", 20, 0), ("Desa", 6): ("KOSONG", 0, 2)}


def test_ranking_and_labels(comparison):
    centres = comparison.where("level = 'Puskesmas'")
    assert [r.name for r in rollups.rank_regions(centres).orderBy("rank").collect()] == ["GAMA", "ALFA", "BETA"]
    assert [r.name for r in rollups.rank_regions(centres, "lowest", 2).orderBy("rank").collect()] == ["BETA", "ALFA"]
    assert [r.label for r in rollups.region_labels(centres).orderBy("seq").collect()] == [
        "10.0% (15 balita)", "5.4% (5 balita)", "inf% (2 balita)"]


def test_period_labels(spark, star):
    (row,) = rollups.period_labels(wx.manifest(spark), star.times).collect()
    assert (row.caption, row.footer) == ("Bulan MARET (Penarikan: 05 March 2025)", "5 MARET 2025")


def test_top_groups_on_the_map(spark, star, facts):
    bounds = wx.boundaries(spark)
    centres = maps.top_groups(maps.map_centre_rates(star.accepted, facts, bounds), "puskesmas").orderBy("rank").collect()
    assert [(r.puskesmas, r.detail) for r in centres][:2] == [("ALFA", "25 dari 200 balita"), ("BETA", "9 dari 112 balita")]
    areas = maps.top_groups(maps.map_subdistrict_rates(star.accepted, facts, bounds), "WADMKC").orderBy("rank").collect()
    assert [(r.WADMKC, r.detail) for r in areas] == [("Selatan", "15 dari 122 balita"), ("Utara", "19 dari 190 balita")]


def test_severity_colours(spark):
    table = spark.createDataFrame(
        [(1, 1, "Sangat Tinggi"), (1, 2, "Tinggi"), (1, 3, "Sedang"), (1, 4, "Rendah"), (1, 5, None)],
        "report_id long, seq int, Kategori string")
    assert [r.highlight for r in maps.severity_flags(table).orderBy("seq").collect()] == [
        "#ffcccc", "#ffe6cc", "#fff4cc", "#d4edda", "#d4edda"]


def test_village_names_and_label_points(spark, star, facts):
    bounds = wx.boundaries(spark)
    assert [r.NAMOBJ for r in maps.village_names(bounds).orderBy("seq").collect()] == ["Dua", "Kembar", "Satu", "Sepi"]
    points = maps.village_label_points(
        maps.map_layer(star.accepted, facts, bounds), maps.polygon_centroids(maps.lonlat_boundaries(bounds))).collect()
    assert sorted((r.feature_no, r.label) for r in points) == [
        (1, "Satu\n5.0%"), (2, "Kembar\n10.0%"), (2, "Kembar\n20.0%"),
        (3, "Kembar\n10.0%"), (3, "Kembar\n20.0%"), (4, "Dua\n3.1%")]
    (satu,) = [r for r in points if r.feature_no == 1]
    assert (satu.x, satu.y) == pytest.approx((108.5, -6.5))


def _meridian_arc(lat: float) -> float:
    """Metres along the WGS 84 ellipsoid from the equator to a latitude, summed in small steps."""
    a, f, n = 6378137.0, 1 / 298.257223563, 20000
    e2, step = f * (2 - f), math.radians(lat) / 20000
    return sum(a * (1 - e2) / (1 - e2 * math.sin((k + 0.5) * step) ** 2) ** 1.5 * step for k in range(n))


def test_projected_layers_become_degrees(spark):
    mercator = [(6378137 * math.radians(x), 6378137 * math.asinh(math.tan(math.radians(y))))
                for x, y in ((108, -7), (109, -6))]
    north, south = (1e7 - 0.9996 * _meridian_arc(lat) for lat in (6, 7))
    schema = wx.boundaries(spark).schema
    layers = spark.createDataFrame([
        ("M", 1, "A", "K", "R", "EPSG:3857", wx.rectangle(*mercator[0], *mercator[1])),
        # Both sides lie on the zone's central meridian, where the northing is the arc's length.
        ("U", 1, "B", "K", "R", "EPSG:32749", wx.rectangle(500000.0, south, 500000.0, north))], schema)
    found = {r.layer_id: (r.min_x, r.min_y, r.max_x, r.max_y)
             for r in maps.layer_extent(maps.lonlat_boundaries(layers)).collect()}
    assert found["M"] == pytest.approx((108, -7, 109, -6), abs=1e-8)
    assert found["U"] == pytest.approx((111, -7, 111, -6), abs=1e-8)


def test_counts_that_a_job_does_not_use_are_not_read(spark, tmp_path):
    cells = {"report_id": 1, "row_no": 5, "puskesmas": "WEST", "desa": "A"} | {c: str(k) for k, c in enumerate(STATUS_COUNTS)}
    spark.createDataFrame([cells, cells]).write.parquet(str(tmp_path / "rows"))
    cleaned = clean_status_rows(spark.read.parquet(str(tmp_path / "rows")))
    assert [r.asDict()[c] for r in cleaned.collect() for c in STATUS_COUNTS] == list(range(len(STATUS_COUNTS)))
    stunted = cleaned.select("report_id", "s")
    plan = stunted._jdf.queryExecution().executedPlan().toString()
    assert "tbu_pendek" in plan and "bbtb_obesitas" not in plan
