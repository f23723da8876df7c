"""End-to-end checks of one small report whose every figure was worked out by hand."""

from __future__ import annotations

import math

import pytest

from stuntlens.operators import maps, rollups
from stuntlens.operators.star import StarSchema
from tests import worked_example as wx


@pytest.fixture(scope="module")
def star(spark):
    return StarSchema(wx.manifest(spark), wx.status_rows(spark), wx.target_rows(spark))


@pytest.fixture(scope="module")
def facts(star):
    return star.facts.cache()


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_fact_rows_match_hand_values(facts):
    rows = sorted(facts.collect(), key=lambda r: r.row_no)
    got = [(r.id_wilayah, r.desa, r.sasaran_total, r.jumlah_ditimbang_d, r.jumlah_stunting,
            r.jumlah_kurang_gizi, r.jumlah_wasting, r.persentase_ds, r.persen_stunting)
           for r in rows]
    assert got == [
        (1, "SATU", 125.0, 100.0, 5.0, 10.0, 3.0, 80.0, 5.0),
        (2, "KEMBAR", 50.0, 50.0, 10.0, 5.0, 2.0, 100.0, 20.0),
        (3, "KEMBAR", 80.0, 40.0, 4.0, 4.0, 1.0, 50.0, 10.0),
        (4, "Dua", 40.0, 32.0, 1.0, 2.0, 0.0, 80.0, 3.125),
        (5, "NOL", 0.0, 20.0, 0.0, 0.0, 0.0, 2000.0, 0.0),
        (6, "KOSONG", 0.0, 0.0, 2.0, 0.0, 0.0, 0.0, 200.0),
    ]
    nol = [r for r in rows if r.desa == "NOL"][0]
    assert nol.target_row_no is None and nol.sasaran_laki is None


def test_time_dimension_reads_the_stamp(star):
    (row,) = star.times.collect()
    assert (row.id_waktu, row.tahun, row.bulan, row.tanggal, row.jam, row.menit) == (
        1, 2025, "MARET", 5, 14, 7)


def test_centre_and_regency_figures(facts):
    centres = _by(rollups.centre_report(facts).collect(), "nama_kecamatan")
    assert centres[("ALFA",)].persentase_stunting == pytest.approx(10.0)
    assert centres[("BETA",)].persentase_stunting == pytest.approx(500 / 92)
    assert centres[("GAMA",)].persentase_stunting == math.inf
    head = rollups.regency_headline(rollups.centre_report(facts)).collect()[0]
    assert (head.total_ditimbang, head.total_sasaran, head.total_stunting,
            head.total_kurang_gizi, head.total_wasting) == (242, 295, 22, 21, 6)
    assert head.persen_ditimbang == pytest.approx(82.0339, abs=1e-4)
    assert head.persen_stunting == pytest.approx(9.0909, abs=1e-4)
    assert head.avg_stunting == math.inf
    comp = _by(rollups.status_composition(
        rollups.regency_headline(rollups.centre_report(facts))).collect(), "status")
    assert comp[("Normal",)].value == 193


def test_map_joins_and_group_rates(spark, star, facts):
    bounds = wx.boundaries(spark)
    layer = maps.map_layer(star.accepted, facts, bounds)
    assert layer.count() == 7
    sub = _by(maps.map_subdistrict_rates(star.accepted, facts, bounds).collect(), "WADMKC")
    assert (sub[("Utara",)].jumlah_stunting, sub[("Utara",)].jumlah_ditimbang_d) == (19, 190)
    assert (sub[("Selatan",)].jumlah_stunting, sub[("Selatan",)].jumlah_ditimbang_d) == (15, 122)
    rates = _by(maps.subdistrict_rates(star.accepted, facts, bounds).collect(), "nama_kecamatan")
    assert rates[("Utara",)].persentase_stunting == pytest.approx(10.0)
    centre = _by(maps.map_centre_rates(star.accepted, facts, bounds).collect(), "puskesmas")
    assert centre[("ALFA",)].persen_stunting == pytest.approx(12.5)
    assert centre[("BETA",)].persen_stunting == pytest.approx(900 / 112)
    assert centre[("N/A",)].persen_stunting == 0.0
    top = maps.top_villages(layer).orderBy("rank").collect()
    assert [(r.feature_no, r.persen_stunting) for r in top] == [
        (2, 20.0), (3, 20.0), (2, 10.0), (3, 10.0), (1, 5.0), (4, 3.125)]
    assert top[0].detail == "10 dari 50 balita"


def test_bands_lookup_and_formatting(spark, star, facts):
    bounds = wx.boundaries(spark)
    table = maps.village_table(star.accepted, facts, bounds).orderBy("seq").collect()
    by_name = {}
    for r in table:
        by_name.setdefault(r.Desa, []).append(r)
    assert by_name["SATU"][0].Kecamatan == "Utara"
    assert by_name["KEMBAR"][0].Kecamatan == "Utara"
    assert by_name["Dua"][0].Kecamatan == "N/A"
    assert by_name["Dua"][0]["Prevalensi Stunting (S/D)"] == "3.12%"
    assert by_name["NOL"][0]["Prevalensi Sasaran (D/Sa)"] == "2000.00%"
    assert by_name["SATU"][0].Kategori == "Rendah (<5%)"
    assert by_name["NOL"][0].Kategori is None
    bands = maps.village_map_bands(maps.map_layer(star.accepted, facts, bounds)).collect()
    colours = {(r.feature_no, r.persen_stunting): r.fill_color for r in bands}
    assert colours[(1, 5.0)] == "#ffcc80"
    assert colours[(2, 20.0)] == "#d9534f"
    assert colours[(5, 0.0)] == "#e0e0e0"


def test_search_counts(facts):
    (row,) = rollups.search_villages(facts, "kem").collect()
    assert (row.total_rows, row.match_rows) == (6, 2)
    (row,) = rollups.search_villages(facts, "dua").collect()
    assert row.match_rows == 0


def test_geometry_extent_and_centroids(spark):
    lonlat = maps.lonlat_boundaries(wx.boundaries(spark))
    (ext,) = maps.layer_extent(lonlat).collect()
    assert (ext.min_x, ext.min_y, ext.max_x, ext.max_y) == (108, -8, 111, -6)
    assert (ext.centre_x, ext.centre_y) == (109.5, -7)
    cents = _by(maps.subdistrict_centroids(lonlat).collect(), "WADMKC")
    assert cents[("Utara",)].x == pytest.approx(109.5) and cents[("Utara",)].y == pytest.approx(-6.5)
    assert cents[("Selatan",)].x == pytest.approx(109.5)
    assert cents[("Selatan",)].y == pytest.approx(-7.5)


def test_focus_box_on_first_polygon_of_a_name(spark, star, facts):
    bounds = wx.boundaries(spark)
    lonlat = maps.lonlat_boundaries(bounds)
    layer = maps.map_layer(star.accepted, facts, bounds)
    found = maps.find_village(layer, maps.polygon_centroids(lonlat), "Kembar")
    (box,) = maps.village_focus_box(star.accepted, bounds, found, maps.layer_extent(lonlat)).collect()
    assert box.found
    assert (box.min_x, box.min_y, box.max_x, box.max_y) == pytest.approx(
        (109.98, -6.52, 110.02, -6.48))
