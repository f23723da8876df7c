"""Damaged files, reruns, long chains and complete maps."""

from __future__ import annotations

import io
import json
import os
import random
import zipfile

from stuntlens.operators.components import connected_components
from stuntlens.operators.panels import smoothed_village_rates
from stuntlens.plans import maps
from stuntlens.sources.report_files import scan_report_files
from stuntlens.sources.sheet_codecs import html_sheet_rows

WORKBOOK = {
    "xl/workbook.xml": '<workbook xmlns:r="r"><sheets><sheet name="a" r:id="r1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="r1" Target="worksheets/a.xml"/></Relationships>',
    "xl/worksheets/a.xml": '<worksheet><sheetData><row r="1">' + '<c r="A1"><v>12</v></c>' * 50 + "</row></sheetData></worksheet>",
}


def workbook(compression=zipfile.ZIP_DEFLATED):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", compression) as archive:
        for name, text in WORKBOOK.items():
            archive.writestr(name, text)
    return out.getvalue()


def test_damaged_workbooks_fail_alone(spark):
    """Workbooks with bytes changed on purpose, one marked as encrypted and one oddly compressed."""
    rng, good = random.Random(9), workbook()
    files = {"good.xlsx": good, "short.xlsx": good[:200], "empty.xls": b"", "lzma.xlsx": workbook(zipfile.ZIP_LZMA)}
    files["encrypted.xlsx"] = good.replace(b"PK\x01\x02\x14\x03\x14\x00\x00", b"PK\x01\x02\x14\x03\x14\x00\x01")
    for k in range(150):
        bad = bytearray(good)
        for _ in range(6):
            bad[rng.randrange(4, len(bad))] = rng.randrange(256)
        files[f"bad{k}.xlsx"] = bytes(bad)
    scanned = scan_report_files(spark.createDataFrame(list(files.items()), "path string, content binary")).collect()
    assert {r.path for r in scanned} == set(files)
    assert [r.cells for r in scanned if r.path == "good.xlsx"] == [["12"]]
    assert all(r.error for r in scanned if r.path in ("short.xlsx", "empty.xls", "encrypted.xlsx"))


def test_spans_reach_down_and_stay_small():
    page = """<table><tr><td rowspan=2>a</td><td colspan=2>b</td></tr><tr><td>c</td><td rowspan=1000000000>d</td></tr>
              <tr><td>e</td><td>f</td><td>g</td></tr></table>"""
    assert html_sheet_rows(page.encode())[0] == [
        (1, ["a", "b", None, None]), (2, [None, "c", "d", None]), (3, ["e", "f", None, "g"])]
    rows, error = html_sheet_rows(b"<table><tr><td colspan=1000000000 rowspan=1000000000>a</td></tr></table>")
    assert rows == [] and error


def test_components_of_long_chains(spark):
    chain = spark.range(3000).selectExpr("(id * 7919) % 3001 AS a", "((id + 1) * 7919) % 3001 AS b")
    apart = spark.createDataFrame([(10_001, 10_000), (10_001, 10_002), (5000, 5000), (None, 5001)], "a long, b long")
    got = {r.node: r.component for r in connected_components(chain.unionByName(apart), "a", "b").collect()}
    assert got == dict.fromkeys(range(3001), 0) | dict.fromkeys((10_000, 10_001, 10_002), 10_000)


def test_every_map_row_is_a_feature(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "maps")
    features = maps.export_map_geojson(spark, base, out).collect()
    key = lambda r: (r.report_id, r.feature_no, r.row_no, r.target_row_no)
    layer = {key(r): r for r in maps.map_layer(spark, base).collect()}
    assert len(features) == len(layer) and {key(r) for r in features} == set(layer)
    assert any(r.row_no is None for r in features) and any(r.row_no and r.target_row_no is None for r in features)
    for r in features:
        properties = json.loads(r.feature_json)["properties"]
        assert all(properties[c] == layer[key(r)][c] for c in ("NAMOBJ", "WADMKC", "puskesmas", "persen_stunting"))
        assert properties["fill_color"].startswith("#")
    written = 0
    for folder in os.listdir(out):
        if folder.startswith("report_id="):
            parts = [os.path.join(out, folder, f) for f in os.listdir(os.path.join(out, folder)) if f.endswith(".txt")]
            assert len(parts) == 1
            with open(parts[0], encoding="utf-8") as file:
                written += len(json.load(file)["features"])
    assert written == len(layer)


def test_map_files_need_less_room_beside_them_than_they_take(spark, data_root, tmp_path):
    def size(folder):
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    kept = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = size(kept)
    maps.export_map_geojson(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "maps"))
    assert size(kept) - before < size(tmp_path / "maps") / 2


def test_small_villages_are_drawn_to_their_regency(spark):
    villages = [("A", "p", "v1", 10.0, 5.0), ("A", "p", "v2", 200.0, 100.0), ("A", "p", "v3", 400.0, 40.0),
                ("A", "p", "v4", 0.0, 3.0), ("A", "p", "v5", 9.0, -1.0), ("B", "p", "v1", 50.0, 0.0)]
    trend = spark.createDataFrame([(*v, None) for v in villages],
                                  "regency_code string, period string, join_key string, d double, s double, rate double")
    got = {(r.regency_code, r.join_key): r.smoothed_rate for r in smoothed_village_rates(trend).collect()}
    # By hand for A: D = 610, m = 145 / 610, and v = (sum of d * (s / d - m) ** 2) / D - m * 3 / D.
    m = 145 / 610
    v = (210 * (0.5 - m) ** 2 + 400 * (0.1 - m) ** 2) / 610 - m * 3 / 610
    for name, d, own in (("v1", 10, 0.5), ("v2", 200, 0.5), ("v3", 400, 0.1)):
        assert abs(got["A", name] - 100 * (m + v / (v + m / d) * (own - m))) < 1e-9
    assert got["A", "v1"] < got["A", "v2"] < 50
    assert got["A", "v4"] is None and got["A", "v5"] is None and got["B", "v1"] == 0
