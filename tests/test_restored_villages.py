"""Village rows that cleaning loses or misreads. All sheets are made up for the tests."""

from __future__ import annotations

import os

import pytest

from stuntlens.operators.restored_villages import restated_rates, restored_villages, status_sheets
from stuntlens.plans import reports
from stuntlens.schemas import STATUS_COLUMNS
from stuntlens.sources.report_files import SCANNED


def cells(no, centre, village, weighed="10", stunted="2"):
    row = dict.fromkeys(STATUS_COLUMNS, "0") | {
        "no": no, "puskesmas": centre, "desa": village, "bbu_normal": weighed, "tbu_pendek": stunted}
    return [row[c] for c in STATUS_COLUMNS]


SHEET = [
    (1, cells("NO", "PUSKESMAS", "DESA")),
    (2, cells("1", "2", "3")),                       # column numbers
    (3, cells(" 1 ", "ALFA", "SATU")),               # a sheet without a banner starts early
    (4, cells("2", None, "DUA", "1.234", "100")),    # the centre stands on its first row only
    (5, cells("3", "NA", None)),
    (6, cells(None, "Jumlah ALFA", None, "1254", "104")),
    (7, cells("4", "WONOSARI", "TIGA", "20", "5")),  # a label word within a name
    (8, cells("4", "WONOSARI", "TIGA", "20", "5")),  # typed twice
    (9, cells("5", "BETA", "EMPAT", "12.5", "-")),
    (10, cells("TOTAL", None, None)),
]


def test_every_village_counts_once(spark):
    manifest = spark.createDataFrame([(1, "a.xls"), (2, "b.xls"), (3, "c.xls"), (4, "d.xls")], "report_id long, status_path string")
    schema = "report_id long, row_no int, " + ", ".join(f"{c} string" for c in STATUS_COLUMNS)
    landed = spark.createDataFrame([(r, n, *row) for r, n, row in [(1, *x) for x in SHEET] + [(1, *SHEET[3]), (9, *SHEET[3])]], schema)
    scanned = spark.createDataFrame(
        [("b.xls", "html", 5, [*cells("1", None, "LIMA"), "more"], None), ("a.xls", "html", 5, cells("1", "X", "Y"), None),
         ("c.xls", "html", 5, cells("1", "X", "Y")[:18], None), ("d.xls", "html", None, None, "no table")], SCANNED)
    sheets = status_sheets(manifest, landed, scanned)
    restored = restored_villages(sheets)
    assert [tuple(r) for r in restored.orderBy("report_id", "row_no").collect()] == [
        (1, 3, "ALFA", "SATU", 10.0, 0.0, 2.0, 0.0, False),
        (1, 4, "ALFA", "DUA", 1234.0, 0.0, 100.0, 0.0, False),
        (1, 5, "ALFA", None, 10.0, 0.0, 2.0, 0.0, False),
        (1, 7, "WONOSARI", "TIGA", 20.0, 0.0, 5.0, 0.0, False),
        (1, 9, "BETA", "EMPAT", 12.5, 0.0, 0.0, 0.0, True),
        (2, 5, None, "LIMA", 10.0, 0.0, 2.0, 0.0, False)]
    rates = {r.report_id: (r.rate_before, r.rate_after) for r in restated_rates(sheets, restored).collect()}
    assert rates == {1: (0.0, pytest.approx(100 * 109 / 1286.5)), 2: (None, 20.0)}


def test_landed_and_delivered_sheets_are_restored(spark, data_root, tmp_path):
    restored = reports.restore_lost_villages(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    rates = spark.read.parquet(str(tmp_path / "rates"))
    assert restored.select("report_id").distinct().count() == rates.where("rate_after IS NOT NULL").count() > 0
    assert not restored.where("NOT published").isEmpty() and not restored.where("published").isEmpty()
