"""Report-file decoding: hand-written HTML exports and small workbooks built in the test.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile

import pytest

from stuntlens.sources.sheet_codecs import decode_report_file, html_sheet_rows, xlsx_sheet_rows

BANNER_PAGE = b"""<html><body>
<p>Data Tanggal : 2025-03-05 14:07:59</p>
<table>
<tr><th rowspan="2">No</th><th rowspan="2">Puskesmas</th><th colspan="2">BB/U</th></tr>
<tr><th>Kurang</th><th>Normal</th></tr>
<tr><td>1</td><td rowspan="2"> ALFA </td><td>3</td><td>4</td></tr>
<tr><td>2</td><td>5</td><td>6</td></tr>
<tr><td colspan="2">Jumlah</td><td>8</td><td>10</td></tr>
</table>
<table><tr><td>second table</td></tr></table>
</body></html>"""


def test_html_banner_spans_and_first_table_only():
    rows, error = html_sheet_rows(BANNER_PAGE)
    assert error is None
    assert rows[0] == (1, ["Data Tanggal : 2025-03-05 14:07:59\n", None, None, None])
    assert rows[1] == (2, [None, None, None, None])
    assert rows[2] == (3, ["No", "Puskesmas", "BB/U", None])
    assert rows[3] == (4, [None, None, "Kurang", "Normal"])
    assert rows[4] == (5, ["1", "ALFA", "3", "4"])
    # The centre cell spans two villages: the second row keeps no centre.
    assert rows[5] == (6, ["2", None, "5", "6"])
    assert rows[6] == (7, ["Jumlah", None, "8", "10"])
    assert len(rows) == 7


def test_html_without_banner_starts_on_row_one():
    page = b"<table><tr><td>a</td><td>b</td></tr><tr><td>c</td></tr></table>"
    rows, error = html_sheet_rows(page)
    assert error is None
    assert rows == [(1, ["a", "b"]), (2, ["c", None])]


def test_html_failures_give_no_rows():
    assert html_sheet_rows(b"<p>no table here</p>") == ([], "no table found")
    rows, error = html_sheet_rows(b'<table><tr><td colspan="1.5">x</td></tr></table>')
    assert rows == [] and error == "span is not an integer"


def test_html_invalid_utf8_bytes_are_dropped():
    rows, error = html_sheet_rows(b"<table><tr><td>SUKA\xffMAJU</td></tr></table>")
    assert error is None and rows == [(1, ["SUKAMAJU"])]


def _workbook(cells: dict[str, tuple[str, str]], shared: list[str]) -> bytes:
    """A minimal .xlsx with one sheet; cells maps 'B3' to (type, value)."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    rows: dict[int, list[str]] = {}
    for ref, (kind, value) in cells.items():
        r = int("".join(ch for ch in ref if ch.isdigit()))
        if kind == "s":
            xml = f'<c r="{ref}" t="s"><v>{value}</v></c>'
        elif kind == "inline":
            xml = f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        else:
            xml = f'<c r="{ref}"><v>{value}</v></c>'
        rows.setdefault(r, []).append(xml)
    sheet = "".join(f'<row r="{r}">{"".join(c)}</row>' for r, c in sorted(rows.items()))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                   f"</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                   'Type="worksheet"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml",
                   f"<worksheet {ns}><sheetData>{sheet}</sheetData></worksheet>")
    return buf.getvalue()


def test_xlsx_cells_by_position_with_empty_rows():
    content = _workbook({
        "A1": ("s", "0"), "A3": ("s", "1"), "C3": ("n", "12"), "D4": ("n", "12.5"),
        "B4": ("inline", "BETA"),
    }, ["Data Tanggal : 2025-01-02 03:04:05", "No"])
    fmt, rows, error = decode_report_file("any.xls", content)
    assert (fmt, error) == ("xlsx", None)
    assert rows == [
        (1, ["Data Tanggal : 2025-01-02 03:04:05", None, None, None]),
        (2, [None, None, None, None]),
        (3, ["No", None, "12", None]),
        (4, [None, "BETA", None, "12.5"]),
    ]


def test_truncated_workbook_fails_alone():
    content = _workbook({"A1": ("n", "1")}, [])
    rows, error = xlsx_sheet_rows(content[: len(content) // 2])
    assert rows == [] and error.startswith("unreadable workbook")


@pytest.fixture(scope="module")
def files_df(spark):
    rows = [
        ("/up/status_1.xls", BANNER_PAGE),
        ("/up/target_1.xlsx", _workbook({"A1": ("n", "7")}, [])),
        ("/up/broken.xls", b"<p>nothing</p>"),
    ]
    return spark.createDataFrame(rows, "path string, content binary")


def test_mixed_scan_reads_both_formats_in_one_pass(spark, files_df):
    from stuntlens.sources.report_files import failed_files, readable_rows, scan_report_files

    scanned = scan_report_files(files_df).cache()
    formats = {r.path: r.format for r in readable_rows(scanned).collect()}
    assert formats == {"/up/status_1.xls": "html", "/up/target_1.xlsx": "xlsx"}
    failed = {r.path: r.reason for r in failed_files(scanned).collect()}
    assert failed == {"/up/broken.xls": "no table found"}


def test_cells_outside_a_sheet_fail_alone(spark):
    from stuntlens.sources.report_files import scan_report_files

    workbooks = {"far": {"A1": ("n", "1"), "A2000000": ("n", "2")}, "wide": {"XFE1": ("n", "1")}, "zero": {"A0": ("n", "1")},
                 "last": {"A1": ("n", "1"), "B1048576": ("n", "2")}, "good": {"A2": ("n", "7")}}
    files = spark.createDataFrame([(k, _workbook(v, [])) for k, v in workbooks.items()], "path string, content binary")
    rows = scan_report_files(files).groupBy("path", "error").count().collect()
    assert {(r.path, r.error, r["count"]) for r in rows} == {
        *((name, "a cell lies outside the sheet", 1) for name in ("far", "wide", "zero")),
        ("last", None, 1_048_576), ("good", None, 2)}


def test_files_of_one_partition_are_decoded_by_several_tasks(spark):
    from stuntlens.sources.report_files import scan_report_files

    files = spark.createDataFrame([(f"{k}.xls", b"made up: no table") for k in range(40)],
                                  "path string, content binary").coalesce(1)
    tasks = scan_report_files(files).selectExpr("path", "spark_partition_id() AS task").collect()
    assert len(tasks) == 40 and len({r.task for r in tasks}) > 1
