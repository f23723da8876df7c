"""A small hand-checked report: nine status rows, six target rows and five rectangles.

All names and numbers are made up for the tests. Expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt

from stuntlens.schemas import STATUS_COLUMNS, TARGET_COLUMNS

REPORT = 1
LAYER = "L1"
STAMP = "Data Tanggal : 2025-03-05 14:07:59"

# (no, puskesmas, desa, five bbu, five tbu, six bbtb) from sheet row 4 on.
STATUS_DATA = [
    ("1", "ALFA", "SATU", "2", "8", "85", "4", "1", "1", "4", "90", "4", "1", "1", "2", "90", "4", "2", "1"),
    ("2", "ALFA", "KEMBAR", "1", "4", "45", "0", "0", "4", "6", "40", "0", "0", "0", "2", "48", "0", "0", "0"),
    ("3", "BETA", "KEMBAR", "0", "4", "36", "0", "0", "1", "3", "36", "0", "0", "0", "1", "39", "0", "0", "0"),
    ("4", "BETA", "Dua", "-", "2", "30", "0", "0", "0", "1", "31", "0", "0", "0", "0", "32", "0", "0", "0"),
    ("5", "BETA", "NOL", "0", "0", "20", "0", "0", "0", "0", "20", "0", "0", "0", "0", "20", "0", "0", "0"),
    ("6", "GAMA", "KOSONG", "0", "0", "0", "0", "0", "1", "1", "0", "0", "0", "0", "0", "0", "0", "0", "0"),
    ("7", "WONOSARI", "HILANG", "0", "0", "9", "0", "0", "0", "0", "9", "0", "0", "0", "0", "9", "0", "0", "0"),
    ("8", None, "YATIM", "0", "0", "9", "0", "0", "0", "0", "9", "0", "0", "0", "0", "9", "0", "0", "0"),
    ("9", "Jumlah", None, "9", "9", "9", "9", "9", "9", "9", "9", "9", "9", "9", "9", "9", "9", "9", "9"),
]

TARGET_DATA = [
    ("1", "alfa", "satu", "60", "65", "125"),
    ("2", "ALFA", "KEMBAR", "25", "25", "50"),
    ("3", "BETA", "KEMBAR", "40", "40", "80"),
    ("4", "BETA", "DUA", "20", "20", "40"),
    ("5", "GAMA", "KOSONG", "0", "0", "0"),
    ("6", "GAMA", "LAIN", "5", "5", "10"),
]

# (feature_no, NAMOBJ, WADMKC, xmin, ymin, xmax, ymax)
RECTANGLES = [
    (1, "Satu", "Utara", 108, -7, 109, -6),
    (2, "Kembar", "Utara", 109, -7, 111, -6),
    (3, "Kembar", "Selatan", 108, -8, 109, -7),
    (4, "Dua", "Selatan", 109, -8, 110, -7),
    (5, "Sepi", "Selatan", 110, -8, 111, -7),
]


def rectangle(x0, y0, x1, y1):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return [[[{"x": float(x), "y": float(y)} for x, y in ring]]]


def _sheet(spark, data, columns, first_row):
    header = [
        (REPORT, 1, first_row) + (None,) * (len(columns) - 1),
        (REPORT, 2) + (None,) * len(columns),
        (REPORT, 3, "No", "Puskesmas", "Desa") + ("x",) * (len(columns) - 3),
    ]
    rows = header + [(REPORT, 4 + i) + tuple(r) for i, r in enumerate(data)]
    schema = "report_id long, row_no int, " + ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame(rows, schema)


def status_rows(spark):
    return _sheet(spark, STATUS_DATA, STATUS_COLUMNS, STAMP)


def target_rows(spark):
    return _sheet(spark, TARGET_DATA, TARGET_COLUMNS, "SASARAN BALITA")


def manifest(spark):
    from stuntlens.schemas import MANIFEST

    row = (REPORT, "R1", "Regency One", dt.date(2025, 3, 1), "MARET", dt.date(2025, 3, 5),
           dt.datetime(2025, 3, 6, 8, 0, 0), "status.xls", "target.xls", LAYER)
    return spark.createDataFrame([row], MANIFEST)


def boundaries(spark):
    from stuntlens.schemas import GEOMETRY
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("layer_id", T.StringType()), T.StructField("feature_no", T.LongType()),
        T.StructField("NAMOBJ", T.StringType()), T.StructField("WADMKC", T.StringType()),
        T.StructField("WADMKK", T.StringType()), T.StructField("crs", T.StringType()),
        T.StructField("geometry", GEOMETRY),
    ])
    rows = [(LAYER, f, n, k, "Regency One", "EPSG:4326", rectangle(x0, y0, x1, y1))
            for f, n, k, x0, y0, x1, y1 in RECTANGLES]
    return spark.createDataFrame(rows, schema)
