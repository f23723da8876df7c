"""Report files (HTML exports and workbooks) scanned into sheet rows on the executors.

The input is any DataFrame of files with `path` and `content` columns: the landed
report_files table, or `spark.read.format("binaryFile")` over an upload folder. Files are
decoded one at a time inside `mapInArrow`, so the work spreads over all executors; a file
that cannot be read yields a single row with its error and no sheet rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stuntlens import functions as fx
from stuntlens.sources import sheet_codecs
from stuntlens.sources.sheet_codecs import decode_report_file

SCANNED = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

BATCH_CELLS = 500_000

_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("format", pa.string()), ("row_no", pa.int32()),
    ("cells", pa.list_(pa.string())), ("error", pa.string()),
])


def _ship_by_value() -> None:
    import sys

    for module in (sheet_codecs, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)


def _decode_batches(batches):
    """mapInArrow body: the sheet rows of each file, or one error row, in batches of their own."""
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            fmt, rows, error = decode_report_file(path.as_py(), content.as_py())
            if error is not None:
                rows = [(None, None)]
            step = max(1, BATCH_CELLS // max(len(rows[0][1] or ()), 1))
            for part in (rows[k:k + step] for k in range(0, len(rows), step)):
                yield pa.RecordBatch.from_pydict({
                    "path": [path.as_py()] * len(part), "format": [fmt] * len(part),
                    "row_no": [row_no for row_no, _ in part], "cells": [cells for _, cells in part],
                    "error": [error] * len(part)}, schema=_ARROW_SCHEMA)


def scan_report_files(files: DataFrame) -> DataFrame:
    """Sheet rows of every file, plus one error row per unreadable file (one pass, both formats).

    The decoding functions are shipped to the Python workers by value, so executors need only
    PySpark and PyArrow, not this package. Compressed files take far longer to decode than to read, so
    they are dealt to a stated number of tasks instead of staying with the few that read the table.
    """
    _ship_by_value()
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "content").repartition(tasks, "path").mapInArrow(_decode_batches, SCANNED)


def readable_rows(scanned: DataFrame) -> DataFrame:
    return scanned.where(F.col("error").isNull()).select("path", "format", "row_no", "cells")


def failed_files(scanned: DataFrame) -> DataFrame:
    return scanned.where(F.col("error").isNotNull()).select(
        "path", "format", F.col("error").alias("reason"))


def scan_html_reports(files: DataFrame) -> DataFrame:
    """Sheet rows of the HTML exports: '.xls' files that are not ZIP archives."""
    html = files.where(
        F.lower(F.col("path")).endswith(".xls")
        & (F.substring(F.col("content"), 1, 4) != F.lit(bytearray(b"PK\x03\x04")))
    )
    return readable_rows(scan_report_files(html)).select("path", "row_no", "cells")


def scan_xlsx_reports(files: DataFrame) -> DataFrame:
    """Sheet rows of the workbooks: files whose content is a ZIP archive, whatever the name."""
    xlsx = files.where(F.substring(F.col("content"), 1, 4) == F.lit(bytearray(b"PK\x03\x04")))
    return readable_rows(scan_report_files(xlsx)).select("path", "row_no", "cells")


def report_banner(manifest: DataFrame, scanned: DataFrame) -> DataFrame:
    """Stamp text of every readable status file (first cell of sheet row 1) and its parts."""
    status_paths = manifest.select(F.col("status_path").alias("path")).distinct()
    rows = readable_rows(scanned).join(status_paths, "path", "left_semi")
    first = rows.groupBy("path").agg(
        F.max(F.when(F.col("row_no") == 1, F.get(F.col("cells"), 0))).alias("banner"))
    parts = fx.stamp_parts("banner")
    return first.select("path", "banner", *[v.alias(k) for k, v in parts.items()])
