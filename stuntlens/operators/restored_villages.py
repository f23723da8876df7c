"""Village rows of status sheets that cleaning loses or misreads.

Cleaning goes by row position and by words in the centre's name, so it loses villages of sheets without
a banner, of centres named on their first row only, and of centres with a label word in their name. It
also reads 1.234 as a little over one child. Here a village row is known by its running number instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stuntlens import functions as fx
from stuntlens.operators.cleaning import clean_status_rows, distinct_sheet_rows, is_data_row, with_totals
from stuntlens.operators.file_reports import bind_sheet_rows
from stuntlens.schemas import STATUS_COLUMNS, STATUS_COUNTS
from stuntlens.sources.report_files import readable_rows

# A whole number written with points between its thousands, such as 1.234 or 12.345.678.
GROUPED_NUMBER = r"^\s*\d{1,3}(\.\d{3})+\s*$"


def status_sheets(manifest: DataFrame, status_rows: DataFrame, scanned: DataFrame) -> DataFrame:
    """The status sheet rows of every report: the landed ones or, where none landed, its file's.

    scanned holds the sheet rows of report files. Sheets narrower than the layout give no rows.
    """
    landed = distinct_sheet_rows(status_rows.join(manifest, "report_id", "left_semi"))
    rows = readable_rows(scanned).where("row_no IS NOT NULL")
    wide = rows.groupBy("path").agg(F.max(F.size("cells")).alias("width")).where(F.col("width") >= len(STATUS_COLUMNS))
    missing = manifest.join(status_rows, "report_id", "left_anti").select("report_id", F.col("status_path").alias("path"))
    delivered = missing.join(wide, "path").join(rows, "path")
    return landed.select("report_id", "row_no", *STATUS_COLUMNS).unionByName(bind_sheet_rows(delivered, STATUS_COLUMNS))


def restored_villages(sheets: DataFrame) -> DataFrame:
    """Every village row of status sheets once, with its centre's name and its children as numbers.

    published tells whether cleaning keeps the row.
    """
    number = r"^[0-9]+$"
    villages = sheets.where(fx.strip_name("no").rlike(number)
                            & ~F.coalesce(fx.strip_name("desa").rlike(number), F.lit(False)))
    first = villages.groupBy("report_id", *STATUS_COLUMNS).agg(F.min("row_no").alias("row_no"))
    counts = {c: fx.parse_count(F.when(F.col(c).rlike(GROUPED_NUMBER), F.replace(c, F.lit("."), F.lit(""))).otherwise(
        F.col(c))) for c in STATUS_COUNTS}
    above = Window.partitionBy("report_id").orderBy("row_no")
    return with_totals(first.withColumns(counts)).select(
        "report_id", "row_no", F.last(fx.cell_value("puskesmas"), ignorenulls=True).over(above).alias("puskesmas"),
        fx.cell_value("desa").alias("desa"), "d", "u", "s", "w",
        F.coalesce(is_data_row(), F.lit(False)).alias("published"))


def restated_rates(sheets: DataFrame, restored: DataFrame) -> DataFrame:
    """Each report's pooled stunting rate as cleaning gives it and with all villages restored."""
    def pooled(rows, name):
        return rows.groupBy("report_id").agg(F.sum("d").alias("d"), F.sum("s").alias("s")).select(
            "report_id", fx.null_rate("s", "d").alias(name))

    return pooled(clean_status_rows(sheets), "rate_before").join(pooled(restored, "rate_after"), "report_id", "full")
