"""Reports delivered only as raw files: scan, validate, bind by position, then build facts.

Both sheets of a report are scanned in one pass over the files. A report fails, and yields no
rows, when its target sheet is not named or not delivered, when either file is unreadable, or
when a sheet is narrower than its layout (19 status columns, 6 target columns). Surviving
rows are bound to the sheet-row layout and go through exactly the cleaning and joins of
landed reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stuntlens.operators.star import StarSchema
from stuntlens.schemas import STATUS_COLUMNS, TARGET_COLUMNS
from stuntlens.sources.report_files import readable_rows


def _widths(scanned: DataFrame) -> DataFrame:
    """Per file: readable or not, and the widest row."""
    return scanned.groupBy("path").agg(
        F.max(F.when(F.col("error").isNull(), F.size("cells"))).alias("width"),
        F.max(F.col("error")).alias("error"),
    )


def file_report_status(manifest: DataFrame, files: DataFrame, scanned: DataFrame) -> DataFrame:
    """Per manifest report whose status file was delivered: ok flag and failure reason."""
    paths = files.select("path")
    reports = manifest.join(paths.withColumnRenamed("path", "status_path"), "status_path",
                            "left_semi")
    widths = _widths(scanned)
    s = widths.select(F.col("path").alias("status_path"), F.col("width").alias("s_width"),
                      F.col("error").alias("s_error"))
    t = widths.select(F.col("path").alias("target_path"), F.col("width").alias("t_width"),
                      F.col("error").alias("t_error"), F.lit(True).alias("t_found"))
    joined = reports.join(s, "status_path", "left").join(t, "target_path", "left")
    reason = (
        F.when(F.col("target_path").isNull(), F.lit("the manifest names no target sheet"))
        .when(F.col("t_found").isNull(), F.lit("the target file was not delivered"))
        .when(F.col("s_error").isNotNull(), F.concat(F.lit("status file: "), F.col("s_error")))
        .when(F.col("t_error").isNotNull(), F.concat(F.lit("target file: "), F.col("t_error")))
        .when(F.col("s_width") < len(STATUS_COLUMNS),
              F.lit(f"status sheet has fewer than {len(STATUS_COLUMNS)} columns"))
        .when(F.col("t_width") < len(TARGET_COLUMNS),
              F.lit(f"target sheet has fewer than {len(TARGET_COLUMNS)} columns"))
    )
    return joined.select(
        "report_id", reason.isNull().alias("ok"), reason.alias("reason"))


def bind_sheet_rows(rows: DataFrame, columns) -> DataFrame:
    """Sheet rows (report_id, row_no, cells) bound by position to named text columns."""
    return rows.select(
        "report_id", "row_no",
        *[F.get(F.col("cells"), i).alias(name) for i, name in enumerate(columns)],
    )


class FileReports:
    """Facts of the reports whose sheets exist only as raw files."""

    def __init__(self, manifest: DataFrame, files: DataFrame, scanned: DataFrame):
        self.status = file_report_status(manifest, files, scanned)
        good = manifest.join(self.status.where("ok").select("report_id"), "report_id", "left_semi")
        self.manifest = good
        sheets = readable_rows(scanned).where(F.col("row_no").isNotNull())
        status_rows = bind_sheet_rows(
            good.select("report_id", F.col("status_path").alias("path")).join(sheets, "path"),
            STATUS_COLUMNS)
        target_rows = bind_sheet_rows(
            good.select("report_id", F.col("target_path").alias("path")).join(sheets, "path"),
            TARGET_COLUMNS)
        self.star = StarSchema(good, status_rows, target_rows)

    @property
    def facts(self) -> DataFrame:
        return self.star.facts
