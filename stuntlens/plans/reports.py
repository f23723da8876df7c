"""Jobs over landed reports: cleaning, star schema, centre and regency tables, audits.

Each job takes a Spark session and the folder holding the landed tables and returns a
DataFrame; jobs that must persist their result write it and return what they read back.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stuntlens.operators import audits, cleaning, restored_villages, rollups
from stuntlens.plans.context import ReportContext
from stuntlens.schemas import FACTS, STATUS_COUNTS, TARGET_COUNTS
from stuntlens.sinks.files import read_report_rows, write_report_rows
from stuntlens.sources.report_files import scan_report_files
from stuntlens.work import ensure_checkpoint_dir, fresh_dir


def clean_status_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows of every landed status sheet: raw names, join key, parsed counts, D/U/S/W."""
    t = ReportContext(spark, base_dir).tables
    rows = cleaning.clean_status_rows(t.status_rows)
    return rows.select("report_id", "row_no", "puskesmas", "desa", "join_key", *STATUS_COUNTS,
                       "d", "u", "s", "w")


def clean_target_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows of every landed target sheet: raw names, join key and the three populations."""
    t = ReportContext(spark, base_dir).tables
    rows = cleaning.clean_target_rows(t.target_rows)
    return rows.select("report_id", "row_no", "puskesmas", "desa", "join_key", *TARGET_COUNTS)


def build_fact_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Village facts of every accepted report, written partitioned by report_id and read back.

    A report without a target sheet fails alone (see ingest_status). Writing a report again
    replaces its rows, and one that no longer builds has none.
    """
    ctx = ReportContext(spark, base_dir)
    out = out_dir or fresh_dir(spark, "fact_table")
    write_report_rows(ctx.facts, ctx.star.ingest_status(), out)
    return read_report_rows(spark, out, FACTS)


def region_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return ReportContext(spark, base_dir).star.regions


def time_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return ReportContext(spark, base_dir).star.times


def ingest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return ReportContext(spark, base_dir).star.ingest_status()


def sheet_row_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Discarded sheet rows with their reason, written to their own table and read back."""
    t = ReportContext(spark, base_dir).tables
    rows = cleaning.sheet_row_quarantine(t.status_rows, t.target_rows)
    out = out_dir or fresh_dir(spark, "sheet_row_quarantine")
    rows.write.mode("overwrite").partitionBy("sheet").parquet(out)
    return spark.read.parquet(out).select(
        "sheet", "report_id", "row_no", "puskesmas", "desa", "reason")


def unparseable_count_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ReportContext(spark, base_dir).tables
    return cleaning.unparseable_count_cells(t.status_rows, t.target_rows)


def report_layout_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.report_layout_audit(ReportContext(spark, base_dir).tables.status_rows)


def unmatched_target_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    star = ReportContext(spark, base_dir).star
    return audits.unmatched_target_audit(star.clean_status, star.clean_target)


def duplicate_target_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    star = ReportContext(spark, base_dir).star
    return audits.duplicate_target_keys(star.clean_status, star.clean_target)


def implausible_village_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.implausible_village_rows(ReportContext(spark, base_dir).star.wide)


def centre_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.centre_name_variants(ReportContext(spark, base_dir).facts)


def centre_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ReportContext(spark, base_dir).centres


def regency_headline(spark: SparkSession, base_dir: str) -> DataFrame:
    return ReportContext(spark, base_dir).headline


def summary_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.summary_table(ReportContext(spark, base_dir).headline)


def status_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.status_composition(ReportContext(spark, base_dir).headline)


def comparison_table(spark: SparkSession, base_dir: str, level: str | None = None) -> DataFrame:
    """Centres, subdistricts and villages as name, weighed, stunted and rate (all levels by default)."""
    ctx = ReportContext(spark, base_dir)
    return rollups.comparison_table(ctx.centres, ctx.subdistricts, ctx.facts, level)


def rank_regions(spark: SparkSession, base_dir: str, level: str = "Puskesmas",
                 order: str = "highest", n: int = rollups.DEFAULT_RANK_SIZE) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    rows = rollups.comparison_rows(level, ctx.centres, ctx.subdistricts, ctx.facts)
    return rollups.rank_regions(rows, order, n)


def region_labels(spark: SparkSession, base_dir: str, level: str | None = None) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return rollups.region_labels(
        rollups.comparison_table(ctx.centres, ctx.subdistricts, ctx.facts, level))


def comparison_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return rollups.comparison_row_counts(ctx.accepted, ctx.centres, ctx.subdistricts, ctx.facts)


def search_villages(spark: SparkSession, base_dir: str, term: str = "") -> DataFrame:
    return rollups.search_villages(ReportContext(spark, base_dir).facts, term)


def period_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return rollups.period_labels(ctx.tables.manifest, ctx.star.times)



def restore_lost_villages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Village rows of all status sheets with those that cleaning loses or misreads.

    Writes them as the table `villages`, and each report's stunting rate before and after as `rates`.
    """
    ensure_checkpoint_dir(spark)
    t = ReportContext(spark, base_dir).tables
    out = out_dir or fresh_dir(spark, "restored_villages")
    paths = t.manifest.join(t.status_rows, "report_id", "left_anti").select(F.col("status_path").alias("path"))
    scanned = scan_report_files(t.report_files.join(paths, "path", "left_semi")).checkpoint()
    sheets = restored_villages.status_sheets(t.manifest, t.status_rows, scanned)
    villages = posixpath.join(out, "villages")
    restored_villages.restored_villages(sheets).write.mode("overwrite").parquet(villages)
    restored = spark.read.parquet(villages)
    restored_villages.restated_rates(sheets, restored).write.mode("overwrite").parquet(posixpath.join(out, "rates"))
    return restored
