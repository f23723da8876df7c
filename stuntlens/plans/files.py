"""Jobs over raw report files: scans, stamps and facts for reports delivered only as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stuntlens.plans.context import ReportContext
from stuntlens.schemas import FACTS
from stuntlens.sinks.files import read_report_rows, write_report_rows
from stuntlens.sources import report_files as rf
from stuntlens.work import fresh_dir


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files of an upload folder as (path, modification_time, length, content)."""
    return spark.read.format("binaryFile").load(folder).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content")


def scan_html_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return rf.scan_html_reports(ReportContext(spark, base_dir).tables.report_files)


def scan_xlsx_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return rf.scan_xlsx_reports(ReportContext(spark, base_dir).tables.report_files)


def scan_mixed_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheet rows of every readable file with its format (one pass over all files)."""
    return rf.readable_rows(ReportContext(spark, base_dir).scanned)


def unreadable_report_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that gave no sheet rows, with the reason."""
    return rf.failed_files(ReportContext(spark, base_dir).scanned)


def report_banner(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return rf.report_banner(ctx.tables.manifest, ctx.scanned)


def ingest_report_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Facts of reports delivered as raw files, written partitioned by report_id and read back."""
    ctx = ReportContext(spark, base_dir)
    out = out_dir or fresh_dir(spark, "file_facts")
    write_report_rows(ctx.file_reports.facts, ctx.file_reports.status, out)
    return read_report_rows(spark, out, FACTS)


def file_report_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report delivered as files: whether it built, and why not."""
    return ReportContext(spark, base_dir).file_reports.status
