"""Binding, filtering and parsing of landed sheet rows.

A landed sheet row carries its report, its 1-based sheet row number and its cells as text,
bound to column names by position. Cleaning skips the three rows above the data, drops rows
without a centre name and header or subtotal rows (recognised by a label inside the centre
cell), cleans the names and turns count cells into numbers.

Sheet rows extracted twice carry identical cells, so one copy per (report_id, row_no) is kept.
The copies are removed after hashing rows on (report_id, join_key): that is the key the status
and target rows are joined on, so the de-duplication and the join share one shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stuntlens import functions as fx
from stuntlens.schemas import HEADER_ROWS, STATUS_COUNTS, TARGET_COUNTS, WEIGHT_FOR_AGE


def distinct_sheet_rows(rows: DataFrame) -> DataFrame:
    """One copy of every (report_id, row_no).

    Rows sharing (report_id, row_no) are identical copies, so a distinct over all columns keeps
    exactly one; unlike a keyed de-duplication it needs no per-group buffer and runs as a hash
    aggregate with map-side combining.
    """
    return rows.distinct()


def is_data_row() -> Column:
    """True for the sheet rows that cleaning keeps."""
    centre = F.col("puskesmas")
    return (F.col("row_no") > HEADER_ROWS) & ~fx.is_missing(centre) & ~fx.is_label_row(centre)


def _keep_data_rows(rows: DataFrame) -> DataFrame:
    return rows.where(is_data_row())


def _named(rows: DataFrame, counts) -> DataFrame:
    return rows.select(
        "report_id",
        "row_no",
        fx.cell_value("puskesmas").alias("puskesmas"),
        fx.cell_value("desa").alias("desa"),
        fx.join_key("puskesmas", "desa").alias("join_key"),
        *[fx.parse_count(c).alias(c) for c in counts],
    )


def _one_copy(rows: DataFrame, counts) -> DataFrame:
    """One copy of each row; counts that a job doesn't use are neither parsed nor moved for it."""
    names = [c for c in rows.columns if c not in counts]
    return rows.repartition("report_id", "join_key").groupBy(*names).agg(*[F.max(c).alias(c) for c in counts])


def clean_status_rows(status_rows: DataFrame) -> DataFrame:
    """Data rows of status sheets with cleaned names, join key, 16 counts and D, U, S, W."""
    return with_totals(_one_copy(_named(_keep_data_rows(status_rows), STATUS_COUNTS), STATUS_COUNTS))


def with_totals(rows: DataFrame) -> DataFrame:
    """Add the children weighed (d), underweight (u), stunted (s) and wasted (w) of each row."""
    c = F.col
    return rows.withColumns({
        "d": reduce(lambda a, b: a + b, [c(x) for x in WEIGHT_FOR_AGE]),
        "u": c("bbu_sangat_kurang") + c("bbu_kurang"),
        "s": c("tbu_sangat_pendek") + c("tbu_pendek"),
        "w": c("bbtb_gizi_buruk") + c("bbtb_gizi_kurang"),
    })


def clean_target_rows(target_rows: DataFrame) -> DataFrame:
    """Data rows of target sheets with cleaned names, join key and the three populations."""
    return _one_copy(_named(_keep_data_rows(target_rows), TARGET_COUNTS), TARGET_COUNTS)


def sheet_row_quarantine(status_rows: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Every sheet row that cleaning discards, with the first reason that applies."""

    def reasons(rows: DataFrame, sheet: str) -> DataFrame:
        centre = F.col("puskesmas")
        reason = (
            F.when(F.col("row_no") <= HEADER_ROWS, F.lit("header_skip"))
            .when(fx.is_missing(centre), F.lit("no_centre"))
            .when(fx.is_label_row(centre), F.lit("label_row"))
            .when(fx.join_key("puskesmas", "desa") == "_", F.lit("blank_key"))
        )
        return distinct_sheet_rows(rows.select("report_id", "row_no", "puskesmas", "desa")).select(
            F.lit(sheet).alias("sheet"), "report_id", "row_no", "puskesmas", "desa",
            reason.alias("reason"),
        ).where(F.col("reason").isNotNull())

    return reasons(status_rows, "status").unionByName(reasons(target_rows, "target"))


def unparseable_count_cells(status_rows: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Per report, sheet and count column: cells missing, and cells present but unreadable."""

    def counts(rows: DataFrame, sheet: str, columns) -> DataFrame:
        kept = distinct_sheet_rows(_keep_data_rows(rows))
        aggs = []
        for name in columns:
            cell = F.col(name)
            aggs.append(F.count_if(fx.is_missing(cell)).alias(f"m__{name}"))
            aggs.append(
                F.count_if(~fx.is_missing(cell) & ~fx.is_number_text(cell)).alias(f"u__{name}")
            )
        per_report = kept.groupBy("report_id").agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"m__{name}").alias("missing_cells"),
                F.col(f"u__{name}").alias("unparseable_cells"),
            )
            for name in columns
        ])).alias("c")
        return (
            per_report.select("report_id", stacked)
            .select(F.lit(sheet).alias("sheet"), "report_id", "c.*")
            .where((F.col("missing_cells") > 0) | (F.col("unparseable_cells") > 0))
            .select("report_id", "sheet", "column_name", "missing_cells", "unparseable_cells")
        )

    return counts(status_rows, "status", STATUS_COUNTS).unionByName(
        counts(target_rows, "target", TARGET_COUNTS)
    )


def report_layout_audit(status_rows: DataFrame) -> DataFrame:
    """Per status sheet: banner present, stamp readable, and data rows lost in the header skip."""
    rows = distinct_sheet_rows(status_rows.select("report_id", "row_no", "no", "desa"))
    first_cell = F.when(F.col("row_no") == 1, F.col("no"))
    whole_number = F.coalesce(F.col("no").rlike(r"^\s*\d+\s*$"), F.lit(False))
    return rows.groupBy("report_id").agg(
        F.coalesce(F.max(first_cell.rlike(r"Data Tanggal\s*:")), F.lit(False)).alias("has_banner"),
        F.coalesce(F.max(first_cell.rlike(fx.STAMP_PATTERN)), F.lit(False)).alias("stamp_parsed"),
        F.count_if(
            (F.col("row_no") <= HEADER_ROWS) & whole_number & ~fx.is_missing("desa")
        ).alias("skipped_data_rows"),
    )
