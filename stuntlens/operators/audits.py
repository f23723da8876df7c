"""Data-quality audits over cleaned rows and facts, for review before figures are published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stuntlens import functions as fx


def unmatched_target_audit(clean_status: DataFrame, clean_target: DataFrame) -> DataFrame:
    """Status rows with no target row, and target rows no status row used, per report."""
    cols = ["report_id", "row_no", "puskesmas", "desa", "join_key"]
    status = clean_status.select(*cols)
    target = clean_target.select(*cols)
    status_side = status.where(F.col("join_key") != "_").join(
        target.select("report_id", "join_key"), ["report_id", "join_key"], "left_anti"
    ).select("report_id", F.lit("status").alias("side"), "row_no", "puskesmas", "desa", "join_key")
    target_side = target.join(
        status.select("report_id", "join_key"), ["report_id", "join_key"], "left_anti"
    ).select("report_id", F.lit("target").alias("side"), "row_no", "puskesmas", "desa", "join_key")
    return status_side.unionByName(target_side)


def duplicate_target_keys(clean_status: DataFrame, clean_target: DataFrame) -> DataFrame:
    """Target keys given more than once in a report, with the fact rows they add."""
    dups = clean_target.groupBy("report_id", "join_key").agg(
        F.count(F.lit(1)).alias("target_rows")).where(F.col("target_rows") >= 2)
    status = clean_status.groupBy("report_id", "join_key").agg(
        F.count(F.lit(1)).alias("status_rows"))
    return dups.join(status, ["report_id", "join_key"], "left").select(
        "report_id", "join_key", "target_rows",
        F.coalesce("status_rows", F.lit(0)).cast("long").alias("status_rows"),
        (F.coalesce("status_rows", F.lit(0)) * (F.col("target_rows") - 1)).cast("long")
        .alias("extra_fact_rows"),
    )


def implausible_village_rows(wide_facts: DataFrame) -> DataFrame:
    """Fact rows whose counts contradict each other."""
    c = F.col
    flags = {
        "stunted_over_weighed": c("jumlah_stunting") > c("jumlah_ditimbang_d"),
        "cases_without_weighing": (c("jumlah_ditimbang_d") == 0) & (
            (c("jumlah_stunting") > 0) | (c("jumlah_kurang_gizi") > 0) | (c("jumlah_wasting") > 0)),
        "weighed_over_target": (c("sasaran_total") > 0)
        & (c("jumlah_ditimbang_d") > c("sasaran_total")),
        "negative_count": c("negative_count"),
    }
    any_flag = flags["stunted_over_weighed"]
    for v in list(flags.values())[1:]:
        any_flag = any_flag | v
    return wide_facts.where(any_flag).select(
        "report_id", "row_no", "target_row_no", "desa", *[v.alias(k) for k, v in flags.items()])


def centre_name_variants(facts: DataFrame) -> DataFrame:
    """Cleaned centre names that appear with several raw spellings within a report."""
    return facts.groupBy("report_id", fx.clean_name("puskesmas").alias("centre_clean")).agg(
        F.count_distinct("puskesmas").alias("variants"),
        F.count(F.lit(1)).alias("fact_rows"),
    ).where(F.col("variants") >= 2)
