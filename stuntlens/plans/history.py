"""Jobs across months and revisions: the curated table, panels, trends, runs and spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stuntlens.operators import early_warning, maps, panels
from stuntlens.operators import rate_shifts, renamed_villages
from stuntlens.plans.context import ReportContext
from stuntlens.plans.curated import CuratedTable
from stuntlens.schemas import FACT_TABLE_COLUMNS, FACTS
from stuntlens.work import fresh_dir

CURATED_COLUMNS = ("regency_code", "period") + FACT_TABLE_COLUMNS


CURATED = T.StructType([T.StructField("regency_code", T.StringType()),
                        T.StructField("period", T.DateType()), *FACTS.fields])


def merge_latest_revisions(ctx: ReportContext, table_dir: str) -> CuratedTable:
    """Merge the good revisions among ctx's reports into the curated table at table_dir."""
    rows = ctx.candidate_facts.join(
        ctx.candidates.select("report_id", "regency_code", "period"), "report_id")
    table = CuratedTable(ctx.spark, table_dir, CURATED)
    table.merge(ctx.candidates, rows.select(*CURATED_COLUMNS))
    return table


def upsert_latest_revision(spark: SparkSession, base_dir: str,
                           table_dir: str | None = None) -> DataFrame:
    """Merge every good revision into the curated table and return its current rows."""
    ctx = ReportContext(spark, base_dir)
    table = merge_latest_revisions(ctx, table_dir or fresh_dir(spark, "curated_facts"))
    return table.read()


def regency_monthly_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return ReportContext(spark, base_dir).panel


def regency_ranking_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return panels.regency_ranking_by_period(ReportContext(spark, base_dir).panel)


def prevalence_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return panels.prevalence_rollup(ReportContext(spark, base_dir).curated)


def rolling_12_month_prevalence(spark: SparkSession, base_dir: str) -> DataFrame:
    return panels.rolling_12_month_prevalence(ReportContext(spark, base_dir).curated)


def subdistrict_monthly_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    rates = maps.subdistrict_rates(ctx.winners, ctx.candidate_facts, ctx.boundaries)
    keys = ctx.winners.select("report_id", "regency_code", "period")
    return rates.join(keys, "report_id").select(
        "regency_code", "period", "report_id", "nama_kecamatan", "jumlah_balita_ditimbang",
        "jumlah_balita_stunting", "persentase_stunting")


def prevalence_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return panels.prevalence_percentiles(ReportContext(spark, base_dir).curated)


def approx_prevalence_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return panels.approx_prevalence_quantiles(ReportContext(spark, base_dir).curated)


def approx_distinct_villages(spark: SparkSession, base_dir: str) -> DataFrame:
    return panels.approx_distinct_villages(ReportContext(spark, base_dir).curated)


def village_prevalence_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return ReportContext(spark, base_dir).trend


def smoothed_village_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return panels.smoothed_village_rates(ReportContext(spark, base_dir).trend)


def centre_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return panels.centre_month_over_month(ReportContext(spark, base_dir).curated)


def persistent_hotspot_villages(spark: SparkSession, base_dir: str) -> DataFrame:
    return panels.persistent_hotspot_villages(ReportContext(spark, base_dir).trend).select(
        "regency_code", "join_key", "start_period", "end_period", "months", "max_rate")


def coverage_gap_villages(spark: SparkSession, base_dir: str) -> DataFrame:
    return panels.coverage_gap_villages(ReportContext(spark, base_dir).trend).select(
        "regency_code", "join_key", "start_period", "end_period", "months")


def band_transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return panels.band_transition_matrix(ReportContext(spark, base_dir).trend)


def late_report_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return panels.late_report_audit(ReportContext(spark, base_dir).tables.manifest)


def report_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return panels.report_completeness(ReportContext(spark, base_dir).tables.manifest)


def revision_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return panels.revision_changes(ctx.candidates, ctx.candidate_facts)



def forecast_village_stunting(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return early_warning.forecast_village_stunting(ctx.trend, ctx.curated)


def report_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ReportContext(spark, base_dir)
    return early_warning.report_anomaly_scores(ctx.candidates, ctx.candidate_facts, ctx.trend)


def centre_rate_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months in which a centre's rate moved to a new level, with the levels before and after."""
    return rate_shifts.centre_rate_shifts(panels.centre_month_over_month(ReportContext(spark, base_dir).curated))


def renamed_village_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Villages spelled differently from one reported month to the next."""
    return renamed_villages.renamed_village_links(ReportContext(spark, base_dir).trend)
