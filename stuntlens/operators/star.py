"""Star schema: the village fact table, the region dimension and the time dimension.

A report is accepted when its manifest row names a target sheet and both of its sheets have
landed rows. Status rows are joined to target rows of the same report on the cleaned
(centre, village) key; duplicate target keys repeat the status row, and a status row with no
target gets a target of 0. Regions are the distinct raw (centre, village) pairs numbered in
first-seen order within each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stuntlens import functions as fx
from stuntlens.operators.cleaning import clean_status_rows, clean_target_rows, distinct_sheet_rows
from stuntlens.schemas import FACT_TABLE_COLUMNS, STATUS_COUNTS


def landed_report_ids(rows: DataFrame) -> DataFrame:
    """Distinct report ids of a sheet-row table (partially aggregated before the shuffle)."""
    return rows.select("report_id").distinct()


def accepted_reports(manifest: DataFrame, status_rows: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Manifest rows whose star schema can be built: a target sheet is named and both landed."""
    return (
        manifest.where(F.col("target_path").isNotNull())
        .join(landed_report_ids(status_rows), "report_id", "left_semi")
        .join(landed_report_ids(target_rows), "report_id", "left_semi")
    )


def joined_rows(clean_status: DataFrame, clean_target: DataFrame) -> DataFrame:
    """Status rows left-joined to target rows on (report_id, join_key), with blank keys dropped."""
    targets = clean_target.select(
        "report_id", "join_key", F.col("row_no").alias("target_row_no"),
        "sasaran_laki", "sasaran_perempuan", "sasaran_total",
    )
    return (
        clean_status.where(F.col("join_key") != "_")
        .join(targets.where(F.col("join_key") != "_"), ["report_id", "join_key"], "left")
        .withColumn("sasaran_total", F.coalesce("sasaran_total", F.lit(0.0)))
    )


def with_region_ids(joined: DataFrame) -> DataFrame:
    """Add id_wilayah: raw (centre, village) pairs numbered 1.. per report in first-seen order.

    A pair's first joined row is its smallest status row number, and distinct pairs never
    share a status row, so a dense rank over that number gives gap-free ids. Both windows are
    partitioned by report_id, so the rows are shuffled once.
    """
    pair = Window.partitionBy("report_id", "puskesmas", "desa")
    report = Window.partitionBy("report_id").orderBy("first_row_no")
    return (
        joined.repartition("report_id")
        .withColumn("first_row_no", F.min("row_no").over(pair))
        .withColumn("id_wilayah", F.dense_rank().over(report).cast("int"))
        .drop("first_row_no")
    )


def with_rates(rows: DataFrame) -> DataFrame:
    c = F.col
    return rows.withColumns({
        "id_waktu": F.lit(1),
        "jumlah_ditimbang_d": c("d"),
        "jumlah_kurang_gizi": c("u"),
        "jumlah_stunting": c("s"),
        "jumlah_wasting": c("w"),
        "persentase_ds": fx.village_rate("d", "sasaran_total"),
        "persen_kurang_gizi": fx.village_rate("u", "d"),
        "persen_stunting": fx.village_rate("s", "d"),
        "persen_wasting": fx.village_rate("w", "d"),
        "negative_count": F.greatest(*[c(x) < 0 for x in STATUS_COUNTS]),
    })


def wide_facts(clean_status: DataFrame, clean_target: DataFrame) -> DataFrame:
    """Fact rows with every cleaned status column kept (join_key, all 16 counts, flags)."""
    return with_rates(with_region_ids(joined_rows(clean_status, clean_target)))


def fact_table(wide: DataFrame) -> DataFrame:
    return wide.select(*FACT_TABLE_COLUMNS)


def region_dimension(wide: DataFrame) -> DataFrame:
    return wide.select("report_id", "id_wilayah", "puskesmas", "desa").dropDuplicates(
        ["report_id", "id_wilayah"]
    )


def time_dimension(accepted: DataFrame, status_rows: DataFrame) -> DataFrame:
    """One row per accepted report from the stamp in the first cell of its status sheet."""
    stamp_cells = distinct_sheet_rows(
        status_rows.where(F.col("row_no") == 1).select("report_id", "row_no", "no")
    )
    parts = fx.stamp_parts("no")
    return accepted.select("report_id").join(stamp_cells, "report_id", "left").select(
        "report_id", F.lit(1).alias("id_waktu"), *[v.alias(k) for k, v in parts.items()]
    )


def ingest_status(manifest: DataFrame, status_rows: DataFrame, target_rows: DataFrame,
                  facts: DataFrame) -> DataFrame:
    """Per manifest report with landed status rows: build success, message, fact row count."""
    landed = manifest.join(landed_report_ids(status_rows), "report_id", "left_semi")
    with_targets = landed_report_ids(target_rows).withColumn("has_targets", F.lit(True))
    fact_counts = facts.groupBy("report_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    no_target_path = F.col("target_path").isNull()
    no_target_rows = F.col("has_targets").isNull()
    ok = ~no_target_path & ~no_target_rows
    return (
        landed.select("report_id", "target_path")
        .join(with_targets, "report_id", "left")
        .join(fact_counts, "report_id", "left")
        .select(
            "report_id",
            ok.alias("ok"),
            F.when(no_target_path, F.lit("failed: the manifest names no target sheet"))
            .when(no_target_rows, F.lit("failed: the target sheet has no landed rows"))
            .otherwise(F.concat(F.lit("ok: "), F.coalesce("fact_rows", F.lit(0)).cast("string"),
                                F.lit(" fact rows built")))
            .alias("message"),
            F.when(ok, F.coalesce("fact_rows", F.lit(0))).otherwise(F.lit(0)).cast("long")
            .alias("fact_rows"),
        )
    )


class StarSchema:
    """Cleaned rows, facts and dimensions of the accepted reports of one set of landed tables."""

    def __init__(self, manifest: DataFrame, status_rows: DataFrame, target_rows: DataFrame):
        self.manifest = manifest
        self.status_rows = status_rows
        self.target_rows = target_rows
        self.accepted = accepted_reports(manifest, status_rows, target_rows)
        ids = self.accepted.select("report_id")
        self.clean_status = clean_status_rows(status_rows.join(ids, "report_id", "left_semi"))
        self.clean_target = clean_target_rows(target_rows.join(ids, "report_id", "left_semi"))
        self.wide = wide_facts(self.clean_status, self.clean_target)

    @property
    def facts(self) -> DataFrame:
        return fact_table(self.wide)

    @property
    def regions(self) -> DataFrame:
        return region_dimension(self.wide)

    @property
    def times(self) -> DataFrame:
        return time_dimension(self.accepted, self.status_rows)

    def ingest_status(self) -> DataFrame:
        return ingest_status(self.manifest, self.status_rows, self.target_rows, self.wide)
