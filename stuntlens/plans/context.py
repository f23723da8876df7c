"""One deployment's derived tables, built lazily from its landed tables and shared by the jobs.

Everything here is a lazy DataFrame; nothing is computed until a job writes or returns it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stuntlens.operators import maps, panels, rollups
from stuntlens.operators.file_reports import FileReports
from stuntlens.operators.star import StarSchema
from stuntlens.sources.report_files import scan_report_files
from stuntlens.sources.tables import LandedTables
from stuntlens.work import ensure_checkpoint_dir

CANDIDATE_COLUMNS = ("report_id", "regency_code", "period", "submitted_at", "layer_id")


class ReportContext:
    """Landed tables of one base folder and everything derived from them."""

    def __init__(self, spark: SparkSession, base_dir: str, tables: LandedTables | None = None):
        self.spark = spark
        self.tables = tables or LandedTables(spark, base_dir)

    # Landed reports -------------------------------------------------------------------
    @cached_property
    def star(self) -> StarSchema:
        t = self.tables
        return StarSchema(t.manifest, t.status_rows, t.target_rows)

    @property
    def accepted(self) -> DataFrame:
        return self.star.accepted

    @property
    def facts(self) -> DataFrame:
        return self.star.facts

    @cached_property
    def centres(self) -> DataFrame:
        return rollups.centre_report(self.facts)

    @cached_property
    def headline(self) -> DataFrame:
        return rollups.regency_headline(self.centres)

    # Raw report files ------------------------------------------------------------------
    @cached_property
    def scanned(self) -> DataFrame:
        """Sheet rows of the raw files, decoded once and checkpointed: several jobs read them
        (status side, target side, widths), and decoding is the only Python step."""
        ensure_checkpoint_dir(self.spark)
        return scan_report_files(self.tables.report_files).checkpoint()

    @cached_property
    def file_reports(self) -> FileReports:
        return FileReports(self.tables.manifest, self.tables.report_files, self.scanned)

    # Revisions ----------------------------------------------------------------------------
    @cached_property
    def candidates(self) -> DataFrame:
        """Good revisions: landed reports that built, and file-only reports that built."""
        from_rows = self.accepted.select(*CANDIDATE_COLUMNS)
        from_files = self.file_reports.manifest.join(
            from_rows.select("report_id"), "report_id", "left_anti").select(*CANDIDATE_COLUMNS)
        return from_rows.unionByName(from_files)

    @cached_property
    def candidate_facts(self) -> DataFrame:
        file_facts = self.file_reports.facts.join(
            self.accepted.select("report_id"), "report_id", "left_anti")
        return self.facts.unionByName(file_facts)

    @cached_property
    def winners(self) -> DataFrame:
        return panels.latest_revisions(self.candidates)

    @cached_property
    def curated(self) -> DataFrame:
        return panels.curated_facts(self.candidate_facts, self.winners)

    @cached_property
    def trend(self) -> DataFrame:
        return panels.village_prevalence_trend(self.curated)

    @cached_property
    def panel(self) -> DataFrame:
        return panels.regency_monthly_panel(self.curated)

    # Polygons -------------------------------------------------------------------------------
    @property
    def boundaries(self) -> DataFrame:
        return self.tables.boundaries

    @cached_property
    def lonlat(self) -> DataFrame:
        return maps.lonlat_boundaries(self.boundaries)

    @cached_property
    def map_layer(self) -> DataFrame:
        return maps.map_layer(self.tables.manifest, self.facts, self.boundaries)

    @cached_property
    def subdistricts(self) -> DataFrame:
        return maps.subdistrict_rates(self.accepted, self.facts, self.boundaries)

    @cached_property
    def centroids(self) -> DataFrame:
        return maps.polygon_centroids(self.lonlat)
