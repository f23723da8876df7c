"""Access to the landed tables of a deployment: manifest, sheet rows, polygons and raw files."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ("report_manifest", "status_rows", "target_rows", "village_boundaries", "report_files",
               "boundary_files")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table stored as Parquet under base_dir (a file or a folder named <name>.parquet)."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


@dataclass
class LandedTables:
    """The landed tables of one base folder, read lazily and at most once per object."""

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    @property
    def manifest(self) -> DataFrame:
        return self._get("report_manifest")

    @property
    def status_rows(self) -> DataFrame:
        return self._get("status_rows")

    @property
    def target_rows(self) -> DataFrame:
        return self._get("target_rows")

    @property
    def boundaries(self) -> DataFrame:
        return self._get("village_boundaries")

    @property
    def boundary_files(self) -> DataFrame:
        return self._get("boundary_files")

    @property
    def report_files(self) -> DataFrame:
        return self._get("report_files")

    def for_reports(self, manifest: DataFrame) -> LandedTables:
        """These tables with other manifest rows, and of the sheet rows and files only theirs."""
        ids = manifest.select("report_id")
        paths = manifest.select(F.explode(F.array("status_path", "target_path")).alias("path"))
        return LandedTables(self.spark, self.base_dir, {
            "report_manifest": manifest, "village_boundaries": self.boundaries,
            "status_rows": self.status_rows.join(ids, "report_id", "left_semi"),
            "target_rows": self.target_rows.join(ids, "report_id", "left_semi"),
            "report_files": self.report_files.join(paths, "path", "left_semi"),
        })
