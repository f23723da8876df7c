"""One star schema over all regencies and months, with keys that last.

Each dimension has a registry: a table that only grows, in which a region or month gets its key once.
A run adds the regions it meets for the first time and then writes its facts with the registered keys,
so reruns, new reports and revisions of old ones never change a key or use it again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stuntlens import functions as fx
from stuntlens.plans.context import ReportContext
from stuntlens.plans.curated import CuratedTable
from stuntlens.plans.history import CURATED
from stuntlens.work import complete_versions, ensure_checkpoint_dir, fresh_dir, version_folder

WAREHOUSE = T.StructType([T.StructField(f.name, T.LongType() if f.name in ("id_wilayah", "id_waktu") else f.dataType)
                          for f in CURATED.fields])
ROW_BITS = 33  # monotonically_increasing_id() counts a partition's rows in its lowest bits


class KeyRegistry:
    """A number for each distinct row of some columns, given once. One job may add at a time.

    Every addition is a folder of its own, of which readers see those that are complete.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, columns: T.StructType):
        self.spark, self.path, self.key, self.columns = spark, path, key, columns
        self.schema = T.StructType([T.StructField(key, T.LongType()), *columns.fields])

    def read(self) -> DataFrame:
        folders = [version_folder(self.path, n) for n in complete_versions(self.spark, self.path)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def add(self, rows: DataFrame) -> DataFrame:
        """Give keys to the rows that have none yet; returns the registry. Rows with nulls get none."""
        ensure_checkpoint_dir(self.spark)
        known, names = self.read(), self.columns.names
        new = rows.select(*names).dropna().distinct().join(known, names, "left_anti").withColumn(
            "at", F.monotonically_increasing_id()).checkpoint()
        # Each partition numbers its own rows, after those of the partitions before it.
        part = F.shiftright("at", ROW_BITS)
        sizes = new.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
        before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
        starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))
        last = known.agg(F.max(self.key)).first()[0] or 0
        row = F.col("at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
        keyed = new.withColumn("part", part).join(F.broadcast(starts), "part").select(
            (F.col("start") + row + last + 1).alias(self.key), *names)
        if not new.isEmpty():
            number = max(complete_versions(self.spark, self.path), default=0) + 1
            keyed.write.mode("overwrite").parquet(version_folder(self.path, number))
        return self.read()


def region_registry(spark: SparkSession, out_dir: str) -> KeyRegistry:
    """Regions: a regency's pairs of cleaned centre and village names."""
    return KeyRegistry(spark, posixpath.join(out_dir, "dim_wilayah"), "id_wilayah", T.StructType(
        [T.StructField(name, T.StringType()) for name in ("regency_code", "puskesmas", "desa")]))


def month_registry(spark: SparkSession, out_dir: str) -> KeyRegistry:
    return KeyRegistry(spark, posixpath.join(out_dir, "dim_waktu"), "id_waktu", T.StructType(
        [T.StructField("period", T.DateType())]))


def fact_store(spark: SparkSession, out_dir: str) -> CuratedTable:
    return CuratedTable(spark, posixpath.join(out_dir, "fact"), WAREHOUSE)


def maintain_star_schema(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the star schema in out_dir up to the latest revisions; returns each region that has facts,
    with the months of its first and last ones and their number."""
    out = out_dir or fresh_dir(spark, "warehouse")
    ensure_checkpoint_dir(spark)
    ctx = ReportContext(spark, base_dir)
    facts = ctx.curated.drop("id_wilayah", "id_waktu").withColumns({
        "region_centre": fx.clean_name("puskesmas"), "region_village": fx.clean_name("desa")}).checkpoint()
    regions = region_registry(spark, out).add(facts.select(
        "regency_code", F.col("region_centre").alias("puskesmas"), F.col("region_village").alias("desa")))
    months = month_registry(spark, out).add(facts.select("period"))

    keys = regions.withColumnsRenamed({"puskesmas": "region_centre", "desa": "region_village"})
    keyed = facts.join(keys, ["regency_code", "region_centre", "region_village"]).join(months, "period")
    store = fact_store(spark, out)
    store.merge(ctx.winners, keyed.select(*WAREHOUSE.names))
    return store.read().groupBy("id_wilayah").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"), F.count("*").alias("fact_rows")
    ).join(regions, "id_wilayah").select(
        "id_wilayah", "regency_code", "puskesmas", "desa", "first_period", "last_period", "fact_rows")
