"""Villages whose names are spelled differently from one reported month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stuntlens.operators.spatial import MAX_EDIT_DISTANCE, deletion_variants
from stuntlens.work import ensure_checkpoint_dir

MONTHS = ["regency_code", "period", "next_period"]


def _vanished_and_new(trend: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Names of a regency's month that its next reported month lacks, and names new in that one."""
    ensure_checkpoint_dir(trend.sparkSession)
    names = trend.select("regency_code", "period", F.col("join_key").alias("name")).distinct().checkpoint()
    pairs = names.select("regency_code", "period").distinct().withColumn(
        "next_period", F.lead("period").over(Window.partitionBy("regency_code").orderBy("period"))).where("next_period IS NOT NULL")
    old = names.join(pairs, ["regency_code", "period"])
    new = names.withColumnRenamed("period", "next_period").join(pairs, ["regency_code", "next_period"])
    by = [*MONTHS, "name"]
    return old.join(new, by, "left_anti").select(*by), new.join(old, by, "left_anti").select(*by)


def one_to_one(pairs: DataFrame, group: list[str], old: str, new: str, order: list[str]) -> DataFrame:
    """The pairs that remain when the first of each group in `order` is taken again and again, each time
    without the names taken before.

    A pair that comes first for both of its names is taken whatever happens to others, so each round
    takes all of these at once, in every group.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    left, taken = pairs.withColumn("place", F.struct(*order)).checkpoint(), []
    while not left.isEmpty():
        firsts = [F.min("place").over(Window.partitionBy(*group, name)) for name in (old, new)]
        best = left.withColumns({"of_old": firsts[0], "of_new": firsts[1]}).where(
            "place = of_old AND place = of_new").select(left.columns).checkpoint()
        taken.append(best)
        left = left.join(best.select(*group, old), [*group, old], "left_anti").join(
            best.select(*group, new), [*group, new], "left_anti").select(left.columns).checkpoint()
    result = pairs.limit(0)
    for best in taken:
        result = result.unionByName(best.drop("place"))
    return result


def renamed_village_links(trend: DataFrame, max_distance: int = MAX_EDIT_DISTANCE) -> DataFrame:
    """Links between names that end and names that begin from one month to the next, at an edit distance
    of at most max_distance, the closest first and each name once."""
    old, new = (names.withColumnRenamed("name", key).checkpoint() for names, key in
                zip(_vanished_and_new(trend), ("old_join_key", "new_join_key")))
    # Names recur from month to month, so a regency's are compared once for all its months.
    variants = [deletion_variants(names.select("regency_code", key).distinct(), key, max_distance)
                for names, key in ((old, "old_join_key"), (new, "new_join_key"))]
    near = variants[0].join(variants[1], ["regency_code", "variant"]).select(
        "regency_code", "old_join_key", "new_join_key").distinct().withColumn(
        "distance", F.levenshtein("old_join_key", "new_join_key")).where(F.col("distance") <= max_distance)
    pairs = old.join(near, ["regency_code", "old_join_key"]).join(new, [*MONTHS, "new_join_key"]).select(
        *MONTHS, "old_join_key", "new_join_key", "distance")
    return one_to_one(pairs, MONTHS, "old_join_key", "new_join_key", ["distance", "old_join_key", "new_join_key"])
