"""Counts for publication that reveal no small ones.

A hidden count can be worked out exactly when it is the only hidden one among a group's total and that
total's parts. So wherever a single count would be hidden, one more is hidden beside it. This goes from
the highest level down: a total hidden for its level's sake hides one of its parts in turn, and no count
is hidden without need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stuntlens import functions as fx
from stuntlens.work import ensure_checkpoint_dir

MIN_COUNT = 5
GROUP_KEYS = ("regency_code", "centre_clean", "village_clean")
LEVELS = ("all", "regency", "centre", "village")
MEASURES = {"stunting": "jumlah_stunting", "kurang_gizi": "jumlah_kurang_gizi", "wasting": "jumlah_wasting"}


def _keys(level: int) -> list[str]:
    """The columns that tell the groups of a level apart."""
    return ["period", "measure", *GROUP_KEYS[:level]]


def sums_by_level(facts: DataFrame) -> list[DataFrame]:
    """The sums of all measures at each level, each added up from the level below."""
    stacked = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(column).alias("value"))
                                 for name, column in MEASURES.items()]))
    rows = facts.select("period", "regency_code", fx.clean_name("puskesmas").alias("centre_clean"),
                        fx.clean_name("desa").alias("village_clean"), stacked)
    rows = rows.groupBy(*_keys(len(GROUP_KEYS))).agg(F.sum("value").alias("value")).checkpoint()
    levels = [rows]
    for level in reversed(range(len(GROUP_KEYS))):
        rows = rows.groupBy(*_keys(level)).agg(F.sum("value").alias("value"))
        levels.insert(0, rows)
    return levels


def _is_small(min_count: float):
    return (F.col("value") != 0) & (F.abs("value") < min_count)


def hide_small_counts(facts: DataFrame, min_count: float = MIN_COUNT) -> DataFrame:
    """The sums of every level as published: value is null where hidden.

    Counts above 0 and below min_count in absolute value are hidden, and as few others as keep them
    from being worked out. Of the parts of a total, the smallest count that isn't 0 is hidden first.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    small, hidden = _is_small(min_count), None
    published = []
    for level, sums in enumerate(sums_by_level(facts)):
        if level == 0:
            hidden = sums.withColumn("hidden", small)
        else:
            part = GROUP_KEYS[level - 1]
            cheapest = F.min(F.struct(small.alias("small"), (F.col("value") == 0).alias("zero"),
                                      F.abs("value").alias("size"), F.col(part).alias("part")))
            groups = sums.groupBy(*_keys(level - 1)).agg(F.count_if(small).alias("n_small"), cheapest.alias("cheapest"))
            lone = hidden.join(groups, _keys(level - 1)).select(
                *_keys(level - 1), F.when(F.col("n_small") + F.col("hidden").cast("int") == 1,
                                          F.col("cheapest.part")).alias("beside"))
            hidden = sums.join(lone, _keys(level - 1)).withColumn(
                "hidden", small | F.coalesce(F.col(part) == F.col("beside"), F.lit(False))).drop("beside")
        published.append(hidden.select(
            F.lit(LEVELS[level]).alias("level"), "period",
            *[(F.col(k) if i < level else F.lit(None).cast("string")).alias(k) for i, k in enumerate(GROUP_KEYS)],
            "measure", F.when(~F.col("hidden"), F.col("value")).alias("value")))
    whole = published[0]
    for rows in published[1:]:
        whole = whole.unionByName(rows)
    return whole


def revealing_groups(published: DataFrame, min_count: float = MIN_COUNT) -> DataFrame:
    """What a published table gives away: small counts shown, and groups of which exactly one count,
    the total or a part, is hidden. Empty for a table that is safe to publish."""
    faults = published.where(_is_small(min_count)).select("level", *_keys(len(GROUP_KEYS)))
    for level in range(len(GROUP_KEYS)):
        family = published.where(F.col("level").isin(LEVELS[level], LEVELS[level + 1]))
        faults = faults.unionByName(family.groupBy(*_keys(level)).agg(F.count_if(F.col("value").isNull()).alias("n")).where(
            "n = 1").select(F.lit(LEVELS[level]).alias("level"), *_keys(level)), allowMissingColumns=True)
    return faults
