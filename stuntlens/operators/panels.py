"""Month-by-month views across reports: latest revisions, panels, trends, runs and spreads.

Every regency may submit a period more than once. Only the latest good revision of each
(regency_code, period) counts: the latest submitted_at wins, ties go to the larger report_id.
Groups here are per regency, village or centre over months, so they stay small no matter how
many regencies report; the cross-regency views use mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stuntlens import functions as fx
from stuntlens.operators.rollups import centre_report, regency_headline



def revision_order() -> list:
    """Latest arrival first; among equal arrival times the larger report_id."""
    return [F.col("submitted_at").desc(), F.col("report_id").desc()]

HOTSPOT_RATE = 20.0
MIN_RUN_MONTHS = 3
PERCENTILES = (25, 50, 75, 90)


def month_index(period) -> F.Column:
    """Months since year 0, so consecutive calendar months differ by exactly 1."""
    p = F.col(period) if isinstance(period, str) else period
    return F.year(p) * 12 + F.month(p)


def latest_revisions(candidates: DataFrame) -> DataFrame:
    """The winning candidate of each (regency_code, period)."""
    rank = F.row_number().over(
        Window.partitionBy("regency_code", "period").orderBy(*revision_order()))
    return candidates.withColumn("_k", rank).where(F.col("_k") == 1).drop("_k")


def curated_facts(facts: DataFrame, winners: DataFrame) -> DataFrame:
    """Fact rows of the winning revisions, with regency_code and period in front."""
    keys = winners.select("report_id", "regency_code", "period")
    return facts.join(keys, "report_id").select("regency_code", "period", *facts.columns)


def regency_monthly_panel(curated: DataFrame) -> DataFrame:
    """Headline figures of each regency and month from its winning revision."""
    heads = regency_headline(centre_report(curated))
    keys = curated.select("report_id", "regency_code", "period").distinct()
    return keys.join(heads, "report_id").select("regency_code", "period", *heads.columns)


def regency_ranking_by_period(panel: DataFrame) -> DataFrame:
    by_period = Window.partitionBy("period")
    ranked = Window.partitionBy("period").orderBy(F.col("persen_stunting").desc())
    return panel.select(
        "period", "regency_code", "persen_stunting",
        F.rank().over(ranked).cast("int").alias("rank"),
        F.count(F.lit(1)).over(by_period).cast("int").alias("n_regencies"),
    )


def prevalence_rollup(curated: DataFrame) -> DataFrame:
    """Centre, regency and all-regency sums per month in one table (one rollup)."""
    rows = curated.withColumn("centre_clean", fx.clean_name("puskesmas"))
    agg = rows.rollup("period", "regency_code", "centre_clean").agg(
        F.sum("jumlah_ditimbang_d").alias("d"),
        F.sum("jumlah_stunting").alias("s"),
        F.sum("jumlah_kurang_gizi").alias("u"),
        F.sum("jumlah_wasting").alias("w"),
        F.sum("sasaran_total").alias("t"),
        F.grouping_id().alias("_g"),
    )
    level = (F.when(F.col("_g") == 0, F.lit("centre"))
             .when(F.col("_g") == 1, F.lit("regency"))
             .when(F.col("_g") == 3, F.lit("all")))
    return agg.where(F.col("_g") < 7).select(
        level.alias("level"), "period", "regency_code", "centre_clean", "d", "s", "u", "w", "t",
        fx.null_rate("s", "d").alias("persen_stunting"),
        fx.null_rate("d", "t").alias("persen_ditimbang"),
    )


def rolling_12_month_prevalence(curated: DataFrame) -> DataFrame:
    monthly = curated.groupBy("regency_code", "period").agg(
        F.sum("jumlah_ditimbang_d").alias("md"), F.sum("jumlah_stunting").alias("ms"))
    w = Window.partitionBy("regency_code").orderBy(month_index("period")).rangeBetween(-11, 0)
    return monthly.select(
        "regency_code", "period",
        F.count(F.lit(1)).over(w).cast("int").alias("months_present"),
        F.sum("md").over(w).alias("d"),
        F.sum("ms").over(w).alias("s"),
    ).withColumn("rate", fx.null_rate("s", "d"))


def prevalence_percentiles(curated: DataFrame) -> DataFrame:
    """Nearest-rank percentiles of village rates per regency and month (sort-based, exact)."""
    rates = curated.where(F.col("jumlah_ditimbang_d") > 0).select(
        "regency_code", "period", F.col("persen_stunting").alias("rate"))
    grp = Window.partitionBy("regency_code", "period")
    ranked = rates.select(
        "*",
        F.row_number().over(grp.orderBy("rate")).alias("pos"),
        F.count(F.lit(1)).over(grp).alias("n"),
    )

    def at(k: int):
        target = F.floor((F.col("n") * k + 99) / 100)
        return F.max(F.when(F.col("pos") == target, F.col("rate"))).alias(f"p{k}")

    return ranked.groupBy("regency_code", "period").agg(
        F.first("n").cast("long").alias("n"), *[at(k) for k in PERCENTILES],
        F.max("rate").alias("max_rate"),
    )


def approx_prevalence_quantiles(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and the 90th percentile per month over all regencies, from mergeable sketches."""
    rates = curated.where(F.col("jumlah_ditimbang_d") > 0)
    q = F.percentile_approx("persen_stunting", [k / 100 for k in PERCENTILES], accuracy)
    agg = rates.groupBy("period").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("period", "n", *[F.col("q")[i].alias(f"p{k}")
                                       for i, k in enumerate(PERCENTILES)])


def approx_distinct_villages(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct villages (regency, key) and distinct cleaned names per month, by HyperLogLog++."""
    village = F.concat_ws("\u0001", "regency_code", fx.join_key("puskesmas", "desa"))
    return curated.groupBy("period").agg(
        F.approx_count_distinct(village, rsd).alias("villages"),
        F.approx_count_distinct(fx.clean_name("desa"), rsd).alias("names"),
    )


def _with_previous(monthly: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("period")
    return monthly.withColumns({
        "prev_period": F.lag("period").over(w),
        "prev_rate": F.lag("rate").over(w),
    }).withColumn("change", F.col("rate") - F.col("prev_rate"))


def village_prevalence_trend(curated: DataFrame) -> DataFrame:
    monthly = curated.groupBy(
        "regency_code", fx.join_key("puskesmas", "desa").alias("join_key"), "period"
    ).agg(F.sum("jumlah_ditimbang_d").alias("d"), F.sum("jumlah_stunting").alias("s"))
    monthly = monthly.withColumn("rate", fx.null_rate("s", "d"))
    return _with_previous(monthly, ["regency_code", "join_key"]).select(
        "regency_code", "join_key", "period", "d", "s", "rate", "prev_period", "prev_rate",
        "change")


def smoothed_village_rates(trend: DataFrame) -> DataFrame:
    """Village rates drawn toward their regency's rate of the month, the more the fewer children
    were weighed (the global empirical Bayes estimate).

    The regency's figures are sums over its villages of one month; villages without weighed
    children, or with a negative count, get no estimate and have no part in them.
    """
    usable = (F.col("d") > 0) & (F.col("s") >= 0)
    keys = ["regency_code", "period"]
    pooled = trend.where(usable).groupBy(*keys).agg(
        F.sum("d").alias("all_d"), (F.sum("s") / F.sum("d")).alias("m"), F.count("*").alias("n"))
    spread = trend.where(usable).join(pooled, keys).groupBy(*keys, "all_d", "m", "n").agg(
        F.sum(F.col("d") * (F.col("s") / F.col("d") - F.col("m")) ** 2).alias("squares")
    ).select(*keys, "m", F.greatest(
        F.lit(0.0), F.col("squares") / F.col("all_d") - F.col("m") * F.col("n") / F.col("all_d")).alias("v"))
    own = F.col("s") / F.col("d")
    weight = F.when(F.col("v") > 0, F.col("v") / (F.col("v") + F.col("m") / F.col("d"))).otherwise(0.0)
    return trend.join(spread, keys, "left").select(
        "regency_code", "join_key", "period", "d", "s", "rate",
        F.when(usable, 100 * (F.col("m") + weight * (own - F.col("m")))).alias("smoothed_rate"))


def centre_month_over_month(curated: DataFrame) -> DataFrame:
    monthly = curated.groupBy(
        "regency_code", fx.clean_name("puskesmas").alias("centre_clean"), "period"
    ).agg(F.sum("jumlah_ditimbang_d").alias("d"), F.sum("jumlah_stunting").alias("s"))
    monthly = monthly.withColumn("rate", fx.null_rate("s", "d"))
    return _with_previous(monthly, ["regency_code", "centre_clean"]).select(
        "regency_code", "centre_clean", "period", "d", "s", "rate", "prev_period", "prev_rate",
        "change")


def consecutive_runs(rows: DataFrame, keys: list[str], min_months: int = MIN_RUN_MONTHS,
                     extra=None) -> DataFrame:
    """Maximal runs of consecutive calendar months per key (gaps and islands), of min length."""
    w = Window.partitionBy(*keys).orderBy("period")
    island = month_index("period") - F.row_number().over(w)
    aggs = [F.min("period").alias("start_period"), F.max("period").alias("end_period"),
            F.count(F.lit(1)).cast("int").alias("months")]
    if extra is not None:
        aggs.append(extra)
    runs = rows.withColumn("_island", island).groupBy(*keys, "_island").agg(*aggs)
    return runs.where(F.col("months") >= min_months).drop("_island")


def persistent_hotspot_villages(trend: DataFrame) -> DataFrame:
    hot = trend.where(F.col("rate") > HOTSPOT_RATE)
    return consecutive_runs(hot, ["regency_code", "join_key"],
                            extra=F.max("rate").alias("max_rate"))


def coverage_gap_villages(trend: DataFrame) -> DataFrame:
    return consecutive_runs(trend.where(F.col("d") == 0), ["regency_code", "join_key"])


def band_transition_matrix(trend: DataFrame) -> DataFrame:
    rated = trend.where(F.col("rate").isNotNull()).select(
        "regency_code", "join_key", "period", fx.short_category("rate").alias("category"))
    w = Window.partitionBy("regency_code", "join_key").orderBy("period")
    moves = rated.select(
        "regency_code", F.col("period").alias("from_period"),
        F.col("category").alias("from_category"),
        F.lead("category").over(w).alias("to_category"),
        F.lead("period").over(w).alias("next_period"),
    ).where(F.col("next_period") == F.add_months("from_period", 1))
    return moves.groupBy("regency_code", "from_period", "from_category", "to_category").agg(
        F.count(F.lit(1)).alias("villages"))


def late_report_audit(manifest: DataFrame) -> DataFrame:
    """Reports that arrived after a report for a later period of the same regency."""
    firsts = manifest.groupBy("regency_code", "period").agg(
        F.min("submitted_at").alias("first_at"))
    later = Window.partitionBy("regency_code").orderBy(month_index("period")).rangeBetween(
        1, Window.unboundedFollowing)
    firsts = firsts.withColumn("first_later_submitted_at", F.min("first_at").over(later))
    delay = F.floor(
        F.timestamp_diff("MICROSECOND", "first_later_submitted_at", "submitted_at")
        / F.lit(86400 * 1000000)
    ).cast("int")
    return manifest.join(
        firsts.select("regency_code", "period", "first_later_submitted_at"),
        ["regency_code", "period"],
    ).where(F.col("first_later_submitted_at") < F.col("submitted_at")).select(
        "report_id", "regency_code", "period",
        F.col("submitted_at").cast("timestamp").alias("submitted_at"),
        F.col("first_later_submitted_at").cast("timestamp").alias("first_later_submitted_at"),
        delay.alias("delay_days"),
    )


def report_completeness(manifest: DataFrame) -> DataFrame:
    """Months between a regency's first and last period with no report."""
    spans = manifest.groupBy("regency_code").agg(
        F.min("period").alias("first"), F.max("period").alias("last"))
    months = spans.select(
        "regency_code",
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("period"))
    present = manifest.select("regency_code", "period")
    return months.join(present, ["regency_code", "period"], "left_anti")


def revision_changes(candidates: DataFrame, facts: DataFrame) -> DataFrame:
    """Village sums that changed between the last two good revisions of a regency period."""
    order = Window.partitionBy("regency_code", "period").orderBy(
        F.col("submitted_at").desc(), F.col("report_id").desc())
    last_two = candidates.withColumn("_k", F.row_number().over(order)).where(F.col("_k") <= 2)
    revised = last_two.groupBy("regency_code", "period").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("_k") == 1, F.col("report_id"))).alias("new_id"),
        F.max(F.when(F.col("_k") == 2, F.col("report_id"))).alias("old_id"),
    ).where(F.col("n") == 2)
    sums = facts.groupBy("report_id", fx.join_key("puskesmas", "desa").alias("join_key")).agg(
        F.sum("jumlah_ditimbang_d").alias("d"), F.sum("jumlah_stunting").alias("s"))
    new = revised.join(sums.withColumnRenamed("report_id", "new_id"), "new_id").select(
        "regency_code", "period", "join_key", F.col("new_id").alias("new_report_id"),
        F.col("d").alias("new_d"), F.col("s").alias("new_s"))
    old = revised.join(sums.withColumnRenamed("report_id", "old_id"), "old_id").select(
        "regency_code", "period", "join_key", F.col("old_id").alias("old_report_id"),
        F.col("d").alias("old_d"), F.col("s").alias("old_s"))
    both = new.join(old, ["regency_code", "period", "join_key"], "full_outer")
    changed = (
        F.col("new_report_id").isNull() | F.col("old_report_id").isNull()
        | (F.col("new_d") != F.col("old_d")) | (F.col("new_s") != F.col("old_s"))
    )
    return both.where(changed).select(
        "regency_code", "period", "join_key", "old_report_id", "new_report_id",
        "old_d", "new_d", "old_s", "new_s")
