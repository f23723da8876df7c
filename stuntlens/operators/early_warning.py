"""Early-warning views over the village trend: next-month forecasts and report anomaly scores.

Both work from per-village monthly rates (one row per village and month), with running
statistics from ordered windows per village, so no village's history is ever paired with
itself month by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stuntlens import functions as fx
from stuntlens.operators.panels import month_index

# Weight of a month k months before the latest one in the village level: DECAY ** k.
DECAY = 0.5
# Months of history at which the village's own level and the regency's weigh the same.
SHRINK_MONTHS = 3.0
# A village rate is flagged when it sits this many standard deviations from its history.
FLAG_Z = 3.0
MIN_HISTORY = 3
# A report goes to review when its mean |z| or its share of flagged villages is this high.
REVIEW_MEAN_Z = 2.0
REVIEW_FLAGGED_SHARE = 0.1


def forecast_village_stunting(trend: DataFrame, curated: DataFrame) -> DataFrame:
    """Predicted stunting rate of each village for the month after its latest report.

    The village level is a recency-weighted mean of its monthly rates (weight 0.5 per month
    back); it is shrunk toward the regency's pooled rate of the village's latest month by
    n / (n + 3), n being the village's months with a rate.
    """
    rated = trend.where(F.col("rate").isNotNull())
    last = Window.partitionBy("regency_code", "join_key")
    with_last = rated.withColumn("last_idx", F.max(month_index("period")).over(last)).withColumn(
        "w", F.pow(F.lit(DECAY), F.col("last_idx") - month_index("period")))
    village = with_last.groupBy("regency_code", "join_key").agg(
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).cast("int").alias("months_observed"),
        (F.sum(F.col("w") * F.col("rate")) / F.sum("w")).alias("village_level"),
    )
    regency = curated.groupBy("regency_code", "period").agg(
        fx.null_rate(F.sum("jumlah_stunting"), F.sum("jumlah_ditimbang_d")).alias("regency_level"))
    joined = village.join(
        regency.withColumnRenamed("period", "last_period"), ["regency_code", "last_period"], "left")
    n = F.col("months_observed").cast("double")
    weight = n / (n + F.lit(SHRINK_MONTHS))
    predicted = F.when(
        F.col("regency_level").isNull(), F.col("village_level")
    ).otherwise(weight * F.col("village_level") + (1 - weight) * F.col("regency_level"))
    return joined.select(
        "regency_code", "join_key", "last_period",
        F.add_months("last_period", 1).alias("forecast_period"),
        "months_observed", "village_level", "regency_level", predicted.alias("predicted_rate"),
    )


def report_anomaly_scores(candidates: DataFrame, candidate_facts: DataFrame,
                          trend: DataFrame) -> DataFrame:
    """Per good report: how far its village rates are from the same villages' earlier months.

    Each village's history is the running mean and standard deviation of its monthly rates
    before the report's month (latest revisions only). Villages with at least three earlier
    rates are scored by |z|; the report's score is the mean |z|, with the count above 3.
    """
    order = Window.partitionBy("regency_code", "join_key").orderBy("period").rowsBetween(
        Window.unboundedPreceding, -1)
    hist = trend.where(F.col("rate").isNotNull()).select(
        "regency_code", "join_key", "period",
        F.count("rate").over(order).alias("h_n"),
        F.avg("rate").over(order).alias("h_mean"),
        F.stddev_samp("rate").over(order).alias("h_sd"),
    )
    rates = candidate_facts.join(candidates.select("report_id", "regency_code", "period"),
                                 "report_id").groupBy(
        "report_id", "regency_code", "period",
        fx.join_key("puskesmas", "desa").alias("join_key"),
    ).agg(fx.null_rate(F.sum("jumlah_stunting"), F.sum("jumlah_ditimbang_d")).alias("rate"))
    scored = rates.where(F.col("rate").isNotNull()).join(
        hist, ["regency_code", "join_key", "period"]).where(F.col("h_n") >= MIN_HISTORY)
    z = F.abs(F.col("rate") - F.col("h_mean")) / F.greatest(F.col("h_sd"), F.lit(1.0))
    per = scored.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("villages_scored"),
        F.avg(z).alias("mean_abs_z"),
        F.count_if(z > FLAG_Z).alias("villages_flagged"),
    )
    return candidates.select("report_id", "regency_code", "period").join(
        per, "report_id", "left").select(
        "report_id", "regency_code", "period",
        F.coalesce("villages_scored", F.lit(0)).alias("villages_scored"),
        "mean_abs_z",
        F.coalesce("villages_flagged", F.lit(0)).alias("villages_flagged"),
        ((F.coalesce("mean_abs_z", F.lit(0.0)) >= F.lit(REVIEW_MEAN_Z))
         | (F.coalesce("villages_flagged", F.lit(0))
            >= F.lit(REVIEW_FLAGGED_SHARE) * F.coalesce("villages_scored", F.lit(0)))
         & (F.coalesce("villages_flagged", F.lit(0)) > 0)).alias("needs_review"),
    )
