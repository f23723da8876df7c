"""Months in which a centre's stunting rate moved to a new level and stayed there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_MONTHS = 3  # in a level
CUT_WEIGHT = 3  # times the noise and the logarithm of the number of months


def centre_rate_shifts(monthly: DataFrame) -> DataFrame:
    """Level shifts in monthly rows (regency_code, centre_clean, period, d, s, rate).

    The series is cut into levels of at least LEAST_MONTHS months so that the weighted squares around
    the levels, plus a price for each cut, are least. The price follows the noise from month to month, so
    a jumpy series needs a clearer shift. All ways to cut are weighed by dynamic programming over the
    sums up to each month; a centre has a row a month, so its series is a short array.
    """
    keys = ["regency_code", "centre_clean"]
    order = Window.partitionBy(*keys).orderBy("period")
    up_to = order.rowsBetween(Window.unboundedPreceding, 0)
    jump = (F.col("rate") - F.lag("rate").over(order)) ** 2 / (1 / F.col("d") + 1 / F.lag("d").over(order))
    months = monthly.where("d > 0").select(
        *keys, "period", jump.alias("jump"), F.sum("d").over(up_to).alias("d"), F.sum("s").over(up_to).alias("s"),
        F.sum(F.col("s") * F.col("s") / F.col("d")).over(up_to).alias("q"))
    series = months.groupBy(*keys).agg(
        F.count("*").cast("int").alias("n"), (CUT_WEIGHT * F.log(F.count("*")) * F.avg("jump")).alias("price"),
        F.array_sort(F.collect_list(F.struct("period", "d", "s", "q"))).alias("months")
    ).where(F.col("n") >= 2 * LEAST_MONTHS).withColumn(
        "sums", F.expr("concat(array(named_struct('period', CAST(NULL AS DATE), 'd', 0D, 's', 0D, 'q', 0D)), months)"))

    # best[i]: the least cost of the first i months, its number of cuts, and where its last level starts.
    # Costs are rounded, so that equal ones are told by the number of cuts.
    squares = """10000 * (sums[i].q - sums[j].q - (sums[i].s - sums[j].s) * (sums[i].s - sums[j].s) / (sums[i].d - sums[j].d))"""
    best = F.expr(f"""aggregate(sequence(1, n), array(named_struct('cost', 0D, 'cuts', 0, 'start', 0)),
        (best, i) -> concat(best, array(CASE WHEN i < {LEAST_MONTHS}
            THEN named_struct('cost', double('infinity'), 'cuts', 0, 'start', 0)
            ELSE array_min(transform(sequence(0, i - {LEAST_MONTHS}), j -> named_struct(
                'cost', round(best[j].cost + {squares} + IF(j = 0, 0D, price), 6),
                'cuts', best[j].cuts + IF(j = 0, 0, 1), 'start', j))) END)))""")
    ends = F.expr("""aggregate(sequence(0, best[n].cuts), array(n),
        (ends, k) -> concat(array(best[ends[0]].start), ends))""")
    found = series.withColumn("best", best).where("best[n].cuts > 0").withColumn("ends", ends)
    level = "100 * (sums[{1}].s - sums[{0}].s) / (sums[{1}].d - sums[{0}].d)"
    return found.select(*keys, F.inline(F.expr(f"""transform(sequence(1, size(ends) - 2), k -> named_struct(
        'period', months[ends[k]].period, 'level_before', {level.format("ends[k - 1]", "ends[k]")},
        'level_after', {level.format("ends[k]", "ends[k + 1]")}))""")))
