"""Centre, regency and comparison tables computed from the village facts of each report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stuntlens import functions as fx

LEVELS = ("Puskesmas", "Kecamatan", "Desa")
DEFAULT_RANK_SIZE = 15


def centre_report(facts: DataFrame) -> DataFrame:
    """Per report and raw centre name: weighed, stunted, underweight, wasted and target sums."""
    sums = facts.groupBy("report_id", F.col("puskesmas").alias("nama_kecamatan")).agg(
        F.sum("jumlah_ditimbang_d").alias("jumlah_balita_ditimbang"),
        F.sum("jumlah_stunting").alias("jumlah_balita_stunting"),
        F.sum("jumlah_kurang_gizi").alias("jumlah_balita_kurang_gizi"),
        F.sum("jumlah_wasting").alias("jumlah_balita_wasting"),
        F.sum("sasaran_total").alias("sasaran_total"),
    )
    d = "jumlah_balita_ditimbang"
    return sums.withColumns({
        "persentase_stunting": fx.group_rate("jumlah_balita_stunting", d),
        "persentase_kurang_gizi": fx.group_rate("jumlah_balita_kurang_gizi", d),
        "persentase_wasting": fx.group_rate("jumlah_balita_wasting", d),
        "persentase_sasaran": fx.group_rate(d, "sasaran_total"),
    })


def regency_headline(centres: DataFrame) -> DataFrame:
    """Per report: truncated totals, pooled rates and the unweighted mean of centre rates."""
    totals = centres.groupBy("report_id").agg(
        fx.truncated(F.sum("jumlah_balita_ditimbang")).alias("total_ditimbang"),
        fx.truncated(F.sum("sasaran_total")).alias("total_sasaran"),
        fx.truncated(F.sum("jumlah_balita_stunting")).alias("total_stunting"),
        fx.truncated(F.sum("jumlah_balita_kurang_gizi")).alias("total_kurang_gizi"),
        fx.truncated(F.sum("jumlah_balita_wasting")).alias("total_wasting"),
        F.avg("persentase_stunting").alias("avg_stunting"),
        F.count(F.lit(1)).alias("n_centres"),
    )
    d = F.col("total_ditimbang").cast("double")
    return totals.select(
        "report_id", "total_ditimbang", "total_sasaran", "total_stunting", "total_kurang_gizi",
        "total_wasting",
        fx.total_rate(d, F.col("total_sasaran").cast("double")).alias("persen_ditimbang"),
        fx.total_rate(F.col("total_stunting").cast("double"), d).alias("persen_stunting"),
        fx.total_rate(F.col("total_kurang_gizi").cast("double"), d).alias("persen_kurang_gizi"),
        fx.total_rate(F.col("total_wasting").cast("double"), d).alias("persen_wasting"),
        fx.nan_to_null("avg_stunting").alias("avg_stunting"),
        "n_centres",
    )


# Labels of the six-line statistical summary, in order.
SUMMARY_LABELS = (
    "Total Balita Ditimbang", "Total Stunting", "Persentase Stunting Rata-rata",
    "Total Kurang Gizi", "Total Wasting", "Jumlah Puskesmas",
)


def summary_table(headline: DataFrame) -> DataFrame:
    values = (
        F.col("total_ditimbang").cast("string"),
        F.col("total_stunting").cast("string"),
        fx.percent_text("avg_stunting", 2),
        F.col("total_kurang_gizi").cast("string"),
        F.col("total_wasting").cast("string"),
        F.col("n_centres").cast("string"),
    )
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("seq"), F.lit(label).alias("Indikator"), v.alias("Nilai"))
        for i, (label, v) in enumerate(zip(SUMMARY_LABELS, values))
    ])
    return headline.select("report_id", F.inline(rows))


def status_composition(headline: DataFrame) -> DataFrame:
    """Stunting, underweight, wasting and the normal remainder (may be negative), with shares."""
    normal = (F.col("total_ditimbang") - F.col("total_stunting") - F.col("total_kurang_gizi")
              - F.col("total_wasting"))
    parts = (("Stunting", F.col("total_stunting")), ("Underweight", F.col("total_kurang_gizi")),
             ("Wasting", F.col("total_wasting")), ("Normal", normal))
    rows = F.array(*[F.struct(F.lit(name).alias("status"), v.cast("long").alias("value"))
                     for name, v in parts])
    return headline.select("report_id", "total_ditimbang", F.inline(rows)).select(
        "report_id", "status", "value",
        fx.total_rate(F.col("value").cast("double"), F.col("total_ditimbang").cast("double"))
        .alias("share"),
    )


def comparison_rows(level: str, centres: DataFrame, subdistricts: DataFrame,
                    facts: DataFrame) -> DataFrame:
    """Rows of one comparison level as name, weighed, stunted and rate, numbered by seq."""
    if level == "Puskesmas":
        rows = centres.select(
            "report_id", F.col("nama_kecamatan").alias("name"), "jumlah_balita_ditimbang",
            "jumlah_balita_stunting", "persentase_stunting",
        )
        order = [F.col("name")]
    elif level == "Kecamatan":
        rows = subdistricts.select(
            "report_id", F.col("nama_kecamatan").alias("name"), "jumlah_balita_ditimbang",
            "jumlah_balita_stunting", "persentase_stunting",
        )
        order = [F.col("name")]
    elif level == "Desa":
        rows = facts.select(
            "report_id", "row_no", "target_row_no", F.col("desa").alias("name"),
            F.col("jumlah_ditimbang_d").alias("jumlah_balita_ditimbang"),
            F.col("jumlah_stunting").alias("jumlah_balita_stunting"),
            F.col("persen_stunting").alias("persentase_stunting"),
        )
        order = [F.col("row_no"), F.col("target_row_no").asc_nulls_first()]
    else:
        raise ValueError(f"unknown comparison level {level!r}; expected one of {LEVELS}")
    seq = F.row_number().over(Window.partitionBy("report_id").orderBy(*order))
    return rows.select(
        F.lit(level).alias("level"), "report_id", seq.alias("seq"), "name",
        "jumlah_balita_ditimbang", "jumlah_balita_stunting", "persentase_stunting",
    )


def comparison_table(centres: DataFrame, subdistricts: DataFrame, facts: DataFrame,
                     level: str | None = None) -> DataFrame:
    """One level, or all three levels stacked when level is None."""
    levels = LEVELS if level is None else (level,)
    out = None
    for lv in levels:
        part = comparison_rows(lv, centres, subdistricts, facts)
        out = part if out is None else out.unionByName(part)
    return out


def rank_regions(comparison: DataFrame, order: str = "highest",
                 n: int = DEFAULT_RANK_SIZE) -> DataFrame:
    """Highest or lowest n rows per report by stunting rate, ties by seq, zeros included."""
    if n < 1:
        raise ValueError("n must be positive")
    if order not in ("highest", "lowest"):
        raise ValueError("order must be 'highest' or 'lowest'")
    rate = F.col("persentase_stunting")
    key = rate.desc() if order == "highest" else rate.asc()
    rank = F.row_number().over(Window.partitionBy("report_id").orderBy(key, F.col("seq")))
    return comparison.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "report_id", "rank", "name", "jumlah_balita_ditimbang", "jumlah_balita_stunting",
        "persentase_stunting",
    )


def region_labels(comparison: DataFrame) -> DataFrame:
    """Bar label per comparison row: one-decimal rate and stunted count."""
    label = F.concat(
        fx.fixed("persentase_stunting", 1), F.lit("% ("),
        fx.truncated("jumlah_balita_stunting").cast("string"), F.lit(" balita)"),
    )
    return comparison.select("level", "report_id", "seq", label.alias("label"))


def comparison_row_counts(accepted: DataFrame, centres: DataFrame, subdistricts: DataFrame,
                          facts: DataFrame) -> DataFrame:
    """Rows available per report at each comparison level, and the default ranking size."""
    ids = accepted.select("report_id", "layer_id")

    def counted(rows: DataFrame, level: str) -> DataFrame:
        return rows.groupBy("report_id").agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "level", F.lit(level))

    per_level = (
        counted(centres, "Puskesmas")
        .unionByName(counted(facts, "Desa"))
        .unionByName(counted(subdistricts, "Kecamatan"))
    )
    grid = ids.select(
        "report_id",
        F.explode(
            F.when(F.col("layer_id").isNotNull(), F.array(*[F.lit(x) for x in LEVELS]))
            .otherwise(F.array(F.lit("Puskesmas"), F.lit("Desa")))
        ).alias("level"),
    )
    return grid.join(per_level, ["report_id", "level"], "left").select(
        "report_id", "level", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.least(F.lit(DEFAULT_RANK_SIZE), F.coalesce("rows", F.lit(0))).cast("long")
        .alias("default_n"),
    )


def search_villages(facts: DataFrame, term: str = "") -> DataFrame:
    """Per report: all fact rows, and those whose raw village name matches the upper-cased term."""
    if term:
        match = F.coalesce(F.col("desa").rlike(term.upper()), F.lit(False))
    else:
        match = F.lit(True)
    return facts.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(match).alias("match_rows")
    )


def period_labels(manifest: DataFrame, times: DataFrame) -> DataFrame:
    """Caption from the typed month and pull date; footer date from the time dimension."""
    caption = F.concat(
        F.lit("Bulan "), F.col("month_label"), F.lit(" (Penarikan: "),
        F.date_format("pull_date", "dd MMMM yyyy"), F.lit(")"),
    )
    footer = F.concat_ws(" ", F.col("tanggal").cast("string"), F.col("bulan"),
                         F.col("tahun").cast("string"))
    return manifest.select("report_id", "month_label", "pull_date").join(
        times.select("report_id", "tanggal", "bulan", "tahun"), "report_id", "left"
    ).select(
        "report_id", caption.alias("caption"),
        F.when(F.col("bulan").isNotNull(), footer).alias("footer"),
    )
