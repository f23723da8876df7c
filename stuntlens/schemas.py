"""Column layouts of the report sheets and of the output tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Status sheet columns, bound by position.
STATUS_COLUMNS = (
    "no", "puskesmas", "desa",
    "bbu_sangat_kurang", "bbu_kurang", "bbu_normal", "bbu_risiko_lebih", "bbu_outlier",
    "tbu_sangat_pendek", "tbu_pendek", "tbu_normal", "tbu_tinggi", "tbu_outlier",
    "bbtb_gizi_buruk", "bbtb_gizi_kurang", "bbtb_normal", "bbtb_risiko_gizi_lebih",
    "bbtb_gizi_lebih", "bbtb_obesitas",
)
STATUS_COUNTS = STATUS_COLUMNS[3:]
WEIGHT_FOR_AGE = STATUS_COUNTS[0:5]

# Target sheet columns, bound by position.
TARGET_COLUMNS = ("no", "puskesmas", "desa", "sasaran_laki", "sasaran_perempuan", "sasaran_total")
TARGET_COUNTS = TARGET_COLUMNS[3:]

# Sheet rows above the data (banner, blank row, header).
HEADER_ROWS = 3

# Star-schema fact columns, in export order.
FACT_COLUMNS = (
    "id_wilayah", "id_waktu", "puskesmas", "desa",
    "sasaran_total", "sasaran_laki", "sasaran_perempuan",
    "jumlah_ditimbang_d", "persentase_ds",
    "jumlah_kurang_gizi", "persen_kurang_gizi",
    "jumlah_stunting", "persen_stunting",
    "jumlah_wasting", "persen_wasting",
    "bbu_sangat_kurang", "bbu_kurang",
    "tbu_sangat_pendek", "tbu_pendek",
    "bbtb_gizi_buruk", "bbtb_gizi_kurang", "bbtb_obesitas",
)
FACT_KEY = ("report_id", "row_no", "target_row_no")
FACT_TABLE_COLUMNS = FACT_KEY + FACT_COLUMNS
_FACT_TYPES = {
    "report_id": T.LongType(), "row_no": T.IntegerType(), "target_row_no": T.IntegerType(),
    "id_wilayah": T.IntegerType(), "id_waktu": T.IntegerType(), "puskesmas": T.StringType(),
    "desa": T.StringType(),
}
FACTS = T.StructType([T.StructField(c, _FACT_TYPES.get(c, T.DoubleType()))
                      for c in FACT_TABLE_COLUMNS])
REGION_COLUMNS = ("id_wilayah", "puskesmas", "desa")
TIME_COLUMNS = ("id_waktu", "tahun", "bulan", "tanggal", "jam", "menit")

CENTRE_COLUMNS = (
    "nama_kecamatan", "jumlah_balita_ditimbang", "jumlah_balita_stunting",
    "jumlah_balita_kurang_gizi", "jumlah_balita_wasting", "sasaran_total",
    "persentase_stunting", "persentase_kurang_gizi", "persentase_wasting", "persentase_sasaran",
)

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

SHEET_ROWS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

MANIFEST = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("regency_code", T.StringType()),
    T.StructField("regency_name", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("month_label", T.StringType()),
    T.StructField("pull_date", T.DateType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("status_path", T.StringType()),
    T.StructField("target_path", T.StringType()),
    T.StructField("layer_id", T.StringType()),
])

REPORT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])
