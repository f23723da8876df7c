"""Plain SQL statements (DuckDB dialect) of what some jobs return, for cross-checking.

Each constant is one SELECT over the landed tables registered as views under their names.
They restate the rules independently of the DataFrame code: a test runs both and compares.
"""

from __future__ import annotations

from stuntlens.functions.cells import MISSING_TOKENS

_SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def _value(c: str) -> str:
    return f"(CASE WHEN {_missing(c)} THEN NULL ELSE {c} END)"


def _clean(c: str) -> str:
    return (f"coalesce(upper(regexp_replace({_value(c)}, '^{_SPACE}+|{_SPACE}+$', '', 'g')), '')")


def _count(c: str) -> str:
    return (f"coalesce(CASE WHEN NOT {_missing(c)} AND regexp_matches({c}, '{_NUMBER}') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END, 0.0)")


def _kept(table: str) -> str:
    return (f"SELECT DISTINCT * FROM {table} WHERE row_no > 3 AND NOT {_missing('puskesmas')} "
            f"AND NOT regexp_matches(lower(puskesmas), 'jumlah|total|puskesmas|no')")


_BBU = ["bbu_sangat_kurang", "bbu_kurang", "bbu_normal", "bbu_risiko_lebih", "bbu_outlier"]
_TBU = ["tbu_sangat_pendek", "tbu_pendek", "tbu_normal", "tbu_tinggi", "tbu_outlier"]
_BBTB = ["bbtb_gizi_buruk", "bbtb_gizi_kurang", "bbtb_normal", "bbtb_risiko_gizi_lebih",
         "bbtb_gizi_lebih", "bbtb_obesitas"]
_COUNTS = _BBU + _TBU + _BBTB

CLEAN_STATUS_ROWS_SQL = f"""
SELECT report_id, row_no, {_value('puskesmas')} AS puskesmas, {_value('desa')} AS desa,
       {_clean('puskesmas')} || '_' || {_clean('desa')} AS join_key,
       {', '.join(f"{_count(c)} AS {c}" for c in _COUNTS)},
       {' + '.join(_count(c) for c in _BBU)} AS d,
       {_count('bbu_sangat_kurang')} + {_count('bbu_kurang')} AS u,
       {_count('tbu_sangat_pendek')} + {_count('tbu_pendek')} AS s,
       {_count('bbtb_gizi_buruk')} + {_count('bbtb_gizi_kurang')} AS w
FROM ({_kept('status_rows')})
"""

CLEAN_TARGET_ROWS_SQL = f"""
SELECT report_id, row_no, {_value('puskesmas')} AS puskesmas, {_value('desa')} AS desa,
       {_clean('puskesmas')} || '_' || {_clean('desa')} AS join_key,
       {_count('sasaran_laki')} AS sasaran_laki, {_count('sasaran_perempuan')} AS sasaran_perempuan,
       {_count('sasaran_total')} AS sasaran_total
FROM ({_kept('target_rows')})
"""

_ACCEPTED = """
SELECT report_id FROM report_manifest
WHERE target_path IS NOT NULL
  AND report_id IN (SELECT report_id FROM status_rows)
  AND report_id IN (SELECT report_id FROM target_rows)
"""

_JOINED = f"""
SELECT s.*, t.row_no AS target_row_no, t.sasaran_laki, t.sasaran_perempuan,
       coalesce(t.sasaran_total, 0.0) AS sasaran_total
FROM ({CLEAN_STATUS_ROWS_SQL}) s
LEFT JOIN ({CLEAN_TARGET_ROWS_SQL}) t ON s.report_id = t.report_id AND s.join_key = t.join_key
WHERE s.join_key <> '_' AND s.report_id IN ({_ACCEPTED})
"""

_REGIONS = f"""
SELECT report_id, puskesmas, desa,
       CAST(row_number() OVER (PARTITION BY report_id ORDER BY min(row_no)) AS INTEGER) AS id_wilayah
FROM ({_JOINED}) GROUP BY report_id, puskesmas, desa
"""


def _rate(num: str, den: str) -> str:
    return f"(({num}) / (CASE WHEN ({den}) = 0 THEN 1.0 ELSE ({den}) END)) * 100"


BUILD_FACT_TABLE_SQL = f"""
SELECT j.report_id, j.row_no, j.target_row_no, r.id_wilayah, 1 AS id_waktu, j.puskesmas, j.desa,
       j.sasaran_total, j.sasaran_laki, j.sasaran_perempuan,
       j.d AS jumlah_ditimbang_d, {_rate('j.d', 'j.sasaran_total')} AS persentase_ds,
       j.u AS jumlah_kurang_gizi, {_rate('j.u', 'j.d')} AS persen_kurang_gizi,
       j.s AS jumlah_stunting, {_rate('j.s', 'j.d')} AS persen_stunting,
       j.w AS jumlah_wasting, {_rate('j.w', 'j.d')} AS persen_wasting,
       j.bbu_sangat_kurang, j.bbu_kurang, j.tbu_sangat_pendek, j.tbu_pendek,
       j.bbtb_gizi_buruk, j.bbtb_gizi_kurang, j.bbtb_obesitas
FROM ({_JOINED}) j
JOIN ({_REGIONS}) r ON j.report_id = r.report_id AND j.puskesmas IS NOT DISTINCT FROM r.puskesmas
  AND j.desa IS NOT DISTINCT FROM r.desa
"""

REGION_DIMENSION_SQL = f"SELECT report_id, id_wilayah, puskesmas, desa FROM ({_REGIONS})"


def _group_rate(num: str, den: str) -> str:
    return (f"CASE WHEN {den} <> 0 THEN ({num} / {den}) * 100 WHEN {num} > 0 THEN 'Infinity'::DOUBLE "
            f"WHEN {num} < 0 THEN '-Infinity'::DOUBLE ELSE 0.0 END")


CENTRE_REPORT_SQL = f"""
SELECT report_id, nama_kecamatan, jumlah_balita_ditimbang, jumlah_balita_stunting,
       jumlah_balita_kurang_gizi, jumlah_balita_wasting, sasaran_total,
       {_group_rate('jumlah_balita_stunting', 'jumlah_balita_ditimbang')} AS persentase_stunting,
       {_group_rate('jumlah_balita_kurang_gizi', 'jumlah_balita_ditimbang')} AS persentase_kurang_gizi,
       {_group_rate('jumlah_balita_wasting', 'jumlah_balita_ditimbang')} AS persentase_wasting,
       {_group_rate('jumlah_balita_ditimbang', 'sasaran_total')} AS persentase_sasaran
FROM (
  SELECT report_id, puskesmas AS nama_kecamatan,
         sum(jumlah_ditimbang_d) AS jumlah_balita_ditimbang,
         sum(jumlah_stunting) AS jumlah_balita_stunting,
         sum(jumlah_kurang_gizi) AS jumlah_balita_kurang_gizi,
         sum(jumlah_wasting) AS jumlah_balita_wasting, sum(sasaran_total) AS sasaran_total
  FROM ({BUILD_FACT_TABLE_SQL}) GROUP BY report_id, puskesmas)
"""

SEARCH_VILLAGES_SQL = f"""
SELECT report_id, count(*) AS total_rows, count(*) AS match_rows
FROM ({BUILD_FACT_TABLE_SQL}) GROUP BY report_id
"""

REPORT_COMPLETENESS_SQL = """
SELECT g.regency_code, CAST(g.period AS DATE) AS period
FROM (SELECT regency_code, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS period
      FROM report_manifest GROUP BY regency_code) g
WHERE NOT EXISTS (SELECT 1 FROM report_manifest m
                  WHERE m.regency_code = g.regency_code AND m.period = CAST(g.period AS DATE))
"""

ORACLE_SQL = {
    "clean_status_rows": CLEAN_STATUS_ROWS_SQL,
    "clean_target_rows": CLEAN_TARGET_ROWS_SQL,
    "build_fact_table": BUILD_FACT_TABLE_SQL,
    "region_dimension": REGION_DIMENSION_SQL,
    "centre_report": CENTRE_REPORT_SQL,
    "search_villages": SEARCH_VILLAGES_SQL,
    "report_completeness": REPORT_COMPLETENESS_SQL,
}
