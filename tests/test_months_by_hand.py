"""Views over months and revisions, against figures worked out by hand for seven made-up reports."""

from __future__ import annotations

import datetime as dt

import pytest

from stuntlens.operators import panels

JAN, FEB, MAR, APR, MAY = (dt.date(2024, m, 1) for m in range(1, 6))
REPORTS = [(1, "R", JAN, dt.datetime(2024, 2, 1)), (2, "R", FEB, dt.datetime(2024, 3, 1)),
           (3, "R", MAR, dt.datetime(2024, 4, 1)), (4, "R", MAR, dt.datetime(2024, 4, 10)),  # 4 revises 3
           (5, "R", MAY, dt.datetime(2024, 6, 1)), (6, "Q", JAN, dt.datetime(2024, 6, 2)), (7, "Q", APR, dt.datetime(2024, 5, 1))]
# report, centre, village, weighed, stunted
VILLAGES = [(1, "A", "X", 100, 25), (1, "A", "Y", 0, 0), (2, "a ", "x", 50, 15), (2, "A", "Y", 0, 0),
            (3, "A", "X", 80, 8), (3, "A", "Y", 0, 0), (3, "A", "Z", 10, 1), (4, "A", "X", 80, 20), (4, "A", "Y", 0, 0),
            (5, "A", "X", 100, 10), (5, "A", "Y", 20, 5), (6, "B", "X", 40, 10), (7, "B", "X", 40, 4)]


@pytest.fixture(scope="module")
def tables(spark):
    reports = spark.createDataFrame(REPORTS, "report_id long, regency_code string, period date, submitted_at timestamp")
    facts = spark.createDataFrame(
        [(r, c, v, float(d), float(s), 0.0, 0.0, 2.0 * d) for r, c, v, d, s in VILLAGES],
        "report_id long, puskesmas string, desa string, jumlah_ditimbang_d double, jumlah_stunting double, "
        "jumlah_kurang_gizi double, jumlah_wasting double, sasaran_total double")
    return reports, facts, panels.curated_facts(facts, panels.latest_revisions(reports))


def rows(table, *columns):
    return {tuple(r) for r in table.select(*columns).collect()}


def test_villages_and_centres_month_by_month(tables):
    trend = panels.village_prevalence_trend(tables[2])
    assert rows(trend.where("regency_code = 'R'"), "join_key", "period", "rate", "prev_period", "change") == {
        ("A_X", JAN, 25.0, None, None), ("A_X", FEB, 30.0, JAN, 5.0), ("A_X", MAR, 25.0, FEB, -5.0), ("A_X", MAY, 10.0, MAR, -15.0),
        ("A_Y", JAN, None, None, None), ("A_Y", FEB, None, JAN, None), ("A_Y", MAR, None, FEB, None), ("A_Y", MAY, 25.0, MAR, None)}
    assert rows(panels.persistent_hotspot_villages(trend), "join_key", "start_period", "end_period", "months", "max_rate") == {
        ("A_X", JAN, MAR, 3, 30.0)}
    assert rows(panels.coverage_gap_villages(trend), "join_key", "start_period", "end_period", "months") == {("A_Y", JAN, MAR, 3)}
    assert rows(panels.centre_month_over_month(tables[2]), "regency_code", "centre_clean", "period", "rate", "change") == {
        ("R", "A", JAN, 25.0, None), ("R", "A", FEB, 30.0, 5.0), ("R", "A", MAR, 25.0, -5.0), ("R", "A", MAY, 12.5, -12.5),
        ("Q", "B", JAN, 25.0, None), ("Q", "B", APR, 10.0, -15.0)}


def test_regencies_over_months(tables):
    curated = tables[2]
    assert rows(panels.rolling_12_month_prevalence(curated), "regency_code", "period", "months_present", "d", "s") == {
        ("R", JAN, 1, 100.0, 25.0), ("R", FEB, 2, 150.0, 40.0), ("R", MAR, 3, 230.0, 60.0), ("R", MAY, 4, 350.0, 75.0),
        ("Q", JAN, 1, 40.0, 10.0), ("Q", APR, 2, 80.0, 14.0)}
    january = panels.prevalence_rollup(curated).where(f"period = '{JAN}'")
    assert rows(january, "level", "regency_code", "centre_clean", "d", "s", "t", "persen_stunting", "persen_ditimbang") == {
        ("all", None, None, 140.0, 35.0, 280.0, 25.0, 50.0), ("regency", "R", None, 100.0, 25.0, 200.0, 25.0, 50.0),
        ("regency", "Q", None, 40.0, 10.0, 80.0, 25.0, 50.0), ("centre", "R", "A", 100.0, 25.0, 200.0, 25.0, 50.0),
        ("centre", "Q", "B", 40.0, 10.0, 80.0, 25.0, 50.0)}
    panel = panels.regency_monthly_panel(curated)
    assert rows(panel.where("regency_code = 'R'"), "period", "report_id", "total_ditimbang", "total_stunting", "persen_stunting") == {
        (JAN, 1, 100, 25, 25.0), (FEB, 2, 50, 15, 30.0), (MAR, 4, 80, 20, 25.0), (MAY, 5, 120, 15, 12.5)}
    assert rows(panels.regency_ranking_by_period(panel).where(f"period = '{JAN}'"), "regency_code", "rank", "n_regencies") == {
        ("R", 1, 2), ("Q", 1, 2)}


def test_revised_late_and_missing_reports(tables):
    reports, facts, _ = tables
    assert rows(panels.revision_changes(reports, facts), "period", "join_key", "old_d", "new_d", "old_s", "new_s") == {
        (MAR, "A_X", 80.0, 80.0, 8.0, 20.0), (MAR, "A_Z", 10.0, None, 1.0, None)}
    assert rows(panels.late_report_audit(reports), "report_id", "first_later_submitted_at", "delay_days") == {
        (6, dt.datetime(2024, 5, 1), 32)}
    assert rows(panels.report_completeness(reports), "regency_code", "period") == {("R", APR), ("Q", FEB), ("Q", MAR)}
