"""Jobs compared with the plain-SQL statements of what they return, on the landed tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from stuntlens.operators.reference_sql import ORACLE_SQL
from stuntlens.plans import history, reports

TABLES = ("report_manifest", "status_rows", "target_rows", "village_boundaries")
JOBS = {
    "clean_status_rows": reports.clean_status_rows,
    "clean_target_rows": reports.clean_target_rows,
    "build_fact_table": reports.build_fact_table,
    "region_dimension": reports.region_dimension,
    "centre_report": reports.centre_report,
    "search_villages": reports.search_villages,
    "report_completeness": history.report_completeness,
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, base_dir, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    expected = _rows(con.execute(ORACLE_SQL[name]).fetchall())
    got = _rows(JOBS[name](spark, base_dir).collect())
    assert len(got) == len(expected)
    assert got == expected
