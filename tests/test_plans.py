"""Physical-plan checks: no Python after ingestion, no cartesian products, no single-partition steps,
and filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import os

import pytest

from stuntlens.plans import history, maps, reports

JOBS = {
    "facts": lambda s, d: reports.region_dimension(s, d),
    "centre_report": reports.centre_report,
    "rank_regions": reports.rank_regions,
    "map_layer": maps.map_layer,
    "subdistrict_rates": maps.subdistrict_rates,
    "top_villages": maps.top_villages,
    "village_adjacency": maps.village_adjacency,
    "regency_monthly_panel": history.regency_monthly_panel,
    "prevalence_rollup": history.prevalence_rollup,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, data_root, name):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(JOBS[name](spark, base))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan
    if name not in ("regency_monthly_panel", "prevalence_rollup"):
        assert "PythonUDF" not in plan and "MapInArrow" not in plan


def test_status_scan_prunes_columns_and_pushes_filters(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    df = reports.clean_status_rows(spark, base).select("report_id", "d")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(row_no,3)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "row_no:int" in read_schema and ",no:string" not in read_schema
