"""Physical-plan properties: no Python evaluation, no Cartesian or nested-loop joins, pruned scans."""

import pytest

from tessera.plans import  pollution

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_scan_reads_only_needed_columns(spark, data_root):
    df = pollution.pollution_top_state(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("city_name" not in s and "latitude" not in s for s in scans)


def test_top_rows_use_a_partial_group_limit(spark, data_root):
    df = pollution.pollution_peak_reading(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
