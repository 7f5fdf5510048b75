"""Physical plan properties of the registered jobs at a small scale."""

import os

import pytest

from tablewright.jobs import JOBS
from tablewright.plans import checks, staff
from tablewright.sources import tables
from tablewright.sources.schemas import BANK_TABLES, STAFF_TABLES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_products_or_row_udfs(spark, data_root, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert banned not in plan


def test_year_filters_reach_the_scan(spark, data_root):
    df = staff.early_hires_selected_departments(spark, os.path.join(data_root, "sf0.001"))
    scan = [line for line in _plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [" in scan and "hire_date" in scan.split("PushedFilters:")[1]
    assert "ReadSchema: struct<employee_id:bigint,first_name:string,department_id:int," in scan


def test_ranked_report_limits_before_shuffle(spark, data_root):
    df = staff.third_highest_salary_per_department(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_integrity_findings_scan_each_table_once(spark, sf001):
    for names, findings in ((STAFF_TABLES, checks.staff_findings), (BANK_TABLES, checks.bank_findings)):
        plan = _plan(findings(tables.load_many(spark, sf001, *names)))
        for name in names:
            assert plan.count(f"/{name}.parquet") == 1
