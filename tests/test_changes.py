import os

import pytest

from tablewright.plans import changes
from tests.oracle import assert_same, duckdb_connect
from tests.sql_pairs import pairs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duckdb_connect(path)


@pytest.mark.parametrize("job,sql", pairs(changes))
def test_matches_sql(spark, dataset, job, sql):
    path, con = dataset
    assert_same(job(spark, path), con, sql)


def test_insert_missing_links_is_idempotent(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.01")
    once = changes.insert_missing_project_links(spark, path, out_dir=os.path.join(scratch, "l1"))
    # Running the change on its own output adds nothing.
    from tablewright.operators import changes as ops
    from tablewright.sources import tables
    employees = tables.load(spark, path, "employees")
    twice = ops.insert_missing(once, employees, "employee_id", {"project_id": 1})
    assert twice.count() == once.count()


def test_reassign_fails_on_ambiguous_department_name(spark, scratch):
    from tablewright.sources import tables
    from tablewright.sources.schemas import DEPARTMENTS, EMPLOYEES
    # Two invented departments share a name, so the lookup is ambiguous.
    d = os.path.join(scratch, "ambiguous")
    spark.createDataFrame([(1, "Sales", 1), (2, "sales", 2)], DEPARTMENTS).write.mode(
        "overwrite").parquet(tables.table_path(d, "departments"))
    spark.createDataFrame([], EMPLOYEES).write.mode("overwrite").parquet(
        tables.table_path(d, "employees"))
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        changes.reassign_recent_hires(spark, d, out_dir=os.path.join(scratch, "out"))
