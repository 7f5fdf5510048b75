"""Tables that jobs write beside the DataFrame they return."""

import os

from tablewright.plans import changes, checks, ledger
from tablewright.sources import tables
from tablewright.sources.schemas import BANK_TABLES, STAFF_TABLES
from tests.oracle import assert_same, duckdb_connect, spark_rows


def test_staff_bulk_load_copies_tables_exactly(spark, data_root, scratch):
    path = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "staff-load")
    report = {r.table_name: (r.rows_read, r.rows_written)
              for r in checks.staff_bulk_load(spark, path, out_dir=out).collect()}
    for name in STAFF_TABLES:
        source = tables.load(spark, path, name)
        copy = tables.load(spark, f"{out}/tables", name)
        assert spark_rows(copy) == spark_rows(source)
        assert report[name] == (source.count(), source.count())
    findings = spark.read.parquet(f"{out}/findings")
    assert spark_rows(findings) == spark_rows(checks.staff_integrity_report(spark, path))
    # A rerun replaces the copies instead of appending to them.
    checks.staff_bulk_load(spark, path, out_dir=out)
    assert tables.load(spark, f"{out}/tables", "employees").count() == \
        tables.load(spark, path, "employees").count()


def test_bank_bulk_load_copies_tables_and_reports(spark, data_root, scratch):
    path = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "bank-load")
    found = checks.bank_bulk_load(spark, path, out_dir=out)
    for name in BANK_TABLES:
        assert spark_rows(tables.load(spark, f"{out}/tables", name)) == \
            spark_rows(tables.load(spark, path, name))
    assert_same(found, duckdb_connect(path), checks.BANK_BULK_LOAD_SQL)


def test_department_purge_writes_the_cascade(spark, data_root, scratch):
    path = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "purge")
    changes.department_purge(spark, path, out_dir=out)
    con = duckdb_connect(path)
    doomed = ("SELECT department_id FROM departments "
              "WHERE lower(name) IN ('production', 'production control')")
    assert_same(spark.read.parquet(f"{out}/departments"), con,
                f"SELECT * FROM departments WHERE department_id NOT IN ({doomed})")
    gone = f"SELECT employee_id FROM employees WHERE department_id IN ({doomed})"
    assert_same(spark.read.parquet(f"{out}/employees_projects"), con,
                f"SELECT * FROM employees_projects WHERE employee_id IS NULL "
                f"OR employee_id NOT IN ({gone})")
    assert_same(spark.read.parquet(f"{out}/orphaned_reports"), con,
                f"SELECT DISTINCT employee_id, manager_id FROM employees "
                f"WHERE department_id NOT IN ({doomed}) AND manager_id IN ({gone})")


def test_apply_requests_writes_the_next_accounts_table(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch, "next-accounts")
    balances = {r.account_id: r.balance for r in
                ledger.ledger_apply_requests(spark, path, out_dir=out).collect()}
    written = spark.read.parquet(out)
    holders = {r.id: r.account_holder_id for r in tables.load(spark, path, "accounts").collect()}
    assert {r.id: r.account_holder_id for r in written.collect()} == holders
    assert {r.id: r.balance for r in written.collect()} == balances
