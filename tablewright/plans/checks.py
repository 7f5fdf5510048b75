"""Integrity reports over the staff, bank and photo tables, and the bulk loads.

Each report returns the rows that break a rule (a primary key, a required
column, a reference, a declared length or domain); nothing is refused or fixed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import quality
from tablewright.session import work_path
from tablewright.sources import bulk, tables
from tablewright.sources.schemas import BANK_TABLES, STAFF_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ------------------------------------------------------------------ staff rules

def check_restrict_delete(spark: SparkSession, tables_dir: str,
                          names=("Production", "Production Control")) -> DataFrame:
    """Departments named for deletion (ignoring case) that employees still refer
    to, with the number of distinct referring employees; nothing is deleted."""
    departments = tables.load(spark, tables_dir, "departments")
    doomed = departments.where(F.lower("name").isin([n.lower() for n in names]))
    staff = tables.load(spark, tables_dir, "employees")
    return quality.check_restrict(doomed.select("department_id", "name"), "department_id",
                                  staff, "department_id", "employee_id", "n_employees")


CHECK_RESTRICT_DELETE_SQL = """
SELECT d.department_id, d.name, count(DISTINCT e.employee_id) AS n_employees
FROM departments d JOIN employees e ON e.department_id = d.department_id
WHERE lower(d.name) IN ('production', 'production control')
GROUP BY d.department_id, d.name
"""


def department_head_one_to_one_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments without a head, with a head shared by another department, or
    with a head who is not an employee on file."""
    departments = tables.load(spark, tables_dir, "departments")
    staff = tables.load(spark, tables_dir, "employees")
    return quality.check_one_to_one(departments, "department_id", "manager_id", staff,
                                    "employee_id").select("department_id", "manager_id", "problem")


DEPARTMENT_HEAD_ONE_TO_ONE_CHECK_SQL = """
SELECT department_id, manager_id, 'null' AS problem FROM departments WHERE manager_id IS NULL
UNION
SELECT department_id, manager_id, 'repeated' FROM departments d
WHERE manager_id IN (SELECT manager_id FROM departments WHERE manager_id IS NOT NULL
                     GROUP BY manager_id HAVING count(DISTINCT department_id) > 1)
UNION
SELECT department_id, manager_id, 'missing' FROM departments
WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM employees)
"""


def manager_self_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose non-NULL manager is not an employee on file."""
    staff = tables.load(spark, tables_dir, "employees")
    return (quality.broken_rows(staff.select("employee_id", "manager_id"), "manager_id",
                                staff, "employee_id").distinct())


MANAGER_SELF_REFERENCE_CHECK_SQL = """
SELECT DISTINCT employee_id, manager_id FROM employees
WHERE manager_id IS NOT NULL
  AND manager_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
"""


def project_link_bridge_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-project links that repeat, or name an employee or a project
    that is not on file; one row per pair and problem."""
    links = tables.load(spark, tables_dir, "employees_projects")
    staff = tables.load(spark, tables_dir, "employees")
    projects = tables.load(spark, tables_dir, "projects")
    return quality.check_bridge(links, "employee_id", staff, "employee_id", "project_id",
                                projects, "project_id").select(
        "employee_id", "project_id", "problem", "n_rows")


PROJECT_LINK_BRIDGE_CHECK_SQL = """
WITH p AS (SELECT employee_id, project_id, count(*) AS n_rows FROM employees_projects GROUP BY ALL)
SELECT employee_id, project_id, 'repeated' AS problem, n_rows FROM p WHERE n_rows > 1
UNION ALL
SELECT employee_id, project_id, 'missing_employee', n_rows FROM p
WHERE employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
UNION ALL
SELECT employee_id, project_id, 'missing_project', n_rows FROM p
WHERE project_id NOT IN (SELECT project_id FROM projects WHERE project_id IS NOT NULL)
"""

# Required columns of the staff tables, in declared order.
STAFF_REQUIRED = {
    "employees": ["first_name", "last_name", "job_title", "department_id", "hire_date", "salary"],
    "departments": ["name", "manager_id"],
    "towns": ["name"],
    "addresses": ["address_text"],
    "projects": ["name", "start_date"],
}

# (child table, child column, parent table, parent column) references.
STAFF_REFERENCES = [
    ("employees", "department_id", "departments", "department_id"),
    ("employees", "manager_id", "employees", "employee_id"),
    ("employees", "address_id", "addresses", "address_id"),
    ("departments", "manager_id", "employees", "employee_id"),
    ("addresses", "town_id", "towns", "town_id"),
    ("employees_projects", "employee_id", "employees", "employee_id"),
    ("employees_projects", "project_id", "projects", "project_id"),
]

STAFF_KEYS = {"towns": "town_id", "departments": "department_id", "addresses": "address_id",
              "employees": "employee_id", "projects": "project_id"}


def staff_findings(staff_tables: dict[str, DataFrame]) -> DataFrame:
    """Every primary key, required column and reference rule the staff tables
    break, one row per finding (table_name, rule, column_name, value, n_rows)."""
    return quality.key_findings(
        staff_tables, STAFF_KEYS | {"employees_projects": "employee_id,project_id"}, STAFF_REQUIRED,
        [(child, child, *reference) for child, *reference in STAFF_REFERENCES])


def staff_integrity_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Findings over the six staff tables, written as a table."""
    staff_tables = tables.load_many(spark, tables_dir, *STAFF_TABLES)
    return tables.write(staff_findings(staff_tables), out_dir or work_path(spark, "staff_findings"))


def _pk_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'primary_key' AS rule, '{key}' AS column_name, "
            f"CAST({key} AS VARCHAR) AS value, count(*) AS n_rows FROM {table} "
            f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1")


def _nn_sql(table: str, col: str) -> str:
    return (f"SELECT '{table}', 'not_null', '{col}', NULL, count(*) FROM {table} "
            f"WHERE {col} IS NULL HAVING count(*) > 0")


def _fk_sql(child: str, col: str, parent: str, parent_col: str) -> str:
    return (f"SELECT '{child}', 'foreign_key', '{col}', CAST({col} AS VARCHAR), count(*) "
            f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT {parent_col} FROM {parent} WHERE {parent_col} IS NOT NULL) GROUP BY {col}")


STAFF_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    [_pk_sql(t, k) for t, k in STAFF_KEYS.items()]
    + ["SELECT 'employees_projects', 'primary_key', 'employee_id,project_id', "
       "CAST(employee_id AS VARCHAR) || ',' || CAST(project_id AS VARCHAR), count(*) "
       "FROM employees_projects WHERE employee_id IS NOT NULL AND project_id IS NOT NULL "
       "GROUP BY employee_id, project_id HAVING count(*) > 1"]
    + [_nn_sql(t, c) for t, cols in STAFF_REQUIRED.items() for c in cols]
    + [_fk_sql(*ref) for ref in STAFF_REFERENCES])


def staff_bulk_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                    ) -> DataFrame:
    """Load the six staff tables with declared schemas and no key checks, write
    them unchanged, then write the integrity report over the written copies.
    Returns one row per table with the rows read and written."""
    out = out_dir or work_path(spark, "staff_load")
    report, written = bulk.load_and_write(spark, tables_dir, STAFF_TABLES, f"{out}/tables")
    tables.write(staff_findings(written), f"{out}/findings")
    return report


# ------------------------------------------------------------------- bank rules

BANK_KEYS = {"account_holders": "id", "accounts": "id", "account_requests": "seq"}
BANK_REFERENCES = [
    ("accounts", "accounts", "account_holder_id", "account_holders", "id"),
    ("account_requests", "account_requests", "account_id", "accounts", "id"),
    ("account_requests.to_account_id", "account_requests", "to_account_id", "accounts", "id"),
]


def bank_findings(bank_tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated ids and references to missing parents in the bank tables
    (table_name, rule, value, n_rows)."""
    return quality.key_findings(bank_tables, BANK_KEYS, {}, BANK_REFERENCES).drop("column_name")


def bank_bulk_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                   ) -> DataFrame:
    """Load the bank tables with declared schemas in any order, write them
    unchanged, and write and return the findings over the written copies."""
    out = out_dir or work_path(spark, "bank_load")
    _, written = bulk.load_and_write(spark, tables_dir, BANK_TABLES, f"{out}/tables")
    return tables.write(bank_findings(written), f"{out}/findings")


BANK_BULK_LOAD_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'primary_key' AS rule, CAST({k} AS VARCHAR) AS value, "
     f"count(*) AS n_rows FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
     for t, k in BANK_KEYS.items()]
    + [f"SELECT '{label}', 'foreign_key', CAST({c} AS VARCHAR), count(*) FROM {child} "
       f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) "
       f"GROUP BY {c}" for label, child, c, p, pc in BANK_REFERENCES])


# ------------------------------------------------------------ declared domains

def declared_domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values breaking declared lengths or allowed values: comments over 255
    characters, town and department names over 50, unknown request kinds and
    social security numbers not exactly 10 characters."""
    comments = tables.load(spark, tables_dir, "photo_comments")
    towns = tables.load(spark, tables_dir, "towns")
    departments = tables.load(spark, tables_dir, "departments")
    requests = tables.load(spark, tables_dir, "account_requests")
    holders = tables.load(spark, tables_dir, "account_holders")
    rules = [
        ("photo_comments", comments, "id", "comment", quality.max_chars("comment", 255)),
        ("towns", towns, "town_id", "name", quality.max_chars("name", 50)),
        ("departments", departments, "department_id", "name", quality.max_chars("name", 50)),
        ("account_requests", requests, "seq", "kind",
         quality.one_of("kind", ["deposit", "withdraw", "transfer"])),
        ("account_holders", holders, "id", "ssn", quality.exact_chars("ssn", 10)),
    ]
    found = [quality.check_domain(df, id_col, col, rule).select(
        F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "row_id", "value")
        for name, df, id_col, col, rule in rules]
    return _union(found).distinct()


DECLARED_DOMAIN_CHECK_SQL = """
SELECT 'photo_comments' AS table_name, 'comment' AS column_name, id AS row_id, comment AS value
FROM photo_comments WHERE length(comment) > 255
UNION SELECT 'towns', 'name', town_id, name FROM towns WHERE length(name) > 50
UNION SELECT 'departments', 'name', department_id, name FROM departments WHERE length(name) > 50
UNION SELECT 'account_requests', 'kind', seq, kind FROM account_requests
  WHERE kind NOT IN ('deposit', 'withdraw', 'transfer')
UNION SELECT 'account_holders', 'ssn', id, ssn FROM account_holders WHERE length(ssn) <> 10
"""


def photo_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments and likes naming photos that are not on file, with row counts."""
    photos = tables.load(spark, tables_dir, "photos")
    found = []
    for name in ("photo_comments", "photo_likes"):
        child = tables.load(spark, tables_dir, name)
        broken = quality.check_foreign_key(child, "photo_id", photos, "id")
        found.append(broken.select(F.lit(name).alias("table_name"), "photo_id", "n_rows"))
    return _union(found)


PHOTO_REFERENCE_CHECK_SQL = """
SELECT 'photo_comments' AS table_name, photo_id, count(*) AS n_rows FROM photo_comments
WHERE photo_id IS NOT NULL AND photo_id NOT IN (SELECT id FROM photos) GROUP BY photo_id
UNION ALL
SELECT 'photo_likes', photo_id, count(*) FROM photo_likes
WHERE photo_id IS NOT NULL AND photo_id NOT IN (SELECT id FROM photos) GROUP BY photo_id
"""


STAFF_BULK_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM {t}"
    for t in STAFF_TABLES)
