"""Jobs that change the staff and bank tables and write their next state.

Every job reads the current tables, computes the next state of the changed
table(s) and writes it to a new place (``out_dir``, or a fresh folder under the
session's checkpoint folder); the source tables are never modified. The job
returns the written table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import dates, money
from tablewright.operators import changes, grouping, ids
from tablewright.plans.staff import DEFAULT_AS_OF
from tablewright.session import work_path
from tablewright.sources import tables

EMPLOYEE_COLUMNS = ("employee_id, first_name, last_name, middle_name, job_title, department_id, "
                    "manager_id, hire_date, salary, address_id")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or work_path(spark, name)


def add_column_to_table(spark: SparkSession, tables_dir: str, column: str = "email",
                        dtype: str = "string", out_dir: str | None = None) -> DataFrame:
    """Write the next employees table with a new nullable column, last."""
    employees = tables.load(spark, tables_dir, "employees")
    return tables.write(changes.add_column(employees, column, dtype),
                        _out(spark, out_dir, "employees"))


ADD_COLUMN_TO_TABLE_SQL = f"SELECT {EMPLOYEE_COLUMNS}, CAST(NULL AS VARCHAR) AS email FROM employees"


def delete_managed_high_earners(spark: SparkSession, tables_dir: str, threshold=60000,
                                out_dir: str | None = None) -> DataFrame:
    """Delete employees with a manager who earn at least ``threshold``; rows
    where that is unknown (NULL salary) stay."""
    employees = tables.load(spark, tables_dir, "employees")
    cond = F.col("manager_id").isNotNull() & (F.col("salary") >= money.money(threshold))
    return tables.write(changes.delete_where(employees, cond), _out(spark, out_dir, "employees"))


DELETE_MANAGED_HIGH_EARNERS_SQL = """
SELECT * FROM employees WHERE NOT coalesce(manager_id IS NOT NULL AND salary >= 60000, false)
"""


def delete_every_third_address(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                               ) -> DataFrame:
    """Remove addresses whose id is a multiple of 3 (other tables unchanged)."""
    addresses = tables.load(spark, tables_dir, "addresses")
    return tables.write(changes.delete_where(addresses, F.col("address_id") % 3 == 0),
                        _out(spark, out_dir, "addresses"))


DELETE_EVERY_THIRD_ADDRESS_SQL = "SELECT * FROM addresses WHERE NOT coalesce(address_id % 3 = 0, false)"


def staff_salary_raise(spark: SparkSession, tables_dir: str, department_ids=(1, 2, 4, 11),
                       factor=Decimal("1.12"), out_dir: str | None = None) -> DataFrame:
    """Raise salaries in the listed departments by ``factor``, rounded half away
    from zero to 4 places; write the next employees table."""
    employees = tables.load(spark, tables_dir, "employees")
    raised = changes.update_where(
        employees, F.col("department_id").isin(list(department_ids)),
        {"salary": F.round(F.col("salary") * F.lit(Decimal(str(factor))), 4)})
    return tables.write(raised, _out(spark, out_dir, "employees"))


STAFF_SALARY_RAISE_SQL = f"""
SELECT employee_id, first_name, last_name, middle_name, job_title, department_id, manager_id,
  hire_date,
  CASE WHEN department_id IN (1, 2, 4, 11) THEN CAST(round(salary * 1.12, 4) AS DECIMAL(19,4))
       ELSE salary END AS salary, address_id
FROM employees
"""


def touch_changed_rows(spark: SparkSession, tables_dir: str, department_ids=(1, 2, 4, 11),
                       factor=Decimal("1.12"), as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply the raise and stamp ``as_of`` on distinct employees whose salary
    really changed (a zero or NULL salary does not change)."""
    employees = tables.load(spark, tables_dir, "employees").select(
        "employee_id", "department_id", "salary").distinct()
    raised = changes.update_where(
        employees.withColumn("_old", F.col("salary")),
        F.col("department_id").isin(list(department_ids)),
        {"salary": F.round(F.col("salary") * F.lit(Decimal(str(factor))), 4)})
    return raised.select("employee_id", "salary",
                         changes.touch_on_update(F.col("_old"), F.col("salary"),
                                                 F.lit(as_of).cast("timestamp")).alias("changed_at"))


TOUCH_CHANGED_ROWS_SQL = """
WITH e AS (SELECT DISTINCT employee_id, department_id, salary FROM employees),
r AS (SELECT employee_id, salary AS old,
        CASE WHEN department_id IN (1, 2, 4, 11) THEN CAST(round(salary * 1.12, 4) AS DECIMAL(19,4))
             ELSE salary END AS salary FROM e)
SELECT employee_id, salary,
  CASE WHEN old IS DISTINCT FROM salary THEN TIMESTAMPTZ '2020-10-18 00:00:00+00' END AS changed_at
FROM r
"""


def department_what_if_average(spark: SparkSession, tables_dir: str, floor=30000,
                               manager_id: int = 42, department_id: int = 1, raise_by=5000,
                               out_dir: str | None = None) -> DataFrame:
    """On a stored copy of better-paid distinct employees: drop those under
    ``manager_id``, raise ``department_id`` by ``raise_by``, then report the
    exact mean salary per department (rounded half up to 8 places). The
    employees table itself is not changed."""
    employees = tables.load(spark, tables_dir, "employees")
    copy = tables.write(employees.where(F.col("salary") > money.money(floor)).distinct(),
                        _out(spark, out_dir, "high_paid_employees"))
    kept = changes.delete_where(copy, F.col("manager_id") == manager_id)
    raised = changes.update_where(kept, F.col("department_id") == department_id,
                                  {"salary": F.col("salary") + money.money(raise_by)})
    return grouping.group_means(raised, "department_id", "salary", "avg_salary")


DEPARTMENT_WHAT_IF_AVERAGE_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM employees WHERE salary > 30000),
k AS (SELECT department_id,
        CASE WHEN department_id = 1 THEN salary + 5000 ELSE salary END AS salary
      FROM c WHERE NOT coalesce(manager_id = 42, false))
SELECT department_id,
  {money.rounded_mean_sql("sum(salary)", "count(salary)", 8, precision=23)} AS avg_salary
FROM k GROUP BY department_id
"""


def employee_full_names_view(spark: SparkSession, tables_dir: str,
                             view_name: str = "v_employees_job_titles",
                             out_dir: str | None = None) -> DataFrame:
    """Write the next employees table with NULL middle names set to '', then
    register and return a view of each employee's full name and job title
    (first, middle and last name joined by single spaces, as stored)."""
    employees = tables.load(spark, tables_dir, "employees")
    filled = tables.write(changes.fill_null(employees, "middle_name", ""),
                          _out(spark, out_dir, "employees"))
    view = filled.select("employee_id", F.concat_ws(" ", "first_name", "middle_name", "last_name")
                         .alias("full_name"), "job_title").distinct()
    view.createOrReplaceTempView(view_name)
    return spark.table(view_name)


EMPLOYEE_FULL_NAMES_VIEW_SQL = """
SELECT DISTINCT employee_id, concat_ws(' ', first_name, coalesce(middle_name, ''), last_name)
  AS full_name, job_title FROM employees
"""


def insert_missing_project_links(spark: SparkSession, tables_dir: str, project_id: int = 1,
                                 out_dir: str | None = None) -> DataFrame:
    """Link every employee without a project link to ``project_id``; existing
    links stay, repeats included. Idempotent."""
    links = tables.load(spark, tables_dir, "employees_projects")
    employees = tables.load(spark, tables_dir, "employees")
    nxt = changes.insert_missing(links, employees, "employee_id", {"project_id": project_id})
    return tables.write(nxt, _out(spark, out_dir, "employees_projects"))


INSERT_MISSING_PROJECT_LINKS_SQL = """
SELECT employee_id, project_id FROM employees_projects
UNION ALL
SELECT DISTINCT employee_id, CAST(1 AS BIGINT) FROM employees
WHERE employee_id NOT IN (SELECT employee_id FROM employees_projects WHERE employee_id IS NOT NULL)
"""


def _department_id(departments: DataFrame, name: str) -> Column:
    """Id of the department with a name, ignoring case: NULL if none has it. The query
    fails if two have it."""
    return departments.where(F.lower("name") == name.lower()).select("department_id").scalar()


def reassign_recent_hires(spark: SparkSession, tables_dir: str, names=("Sales", "Finance"),
                          after_year: int = 2003, manager_id: int = 3, cut=500,
                          out_dir: str | None = None) -> DataFrame:
    """Employees hired after ``after_year`` (UTC) outside the named departments
    get manager ``manager_id`` and ``cut`` less salary. A name with no
    department makes the comparison unknown, so no row changes."""
    departments = tables.load(spark, tables_dir, "departments")
    employees = tables.load(spark, tables_dir, "employees")
    cond = dates.year_after(F.col("hire_date"), after_year)
    for name in names:
        cond = cond & (F.col("department_id") != _department_id(departments, name))
    nxt = changes.update_where(employees, cond, {
        "manager_id": F.lit(manager_id), "salary": F.col("salary") - money.money(cut)})
    return tables.write(nxt, _out(spark, out_dir, "employees"))


REASSIGN_RECENT_HIRES_SQL = """
WITH ids AS (SELECT (SELECT department_id FROM departments WHERE lower(name) = 'sales') AS s,
                    (SELECT department_id FROM departments WHERE lower(name) = 'finance') AS f)
SELECT employee_id, first_name, last_name, middle_name, job_title, department_id,
  CASE WHEN c THEN 3 ELSE manager_id END AS manager_id, hire_date,
  CASE WHEN c THEN CAST(salary - 500 AS DECIMAL(19,4)) ELSE salary END AS salary, address_id
FROM (SELECT e.*, coalesce(year(hire_date AT TIME ZONE 'UTC') > 2003 AND department_id <> ids.s
                           AND department_id <> ids.f, false) AS c
      FROM employees e, ids)
"""


def department_purge(spark: SparkSession, tables_dir: str,
                     names=("Production", "Production Control"), out_dir: str | None = None
                     ) -> DataFrame:
    """Remove the named departments (ignoring case), their employees and those
    employees' project links, as a hand-written cascade: writes the next
    departments, employees and employees_projects tables and a report of
    survivors whose manager was removed (they keep the stale manager id).
    Returns the next employees table."""
    out = _out(spark, out_dir, "purge")
    departments = tables.load(spark, tables_dir, "departments")
    employees = tables.load(spark, tables_dir, "employees")
    links = tables.load(spark, tables_dir, "employees_projects")
    doomed_departments = departments.where(F.lower("name").isin([n.lower() for n in names])) \
        .select("department_id")
    doomed_people = (employees.join(doomed_departments, "department_id", "left_semi")
                     .select("employee_id").distinct())
    next_departments = departments.join(doomed_departments, "department_id", "left_anti") \
        .select(*departments.columns)
    next_employees = employees.join(doomed_departments, "department_id", "left_anti") \
        .select(*employees.columns)
    next_links = links.join(doomed_people, "employee_id", "left_anti").select(*links.columns)
    tables.write(next_departments, f"{out}/departments")
    written = tables.write(next_employees, f"{out}/employees")
    tables.write(next_links, f"{out}/employees_projects")
    orphans = written.join(doomed_people.withColumnRenamed("employee_id", "manager_id"),
                           "manager_id", "left_semi").select("employee_id", "manager_id").distinct()
    tables.write(orphans, f"{out}/orphaned_reports")
    return written


DEPARTMENT_PURGE_SQL = """
SELECT * FROM employees WHERE department_id NOT IN (
  SELECT department_id FROM departments WHERE lower(name) IN ('production', 'production control'))
"""


def open_default_accounts(spark: SparkSession, tables_dir: str, default_balance=0,
                          out_dir: str | None = None) -> DataFrame:
    """Open an account for every holder without one: ids continue after the
    largest existing id in ascending holder id, balance takes the default.
    Writes the next accounts table; a rerun adds nothing."""
    holders = tables.load(spark, tables_dir, "account_holders")
    accounts = tables.load(spark, tables_dir, "accounts")
    missing = (holders.select(F.col("id").alias("account_holder_id")).distinct()
               .join(accounts.select("account_holder_id"), "account_holder_id", "left_anti")
               .withColumn("balance", money.money(default_balance)))
    nxt = ids.assign_ids(accounts, missing, "id", [F.col("account_holder_id").asc()])
    return tables.write(nxt, _out(spark, out_dir, "accounts"))


OPEN_DEFAULT_ACCOUNTS_SQL = """
SELECT id, account_holder_id, balance FROM accounts
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM accounts) + row_number() OVER (ORDER BY h.id),
       h.id, CAST(0 AS DECIMAL(19,4))
FROM account_holders h WHERE h.id NOT IN (SELECT account_holder_id FROM accounts)
"""
