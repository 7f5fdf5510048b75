"""Reports over the staff tables: employees, departments, projects, addresses.

The employees table may hold identical copies of a row; every report that
speaks of employees counts each ``employee_id`` once, by projecting the columns
it needs and removing duplicates (a partially aggregated shuffle of only those
columns). Text comparisons that ignore case and accents use
:func:`tablewright.functions.text.fold`; everything else compares as stored.

Each job takes ``(spark, tables_dir)``; the SQL constants beside them state the
same results for DuckDB.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import dates, money, text
from tablewright.operators import grouping, hierarchy, ids
from tablewright.sources import tables

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2020, 10, 18, tzinfo=UTC)


def _distinct_employees(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Distinct employees restricted to ``cols`` (which include employee_id)."""
    return grouping.distinct_rows(tables.load(spark, tables_dir, "employees"), *cols)


def _utc(col: str):
    return dates.utc_wall(F.col(col))


def _years_sql(start: str, end: str) -> str:
    """DuckDB expression: completed years from ``start`` to ``end`` (timestamps
    without zone), truncated toward zero; a year completes when the month, day
    and time of day of ``start`` are reached again."""
    d_s, d_e = f"CAST({start} AS DATE)", f"CAST({end} AS DATE)"
    t_s, t_e = f"CAST({start} AS TIME)", f"CAST({end} AS TIME)"
    e = (f"(CASE WHEN {d_e} > {d_s} AND {t_e} < {t_s} THEN {d_e} - 1 "
         f"WHEN {d_e} < {d_s} AND {t_e} > {t_s} THEN {d_e} + 1 ELSE {d_e} END)")
    p1 = f"((year({start}) * 12 + month({start}) - 1) * 32 + day({start}))"
    p2 = f"((year({e}) * 12 + month({e}) - 1) * 32 + day({e}))"
    return f"CAST(trunc(trunc(({p2} - {p1}) / 32.0) / 12.0) AS INTEGER)"


AS_OF_SQL = "TIMESTAMP '2020-10-18 00:00:00'"


# ---------------------------------------------------------------- salary reports

def above_department_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paid strictly more than the mean salary of their department
    (means over distinct employees; NULL salaries are out)."""
    staff = _distinct_employees(spark, tables_dir, "employee_id", "first_name", "last_name",
                      "department_id", "salary")
    return grouping.above_group_mean(staff, "department_id", "salary").select(
        "employee_id", "first_name", "last_name", "department_id")


ABOVE_DEPARTMENT_AVERAGE_SQL = """
WITH e AS (SELECT DISTINCT employee_id, first_name, last_name, department_id, salary FROM employees)
SELECT e.employee_id, e.first_name, e.last_name, e.department_id
FROM e JOIN (SELECT department_id, avg(salary) AS m FROM e GROUP BY department_id) d
  ON d.department_id = e.department_id
WHERE e.salary > d.m
"""


def department_salary_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total salary per department over distinct employees."""
    staff = _distinct_employees(spark, tables_dir, "employee_id", "department_id", "salary")
    return staff.groupBy("department_id").agg(
        F.sum("salary").cast("decimal(29,4)").alias("total_salary"))


DEPARTMENT_SALARY_TOTALS_SQL = """
SELECT department_id, CAST(sum(salary) AS DECIMAL(29,4)) AS total_salary
FROM (SELECT DISTINCT employee_id, department_id, salary FROM employees)
GROUP BY department_id
"""


def lowest_department_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest per-department mean salary, as one row."""
    staff = _distinct_employees(spark, tables_dir, "employee_id", "department_id", "salary")
    means = grouping.group_means(staff, "department_id", "salary", "m")
    return means.agg(F.min("m").alias("min_average_salary"))


LOWEST_DEPARTMENT_AVERAGE_SQL = f"""
SELECT CAST(min(m) AS DECIMAL(23,8)) AS min_average_salary FROM (
  SELECT department_id, {money.rounded_mean_sql("sum(salary)", "count(salary)", 8, precision=23)} AS m
  FROM (SELECT DISTINCT employee_id, department_id, salary FROM employees)
  GROUP BY department_id)
"""


def min_average_salary_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every department whose mean salary equals the lowest department mean."""
    staff = _distinct_employees(spark, tables_dir, "employee_id", "department_id", "salary")
    return grouping.groups_with_min_mean(staff, "department_id", "salary", "avg_salary")


MIN_AVERAGE_SALARY_DEPARTMENTS_SQL = f"""
WITH m AS (
  SELECT department_id,
         {money.rounded_mean_sql("sum(salary)", "count(salary)", 8, precision=23)} AS avg_salary
  FROM (SELECT DISTINCT employee_id, department_id, salary FROM employees)
  GROUP BY department_id HAVING count(salary) > 0)
SELECT department_id, avg_salary FROM m WHERE avg_salary = (SELECT min(avg_salary) FROM m)
"""


def min_salary_selected_departments(spark: SparkSession, tables_dir: str,
                                    department_ids=(2, 5, 7),
                                    after=dt.datetime(2000, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Lowest salary of people hired strictly after ``after`` in the listed
    departments (both filters reach the Parquet scan)."""
    staff = tables.load(spark, tables_dir, "employees")
    chosen = staff.where(F.col("department_id").isin(list(department_ids))
                         & (F.col("hire_date") > F.lit(after)))
    return chosen.groupBy("department_id").agg(F.min("salary").alias("minimum_salary"))


MIN_SALARY_SELECTED_DEPARTMENTS_SQL = """
SELECT department_id, min(salary) AS minimum_salary FROM employees
WHERE department_id IN (2, 5, 7) AND hire_date > TIMESTAMPTZ '2000-01-01 00:00:00+00'
GROUP BY department_id
"""


def departments_max_salary_outside(spark: SparkSession, tables_dir: str, lo=30000,
                                   hi=70000) -> DataFrame:
    """Departments whose highest salary lies outside [lo, hi]."""
    staff = tables.load(spark, tables_dir, "employees")
    maxima = staff.groupBy("department_id").agg(F.max("salary").alias("max_salary"))
    return maxima.where(~F.col("max_salary").between(money.money(lo), money.money(hi)))


DEPARTMENTS_MAX_SALARY_OUTSIDE_SQL = """
SELECT department_id, max(salary) AS max_salary FROM employees GROUP BY department_id
HAVING max(salary) NOT BETWEEN 30000 AND 70000
"""


def third_highest_salary_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The third-highest distinct salary per department."""
    staff = tables.load(spark, tables_dir, "employees")
    return grouping.nth_highest_distinct(staff, "department_id", "salary", 3,
                                         "third_highest_salary")


THIRD_HIGHEST_SALARY_PER_DEPARTMENT_SQL = """
SELECT department_id, salary AS third_highest_salary FROM (
  SELECT department_id, salary, dense_rank() OVER (PARTITION BY department_id ORDER BY salary DESC) r
  FROM (SELECT DISTINCT department_id, salary FROM employees WHERE salary IS NOT NULL))
WHERE r = 3
"""


def salary_level_report(spark: SparkSession, tables_dir: str, lo=30000, hi=50000) -> DataFrame:
    """Every employee's salary labelled Low, Average or High (NULL for NULL)."""
    staff = _distinct_employees(spark, tables_dir, "employee_id", "first_name", "last_name", "salary")
    return staff.withColumn("salary_level", money.salary_level(F.col("salary"), lo, hi))


SALARY_LEVEL_REPORT_SQL = """
SELECT DISTINCT employee_id, first_name, last_name, salary,
  CASE WHEN salary < 30000 THEN 'Low' WHEN salary <= 50000 THEN 'Average'
       WHEN salary > 50000 THEN 'High' END AS salary_level
FROM employees
"""


def employees_by_salary_level(spark: SparkSession, tables_dir: str, level: str = "High",
                              lo=30000, hi=50000) -> DataFrame:
    """Employees whose salary falls in one named level (compared ignoring case)."""
    staff = _distinct_employees(spark, tables_dir, "employee_id", "first_name", "last_name", "salary")
    wanted = level.strip().lower()
    return (staff.where(F.lower(money.salary_level(F.col("salary"), lo, hi)) == wanted)
            .select("employee_id", "first_name", "last_name"))


EMPLOYEES_BY_SALARY_LEVEL_SQL = """
SELECT DISTINCT employee_id, first_name, last_name FROM employees WHERE salary > 50000
"""


def employees_salary_above_35000(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paid strictly more than 35000."""
    staff = tables.load(spark, tables_dir, "employees")
    return grouping.distinct_rows(staff.where(F.col("salary") > money.money(35000)),
                                  "employee_id", "first_name", "last_name")


EMPLOYEES_SALARY_ABOVE_35000_SQL = """
SELECT DISTINCT employee_id, first_name, last_name FROM employees WHERE salary > 35000
"""


def employees_salary_at_least(spark: SparkSession, tables_dir: str,
                              threshold=Decimal("48100")) -> DataFrame:
    """Employees paid at or above ``threshold`` (inclusive)."""
    staff = tables.load(spark, tables_dir, "employees")
    return grouping.distinct_rows(staff.where(F.col("salary") >= money.money(threshold)),
                                  "employee_id", "first_name", "last_name")


EMPLOYEES_SALARY_AT_LEAST_SQL = """
SELECT DISTINCT employee_id, first_name, last_name FROM employees WHERE salary >= 48100
"""


def employees_salary_ordering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee ranked by salary descending (NULL last), then first name
    ascending, last name descending and middle name ascending (NULL first),
    names ignoring case and accents, remaining ties by employee_id.

    The position is a dense global numbering; it is computed with range
    partitioning and per-partition offsets, never in a single task.
    """
    staff = _distinct_employees(spark, tables_dir, "employee_id", "first_name", "last_name",
                      "middle_name", "salary")
    keyed = staff.select("employee_id", "salary",
                         text.fold("first_name").alias("_f"),
                         text.fold("last_name").alias("_l"),
                         text.fold("middle_name").alias("_m"))
    order = [F.col("salary").desc_nulls_last(), F.col("_f").asc(), F.col("_l").desc(),
             F.col("_m").asc_nulls_first(), F.col("employee_id").asc()]
    return ids.number_rows(keyed, order, "position").select("position", "employee_id", "salary")


EMPLOYEES_SALARY_ORDERING_SQL = """
SELECT row_number() OVER (ORDER BY salary DESC NULLS LAST,
         strip_accents(lower(first_name)) ASC, strip_accents(lower(last_name)) DESC,
         strip_accents(lower(middle_name)) ASC NULLS FIRST, employee_id) AS position,
       employee_id, salary
FROM (SELECT DISTINCT employee_id, first_name, last_name, middle_name, salary FROM employees)
"""


def top_paid_per_department(spark: SparkSession, tables_dir: str,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per department, a sentence naming its best-paid employee (ties to the
    lowest id) and their whole years of service at ``as_of``.

    The best employee per department is one ``max_by`` aggregate, which is
    partially aggregated before the shuffle, so a department holding a large
    share of the staff costs no more than a small one.
    """
    staff = _distinct_employees(spark, tables_dir, "employee_id", "first_name", "middle_name",
                      "last_name", "department_id", "salary", "hire_date")
    paid = staff.where(F.col("salary").isNotNull())
    rank_key = F.struct(F.col("salary"), (-F.col("employee_id")).alias("_neg_id"))
    best = paid.groupBy("department_id").agg(
        F.max_by(F.struct("employee_id", "first_name", "middle_name", "last_name", "hire_date"),
                 rank_key).alias("b"))
    departments = tables.load(spark, tables_dir, "departments").select("department_id", "name")
    years = dates.whole_years(dates.utc_wall(F.col("b.hire_date")), dates.utc_wall(F.lit(as_of)))
    sentence = F.concat(F.col("b.first_name"), F.lit(" "), F.col("b.middle_name"), F.lit(". "),
                        F.col("b.last_name"), F.lit(" works in department for "),
                        years.cast("string"), F.lit(" years"))
    return (best.join(departments, "department_id", "left")
            .select("department_id", "name", F.col("b.employee_id").alias("employee_id"),
                    sentence.alias("sentence")))


TOP_PAID_PER_DEPARTMENT_SQL = f"""
WITH e AS (SELECT DISTINCT employee_id, first_name, middle_name, last_name, department_id,
                  salary, hire_date AT TIME ZONE 'UTC' AS h FROM employees WHERE salary IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY salary DESC, employee_id) r FROM e)
SELECT b.department_id, d.name, b.employee_id,
  b.first_name || ' ' || b.middle_name || '. ' || b.last_name || ' works in department for '
  || CAST({_years_sql("b.h", AS_OF_SQL)} AS VARCHAR) || ' years' AS sentence
FROM b LEFT JOIN departments d ON d.department_id = b.department_id WHERE r = 1
"""


# --------------------------------------------------------------- people listings

def early_hires_selected_departments(spark: SparkSession, tables_dir: str,
                                     department_ids=(3, 10), first_year: int = 1995,
                                     last_year: int = 2005) -> DataFrame:
    """First names of employees of the listed departments hired in the given
    UTC years (inclusive); the year test is a pushable timestamp range."""
    staff = tables.load(spark, tables_dir, "employees")
    chosen = staff.where(F.col("department_id").isin(list(department_ids))
                         & dates.year_in(F.col("hire_date"), first_year, last_year))
    return grouping.distinct_rows(chosen, "employee_id", "first_name")


EARLY_HIRES_SELECTED_DEPARTMENTS_SQL = """
SELECT DISTINCT employee_id, first_name FROM employees
WHERE department_id IN (3, 10) AND year(hire_date AT TIME ZONE 'UTC') BETWEEN 1995 AND 2005
"""


def _employees_hired_after_2000(spark: SparkSession, tables_dir: str) -> DataFrame:
    staff = tables.load(spark, tables_dir, "employees")
    return grouping.distinct_rows(staff.where(dates.year_after(F.col("hire_date"), 2000)),
                                  "employee_id", "first_name", "last_name")


def employees_hired_after_2000_view(spark: SparkSession, tables_dir: str,
                                    view_name: str = "v_employees_hired_after_2000"
                                    ) -> DataFrame:
    """Registers a named view of employees hired after 2000 and queries it; the
    view is lazy, so it reflects the table whenever it is queried."""
    _employees_hired_after_2000(spark, tables_dir).createOrReplaceTempView(view_name)
    return spark.table(view_name)


EMPLOYEES_HIRED_AFTER_2000_VIEW_SQL = """
SELECT DISTINCT employee_id, first_name, last_name FROM employees
WHERE year(hire_date AT TIME ZONE 'UTC') > 2000
"""


def first_names_starting_sa(spark: SparkSession, tables_dir: str, prefix: str = "sa") -> DataFrame:
    """Employees whose first name starts with ``prefix`` ignoring case and accents."""
    staff = tables.load(spark, tables_dir, "employees")
    return grouping.distinct_rows(staff.where(text.starts_with_folded("first_name", prefix)),
                                  "employee_id", "first_name", "last_name")


FIRST_NAMES_STARTING_SA_SQL = """
SELECT DISTINCT employee_id, first_name, last_name FROM employees
WHERE starts_with(strip_accents(lower(first_name)), 'sa')
"""


def last_names_containing_ei(spark: SparkSession, tables_dir: str, needle: str = "ei"
                             ) -> DataFrame:
    """Employees whose last name contains ``needle`` ignoring case and accents."""
    staff = tables.load(spark, tables_dir, "employees")
    return grouping.distinct_rows(staff.where(text.contains_folded("last_name", needle)),
                                  "employee_id", "first_name", "last_name")


LAST_NAMES_CONTAINING_EI_SQL = """
SELECT DISTINCT employee_id, first_name, last_name FROM employees
WHERE contains(strip_accents(lower(last_name)), 'ei')
"""


def job_titles_without_engineer(spark: SparkSession, tables_dir: str, word: str = "engineer"
                                ) -> DataFrame:
    """Employees whose job title does not contain ``word`` ignoring case and accents."""
    staff = tables.load(spark, tables_dir, "employees")
    return grouping.distinct_rows(staff.where(~text.contains_folded("job_title", word)),
                                  "employee_id", "first_name", "last_name")


JOB_TITLES_WITHOUT_ENGINEER_SQL = """
SELECT DISTINCT employee_id, first_name, last_name FROM employees
WHERE NOT contains(strip_accents(lower(job_title)), 'engineer')
"""


def short_last_names(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Employees whose last name takes exactly ``n`` UTF-8 bytes."""
    staff = tables.load(spark, tables_dir, "employees")
    return grouping.distinct_rows(staff.where(text.byte_length("last_name") == n),
                                  "employee_id", "first_name", "last_name")


SHORT_LAST_NAMES_SQL = """
SELECT DISTINCT employee_id, first_name, last_name FROM employees WHERE octet_length(encode(last_name)) = 5
"""


def distinct_job_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct job titles, compared exactly as stored."""
    return grouping.distinct_rows(tables.load(spark, tables_dir, "employees"), "job_title")


DISTINCT_JOB_TITLES_SQL = "SELECT DISTINCT job_title FROM employees"


def employees_without_manager_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct employees whose manager_id is NULL."""
    staff = tables.load(spark, tables_dir, "employees")
    return (staff.where(F.col("manager_id").isNull())
            .agg(F.count_distinct("employee_id").alias("count")))


EMPLOYEES_WITHOUT_MANAGER_COUNT_SQL = """
SELECT count(DISTINCT employee_id) AS count FROM employees WHERE manager_id IS NULL
"""


def recent_hires_top7(spark: SparkSession, tables_dir: str, k: int = 7) -> DataFrame:
    """The ``k`` most recently hired employees, ties by employee_id."""
    staff = _distinct_employees(spark, tables_dir, "employee_id", "first_name", "last_name", "hire_date")
    top = grouping.top_k(staff, [F.col("hire_date").desc(), F.col("employee_id").asc()], k)
    return top.select("position", "employee_id", "first_name", "last_name", "hire_date")


RECENT_HIRES_TOP7_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hire_date DESC, employee_id) AS INTEGER) AS position,
       employee_id, first_name, last_name, hire_date
FROM (SELECT DISTINCT employee_id, first_name, last_name, hire_date FROM employees)
ORDER BY hire_date DESC, employee_id LIMIT 7
"""


def employee_service_units(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF
                           ) -> DataFrame:
    """Service time of each employee at ``as_of``: whole years, hire month,
    signed days (hire date minus as_of) and whole seconds."""
    staff = _distinct_employees(spark, tables_dir, "employee_id", "hire_date")
    hired = _utc("hire_date")
    then = dates.utc_wall(F.lit(as_of))
    return staff.select(
        "employee_id",
        dates.whole_years(hired, then).alias("years"),
        F.month(hired).alias("hire_month"),
        dates.days_between(hired, then).alias("days_signed"),
        dates.whole_seconds(F.col("hire_date"), F.lit(as_of)).alias("seconds"))


EMPLOYEE_SERVICE_UNITS_SQL = f"""
SELECT employee_id, {_years_sql("h", AS_OF_SQL)} AS years, CAST(month(h) AS INTEGER) AS hire_month,
       CAST(CAST(h AS DATE) - DATE '2020-10-18' AS INTEGER) AS days_signed,
       CAST(trunc((epoch_us({AS_OF_SQL}) - epoch_us(h)) / 1000000.0) AS BIGINT) AS seconds
FROM (SELECT DISTINCT employee_id, hire_date AT TIME ZONE 'UTC' AS h FROM employees)
"""


def tenure_band_histogram(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF
                          ) -> DataFrame:
    """Employees counted per band of whole years of service at ``as_of``."""
    staff = _distinct_employees(spark, tables_dir, "employee_id", "hire_date")
    years = dates.whole_years(_utc("hire_date"), dates.utc_wall(F.lit(as_of)))
    bands = [(10, "[0-10]"), (20, "[11-20]"), (30, "[21-30]"), (40, "[31-40]"),
             (50, "[41-50]"), (60, "[51-60]")]
    return grouping.band_histogram(staff, years, bands, "[61+]", "band", "employee_count")


TENURE_BAND_HISTOGRAM_SQL = f"""
WITH y AS (SELECT employee_id, {_years_sql("h", AS_OF_SQL)} AS years FROM
  (SELECT DISTINCT employee_id, hire_date AT TIME ZONE 'UTC' AS h FROM employees))
SELECT CASE WHEN years <= 10 THEN '[0-10]' WHEN years <= 20 THEN '[11-20]'
            WHEN years <= 30 THEN '[21-30]' WHEN years <= 40 THEN '[31-40]'
            WHEN years <= 50 THEN '[41-50]' WHEN years <= 60 THEN '[51-60]' ELSE '[61+]' END AS band,
       count(*) AS employee_count
FROM y GROUP BY 1
"""


# -------------------------------------------------------------- joined reports

def employee_address_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee with an address on file: job title, address line and town
    name (NULL when the town is missing)."""
    staff = _distinct_employees(spark, tables_dir, "employee_id", "first_name", "last_name",
                      "job_title", "address_id")
    addresses = tables.load(spark, tables_dir, "addresses")
    towns = tables.load(spark, tables_dir, "towns").select("town_id", F.col("name").alias("town"))
    return (staff.join(addresses, "address_id").join(towns, "town_id", "left")
            .select("employee_id", "first_name", "last_name", "job_title", "address_id",
                    "address_text", "town"))


EMPLOYEE_ADDRESS_REPORT_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, e.job_title, e.address_id, a.address_text,
       t.name AS town
FROM (SELECT DISTINCT employee_id, first_name, last_name, job_title, address_id FROM employees) e
JOIN addresses a ON a.address_id = e.address_id
LEFT JOIN towns t ON t.town_id = a.town_id
"""


def employees_from_town(spark: SparkSession, tables_dir: str, town: str = "ISÆLKÉ"
                        ) -> DataFrame:
    """Employees whose address lies in a town whose whole name equals ``town``
    ignoring case and accents. The town filter runs on the small dimension
    first; the address and employee joins then see only matching keys."""
    towns = tables.load(spark, tables_dir, "towns").where(text.equals_folded("name", town))
    addresses = tables.load(spark, tables_dir, "addresses").select("address_id", "town_id")
    local = addresses.join(towns.select("town_id"), "town_id", "left_semi")
    staff = _distinct_employees(spark, tables_dir, "employee_id", "first_name", "last_name", "address_id")
    return staff.join(local, "address_id", "left_semi").select(
        "employee_id", "first_name", "last_name")


EMPLOYEES_FROM_TOWN_SQL = """
SELECT DISTINCT e.employee_id, e.first_name, e.last_name
FROM employees e JOIN addresses a ON a.address_id = e.address_id
JOIN towns t ON t.town_id = a.town_id
WHERE strip_accents(lower(t.name)) = strip_accents(lower('ISÆLKÉ'))
"""


def employee_manager_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paired with their manager (on file) and their department name."""
    staff = _distinct_employees(spark, tables_dir, "employee_id", "first_name", "last_name",
                      "manager_id", "department_id")
    managers = staff.select(F.col("employee_id").alias("manager_id"),
                            F.concat_ws(" ", "first_name", "last_name").alias("manager_name"))
    departments = tables.load(spark, tables_dir, "departments").select(
        "department_id", F.col("name").alias("department_name"))
    return (staff.join(managers, "manager_id").join(departments, "department_id", "left")
            .select("employee_id",
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("employee_name"),
                    "manager_id", "manager_name", "department_name"))


EMPLOYEE_MANAGER_REPORT_SQL = """
WITH e AS (SELECT DISTINCT employee_id, first_name, last_name, manager_id, department_id FROM employees)
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name, e.manager_id,
       m.first_name || ' ' || m.last_name AS manager_name, d.name AS department_name
FROM e JOIN e m ON m.employee_id = e.manager_id
LEFT JOIN departments d ON d.department_id = e.department_id
"""


def sales_finance_hires(spark: SparkSession, tables_dir: str, names=("Sales", "Finance"),
                        after=dt.date(1999, 1, 1)) -> DataFrame:
    """Employees of the named departments (names ignoring case) whose UTC hire
    date is after ``after``."""
    departments = tables.load(spark, tables_dir, "departments")
    wanted = [n.lower() for n in names]
    chosen = departments.where(F.lower("name").isin(wanted)).select(
        "department_id", F.col("name").alias("dept_name"))
    boundary = dt.datetime(after.year, after.month, after.day, tzinfo=UTC) + dt.timedelta(days=1)
    staff = tables.load(spark, tables_dir, "employees").where(F.col("hire_date") >= F.lit(boundary))
    people = grouping.distinct_rows(staff, "employee_id", "first_name", "last_name", "hire_date",
                                    "department_id")
    return people.join(chosen, "department_id").select(
        "employee_id", "first_name", "last_name", "hire_date", "dept_name")


SALES_FINANCE_HIRES_SQL = """
SELECT DISTINCT e.employee_id, e.first_name, e.last_name, e.hire_date, d.name AS dept_name
FROM employees e JOIN departments d ON d.department_id = e.department_id
WHERE lower(d.name) IN ('sales', 'finance')
  AND CAST(e.hire_date AT TIME ZONE 'UTC' AS DATE) > DATE '1999-01-01'
"""


def employees_without_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees named by no employees_projects row."""
    staff = _distinct_employees(spark, tables_dir, "employee_id", "first_name")
    links = tables.load(spark, tables_dir, "employees_projects").select("employee_id")
    return staff.join(links, "employee_id", "left_anti")


EMPLOYEES_WITHOUT_PROJECT_SQL = """
SELECT DISTINCT employee_id, first_name FROM employees
WHERE employee_id NOT IN (SELECT employee_id FROM employees_projects WHERE employee_id IS NOT NULL)
"""


def recent_open_project_staff(spark: SparkSession, tables_dir: str,
                              after=dt.date(2002, 8, 13)) -> DataFrame:
    """Employees linked to still-open projects whose UTC start date is after
    ``after``."""
    boundary = dt.datetime(after.year, after.month, after.day, tzinfo=UTC) + dt.timedelta(days=1)
    projects = (tables.load(spark, tables_dir, "projects")
                .where((F.col("start_date") >= F.lit(boundary)) & F.col("end_date").isNull())
                .select("project_id", F.col("name").alias("project_name")))
    links = tables.load(spark, tables_dir, "employees_projects").distinct()
    staff = _distinct_employees(spark, tables_dir, "employee_id", "first_name")
    return (links.join(projects, "project_id").join(staff, "employee_id")
            .select("employee_id", "first_name", "project_id", "project_name"))


RECENT_OPEN_PROJECT_STAFF_SQL = """
SELECT DISTINCT e.employee_id, e.first_name, p.project_id, p.name AS project_name
FROM employees e JOIN employees_projects ep ON ep.employee_id = e.employee_id
JOIN projects p ON p.project_id = ep.project_id
WHERE CAST(p.start_date AT TIME ZONE 'UTC' AS DATE) > DATE '2002-08-13' AND p.end_date IS NULL
"""


def project_names_masked(spark: SparkSession, tables_dir: str, after_year: int = 2004
                         ) -> DataFrame:
    """Every employee with each linked project; the name is NULL for projects
    started after ``after_year`` or not on file; no link gives one NULL row."""
    staff = _distinct_employees(spark, tables_dir, "employee_id", "first_name")
    links = tables.load(spark, tables_dir, "employees_projects").distinct()
    projects = tables.load(spark, tables_dir, "projects").select("project_id", "name", "start_date")
    name = F.when(~dates.year_after(F.col("start_date"), after_year), F.col("name"))
    return (staff.join(links, "employee_id", "left").join(projects, "project_id", "left")
            .select("employee_id", "first_name", "project_id", name.alias("project_name")))


PROJECT_NAMES_MASKED_SQL = """
SELECT e.employee_id, e.first_name, l.project_id,
       CASE WHEN year(p.start_date AT TIME ZONE 'UTC') > 2004 THEN NULL ELSE p.name END AS project_name
FROM (SELECT DISTINCT employee_id, first_name FROM employees) e
LEFT JOIN (SELECT DISTINCT employee_id, project_id FROM employees_projects) l
  ON l.employee_id = e.employee_id
LEFT JOIN projects p ON p.project_id = l.project_id
"""


def project_staff_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: distinct staff on file and their mean salary rounded to
    cents; 0 and NULL for projects with nobody. Staff are aggregated per
    project before the join to projects, so the join sees one row per project."""
    staff = _distinct_employees(spark, tables_dir, "employee_id", "salary")
    links = tables.load(spark, tables_dir, "employees_projects").distinct()
    stats = (links.join(staff, "employee_id").groupBy("project_id")
             .agg(F.count(F.lit(1)).alias("staff_count"),
                  F.sum("salary").alias("_total"), F.count("salary").alias("_paid")))
    projects = tables.load(spark, tables_dir, "projects").select("project_id", "name")
    return projects.join(stats, "project_id", "left").select(
        "project_id", "name",
        F.coalesce(F.col("staff_count"), F.lit(0).cast("bigint")).alias("staff_count"),
        money.rounded_mean("_total", "_paid", 2).alias("avg_salary"))


PROJECT_STAFF_STATS_SQL = f"""
WITH s AS (
  SELECT l.project_id, count(*) AS staff_count, sum(e.salary) AS total, count(e.salary) AS paid
  FROM (SELECT DISTINCT employee_id, project_id FROM employees_projects) l
  JOIN (SELECT DISTINCT employee_id, salary FROM employees) e ON e.employee_id = l.employee_id
  GROUP BY l.project_id)
SELECT p.project_id, p.name, coalesce(s.staff_count, 0) AS staff_count,
       {money.rounded_mean_sql("s.total", "s.paid", 2)} AS avg_salary
FROM projects p LEFT JOIN s ON s.project_id = p.project_id
"""


def projects_without_staff_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of projects no link names."""
    projects = tables.load(spark, tables_dir, "projects").select("project_id")
    links = tables.load(spark, tables_dir, "employees_projects").select("project_id")
    return projects.join(links, "project_id", "left_anti").agg(
        F.count(F.lit(1)).alias("project_count"))


PROJECTS_WITHOUT_STAFF_COUNT_SQL = """
SELECT count(*) AS project_count FROM projects p
WHERE NOT EXISTS (SELECT 1 FROM employees_projects l WHERE l.project_id = p.project_id)
"""


def first_projects_top10(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` earliest-started projects (name ignoring case and accents,
    then project_id, break ties)."""
    projects = tables.load(spark, tables_dir, "projects")
    order = [F.col("start_date").asc(), text.fold("name").asc(), F.col("project_id").asc()]
    return grouping.top_k(projects, order, k).select(
        "position", "project_id", "name", "description", "start_date", "end_date")


FIRST_PROJECTS_TOP10_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_date, strip_accents(lower(name)), project_id) AS INTEGER)
         AS position, project_id, name, description, start_date, end_date
FROM projects ORDER BY start_date, strip_accents(lower(name)), project_id LIMIT 10
"""


def projects_started_2011_2012(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The first ``k`` projects started in 2011 or 2012 (UTC), start as ISO date."""
    projects = tables.load(spark, tables_dir, "projects").where(
        dates.year_in(F.col("start_date"), 2011, 2012))
    order = [F.col("start_date").asc(), text.fold("name").asc(), F.col("project_id").asc()]
    return grouping.top_k(projects, order, k).select(
        "position", "project_id", "name",
        dates.iso_date(_utc("start_date")).alias("start"))


PROJECTS_STARTED_2011_2012_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_date, strip_accents(lower(name)), project_id) AS INTEGER)
         AS position, project_id, name, strftime(start_date AT TIME ZONE 'UTC', '%Y-%m-%d') AS start
FROM projects WHERE year(start_date AT TIME ZONE 'UTC') IN (2011, 2012)
ORDER BY start_date, strip_accents(lower(name)), project_id LIMIT 50
"""


def town_resident_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per town: highest resident salary and latest start of a project linked
    to a resident. Each branch is aggregated to one row per town on its own
    before the two left joins, so neither branch multiplies the other."""
    towns = tables.load(spark, tables_dir, "towns")
    addresses = tables.load(spark, tables_dir, "addresses").select("address_id", "town_id")
    residents = _distinct_employees(spark, tables_dir, "employee_id", "address_id", "salary").join(
        addresses, "address_id")
    salary = residents.groupBy("town_id").agg(F.max("salary").alias("max_salary"))
    links = tables.load(spark, tables_dir, "employees_projects")
    projects = tables.load(spark, tables_dir, "projects").select("project_id", "start_date")
    latest_per_employee = (links.join(projects, "project_id").groupBy("employee_id")
                           .agg(F.max("start_date").alias("_latest")))
    latest = (residents.select("employee_id", "town_id").join(latest_per_employee, "employee_id")
              .groupBy("town_id").agg(F.max("_latest").alias("latest_project_start")))
    return (towns.join(salary, "town_id", "left").join(latest, "town_id", "left")
            .select("town_id", "name", "max_salary", "latest_project_start"))


TOWN_RESIDENT_MAXIMA_SQL = """
WITH r AS (SELECT DISTINCT e.employee_id, e.salary, a.town_id FROM employees e
           JOIN addresses a ON a.address_id = e.address_id),
s AS (SELECT town_id, max(salary) AS max_salary FROM r GROUP BY town_id),
p AS (SELECT r.town_id, max(p.start_date) AS latest_project_start FROM r
      JOIN employees_projects l ON l.employee_id = r.employee_id
      JOIN projects p ON p.project_id = l.project_id GROUP BY r.town_id)
SELECT t.town_id, t.name, s.max_salary, p.latest_project_start
FROM towns t LEFT JOIN s ON s.town_id = t.town_id LEFT JOIN p ON p.town_id = t.town_id
"""


def employee_first_letters(spark: SparkSession, tables_dir: str,
                           department: str = "Production") -> DataFrame:
    """The distinct first letters of the first names of employees in the named
    department (name ignoring case), grouped by that expression; letters
    compare as stored, so 'A' and 'a' are different letters."""
    departments = tables.load(spark, tables_dir, "departments").where(
        F.lower("name") == department.lower()).select("department_id")
    staff = tables.load(spark, tables_dir, "employees").join(departments, "department_id",
                                                             "left_semi")
    return (staff.where(F.char_length("first_name") > 0)
            .select(F.substring("first_name", 1, 1).alias("first_letter")).distinct())


EMPLOYEE_FIRST_LETTERS_SQL = """
SELECT DISTINCT left(first_name, 1) AS first_letter FROM employees
WHERE length(first_name) > 0 AND department_id IN
  (SELECT department_id FROM departments WHERE lower(name) = 'production')
"""


def department_manager_min_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest salary per department and manager (a NULL manager forms its
    own group), over distinct employees."""
    staff = _distinct_employees(spark, tables_dir, "employee_id", "department_id", "manager_id", "salary")
    return staff.groupBy("department_id", "manager_id").agg(F.min("salary").alias("min_salary"))


DEPARTMENT_MANAGER_MIN_SALARY_SQL = """
SELECT department_id, manager_id, min(salary) AS min_salary
FROM (SELECT DISTINCT employee_id, department_id, manager_id, salary FROM employees)
GROUP BY department_id, manager_id
"""


def management_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every manager: direct reports, everyone below at any level, what these people
    earn together, and how many levels lie between. An employee listed twice counts
    once; managers not on file get no row."""
    employees = tables.load(spark, tables_dir, "employees").select(
        F.col("employee_id").alias("id"), "manager_id", F.col("salary").alias("amount")).distinct()
    return hierarchy.span_of_control(employees).select(
        F.col("id").alias("employee_id"), F.col("direct").alias("direct_reports"),
        F.col("all").alias("all_reports"), F.col("total").alias("payroll"), "levels")


MANAGEMENT_SPAN_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id, manager_id, salary FROM employees),
up AS (
  SELECT e.employee_id AS person, m.employee_id AS boss, 1 AS steps
  FROM e JOIN e m ON m.employee_id = e.manager_id
  UNION
  SELECT up.person, m.employee_id, up.steps + 1
  FROM up JOIN e b ON b.employee_id = up.boss JOIN e m ON m.employee_id = b.manager_id
  WHERE up.steps < 200),
pairs AS (SELECT person, boss, min(steps) AS steps FROM up WHERE person <> boss GROUP BY person, boss)
SELECT p.boss AS employee_id, count(*) FILTER (e.manager_id = p.boss) AS direct_reports,
  count(*) AS all_reports, CAST(sum(e.salary) AS DECIMAL(29,4)) AS payroll, max(p.steps) AS levels
FROM pairs p JOIN e ON e.employee_id = p.person GROUP BY p.boss
"""
