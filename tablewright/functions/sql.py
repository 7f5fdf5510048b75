"""The library's scalar rules as SQL functions, for users who write Spark SQL.

``register(spark)`` creates session-scoped SQL functions whose bodies are SQL
expressions, so Catalyst inlines them and they run inside whole-stage codegen
like built-in functions (no Python at run time):

* ``salary_level(amount)``: 'Low', 'Average' or 'High' (NULL for NULL);
* ``future_value(amount, rate, years)``: two-place compound growth, rounding
  the amount and rate to two places first; the growth factor is an exact
  decimal product (up to 18 places), not a floating-point power;
* ``word_comprised(chars, word)``: every letter of ``word`` occurs in
  ``chars``, ignoring case and accents;
* ``fold_text(s)``: the case- and accent-insensitive comparison key.

``register_reports(spark, tables_dir)`` adds reports with parameters as table functions,
for example ``SELECT * FROM savings_goal(goal => 50000)``:

* ``savings_goal(goal, rate)``: years until each account holder's savings reach a goal;
* ``salary_at_least(threshold)``, ``people_in_town(town)``, ``people_at_level(level)``;
* ``savings_above(total)``: names whose accounts hold more together.
"""

from __future__ import annotations

from decimal import localcontext

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import fold_table
from tablewright.sources import tables
from tablewright.sources.schemas import BANK_TABLES, STAFF_TABLES


def _quote(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register(spark: SparkSession) -> None:
    """Create the session-scoped SQL functions listed in the module notes."""
    matching, replacement = fold_table()
    fold = f"translate(lower(s), {_quote(matching)}, {_quote(replacement)})"
    statements = [
        f"CREATE OR REPLACE TEMPORARY FUNCTION fold_text(s STRING) RETURNS STRING RETURN {fold}",
        "CREATE OR REPLACE TEMPORARY FUNCTION salary_level(amount DECIMAL(19,4)) RETURNS STRING "
        "RETURN CASE WHEN amount < 30000 THEN 'Low' WHEN amount <= 50000 THEN 'Average' "
        "WHEN amount > 50000 THEN 'High' END",
        "CREATE OR REPLACE TEMPORARY FUNCTION future_value(amount DECIMAL(19,4), "
        "rate DECIMAL(19,4), years INT) RETURNS DECIMAL(19,2) "
        "RETURN CAST(round(round(amount, 2) * aggregate(sequence(1, years), CAST(1 AS DECIMAL(38,18)), "
        "(acc, i) -> CAST(acc * (1 + round(rate, 2)) AS DECIMAL(38,18))), 2) AS DECIMAL(19,2))",
        "CREATE OR REPLACE TEMPORARY FUNCTION word_comprised(chars STRING, word STRING) "
        "RETURNS BOOLEAN RETURN coalesce(translate(fold_text(word), fold_text(chars), '') = '', true)",
    ]
    for statement in statements:
        spark.sql(statement)


def years_to_goal(balance: pd.Series, goal: pd.Series, rate: pd.Series) -> pd.Series:
    """The fewest whole years of interest after which each balance is at least its goal;
    none for a balance of 0 or less, or where interest never gets it there.

    Logarithms give the answer unless they come near a whole number, where the balance
    of that year is computed to 200 digits and compared.
    """
    have, want, grows = (s.to_numpy(dtype=float, na_value=np.nan) for s in (balance, goal, rate))
    with np.errstate(divide="ignore", invalid="ignore"):
        years = np.log(want / have) / np.log1p(grows)
        found, whole = np.ceil(years), np.rint(years)
        close = np.isfinite(years) & (np.abs(years - whole) < 1e-6)
    for i in np.flatnonzero(close):
        with localcontext(prec=200):
            enough = balance[i] * (1 + rate[i]) ** int(whole[i]) >= goal[i]
        found[i] = whole[i] if enough else whole[i] + 1
    reached = np.array([h > 0 and b >= g for h, b, g in zip(have, balance, goal)], dtype=bool)
    found[(have <= 0) | ~((grows > 0) & np.isfinite(found) | reached)] = np.nan
    found[reached] = 0
    return pd.Series(found).astype("Int32")


TABLE_FUNCTIONS = (
    """savings_goal(goal DECIMAL(29,4) DEFAULT 100000, rate DECIMAL(19,6) DEFAULT 0.1)
    RETURNS TABLE(holder_id BIGINT, full_name STRING, balance DECIMAL(29,4), years INT)
    RETURN SELECT id, concat(first_name, ' ', last_name), total, years_to_goal(total, goal, rate)
    FROM (SELECT h.*, CAST(coalesce(a.total, 0) AS DECIMAL(29,4)) AS total
          FROM account_holders h LEFT JOIN (SELECT account_holder_id, sum(balance) AS total FROM accounts
                                            GROUP BY account_holder_id) a ON a.account_holder_id = h.id)""",
    """salary_at_least(threshold DECIMAL(19,4))
    RETURNS TABLE(employee_id BIGINT, first_name STRING, last_name STRING)
    RETURN SELECT DISTINCT employee_id, first_name, last_name FROM employees WHERE salary >= threshold""",
    """people_in_town(town STRING)
    RETURNS TABLE(employee_id BIGINT, first_name STRING, last_name STRING)
    RETURN SELECT DISTINCT employee_id, first_name, last_name
    FROM employees JOIN addresses USING (address_id) JOIN towns USING (town_id)
    WHERE fold_text(towns.name) = fold_text(town)""",
    """people_at_level(level STRING)
    RETURNS TABLE(employee_id BIGINT, first_name STRING, last_name STRING)
    RETURN SELECT DISTINCT employee_id, first_name, last_name FROM employees WHERE salary_level(salary) = level""",
    """savings_above(amount DECIMAL(29,4))
    RETURNS TABLE(first_name STRING, last_name STRING, total DECIMAL(29,4))
    RETURN SELECT first_name, last_name, sum(balance) FROM account_holders h JOIN accounts a
    ON a.account_holder_id = h.id GROUP BY first_name, last_name HAVING sum(balance) > amount""",
)


def register_reports(spark: SparkSession, tables_dir: str) -> None:
    """Create the table functions listed in the module notes, over views of the staff and
    bank tables in ``tables_dir``. They last as long as the session."""
    register(spark)
    for name in (*STAFF_TABLES, *BANK_TABLES):
        tables.load(spark, tables_dir, name).createOrReplaceTempView(name)
    spark.udf.register("years_to_goal", F.pandas_udf(years_to_goal, "int"))
    for declaration in TABLE_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {declaration}")
