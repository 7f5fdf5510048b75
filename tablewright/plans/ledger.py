"""Ledger jobs: apply money-movement requests and report what they did.

All jobs share :func:`tablewright.operators.ledger.apply_requests`, which applies
requests in arrival order with the serial result, computed in parallel. A caller
that wants several reports makes one run and passes it to each. Outputs that stand
for tables (the next accounts table, verdicts, the audit log and notification
messages) are written. The log and the messages only ever get rows that they
don't hold yet: after more requests, run the job on the same folder again. No
mail is sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import dates
from tablewright.operators import ids
from tablewright.operators import ledger as engine
from tablewright.session import path_exists, work_path
from tablewright.sources import tables


def run_ledger(spark: SparkSession, tables_dir: str, kinds=engine.KINDS, carried=("ts",)) -> engine.LedgerRun:
    """Apply the requests on file. Reports take the run as ``run`` to share it; messages
    and statements need the requests' times."""
    return engine.apply_requests(tables.load(spark, tables_dir, "accounts"),
                                 tables.load(spark, tables_dir, "account_requests"), kinds, carried=carried)


def append_new(spark: SparkSession, rows: DataFrame, table_dir: str, keys: list[str],
               order: list[str], id_col: str | None = None, count: int = 0) -> DataFrame:
    """Append the rows whose ``keys`` the table at ``table_dir`` doesn't hold yet,
    and return the whole table. With ``id_col``, new rows are numbered in ``order``,
    going on from the largest number in the table. A ``count`` that the rows don't
    exceed saves writing them once to count them."""
    last = 0
    if path_exists(spark, table_dir):
        held = spark.read.parquet(table_dir)
        rows = rows.join(held.select(*keys), keys, "left_anti")
        last = held.agg(F.max(id_col)).first()[0] or 0 if id_col else 0
    if id_col:
        rows = ids.number_rows(rows, [F.col(c).asc() for c in order], id_col,
                               num_partitions=-(-count // ids.ROWS_PER_PARTITION) or None)
        rows = rows.withColumn(id_col, F.col(id_col) + F.lit(last))
    # Messages are long and alike: they take half the space of Spark's usual compression.
    rows.write.mode("append").option("compression", "zstd").parquet(table_dir)
    return spark.read.parquet(table_dir)


def ledger_apply_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          run: engine.LedgerRun | None = None) -> DataFrame:
    """Apply all requests in arrival order and write the next accounts table;
    returns every account's final balance."""
    accounts = tables.load(spark, tables_dir, "accounts")
    run = run or run_ledger(spark, tables_dir, carried=())
    final = engine.final_balances(accounts, run)
    next_accounts = accounts.join(final.withColumnRenamed("account_id", "id")
                                  .withColumnRenamed("balance", "_final"), "id", "left")
    next_accounts = next_accounts.select("id", "account_holder_id",
                                         F.col("_final").alias("balance"))
    written = tables.write(next_accounts, out_dir or work_path(spark, "accounts"))
    return written.select(F.col("id").alias("account_id"), "balance")


def ledger_request_verdicts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            run: engine.LedgerRun | None = None) -> DataFrame:
    """Whether each distinct request was accepted when applied in order,
    written as a table."""
    run = run or run_ledger(spark, tables_dir, carried=())
    verdicts = run.requests.select("seq", "kind", "accepted")
    return tables.write(verdicts, out_dir or work_path(spark, "verdicts"))


def _append_log(spark: SparkSession, logs_dir: str | None, run: engine.LedgerRun) -> DataFrame:
    """Append what the log lacks; returns all of it, with the requests' times."""
    return append_new(spark, engine.accepted_legs(run), logs_dir or work_path(spark, "logs"),
                      ["seq", "account_id"], ["seq", "role"], "log_id", run.size)


def ledger_audit_log(spark: SparkSession, tables_dir: str, logs_dir: str | None = None,
                     run: engine.LedgerRun | None = None) -> DataFrame:
    """One audit row per accepted balance change, numbered 1, 2, 3 ... by seq with a
    transfer's source before its destination. Appends what ``logs_dir`` lacks, and
    returns the whole log."""
    log = _append_log(spark, logs_dir, run or run_ledger(spark, tables_dir))
    return log.select("log_id", "seq", "account_id", "old_sum", "new_sum")


def ledger_notifications(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         logs_dir: str | None = None, run: engine.LedgerRun | None = None
                         ) -> DataFrame:
    """The message for each row of the audit log, stamped with its request's time.
    Appends what ``out_dir`` lacks, and returns all messages; nothing is sent."""
    log = _append_log(spark, logs_dir, run or run_ledger(spark, tables_dir))
    return append_new(spark, engine.notification_messages(log),
                      out_dir or work_path(spark, "notification_emails"), ["id"], ["id"])


def ledger_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply only deposits. A deposit never depends on another request, so the
    result is one aggregate of accepted amounts per account, in any order."""
    accounts = tables.load(spark, tables_dir, "accounts")
    requests = engine.distinct_requests(
        tables.load(spark, tables_dir, "account_requests").where(F.col("kind") == "deposit"))
    good = requests.where(F.col("amount") > 0).groupBy(F.col("account_id").alias("id")).agg(
        F.sum("amount").alias("_in"))
    return accounts.join(good, "id", "left").select(
        F.col("id").alias("account_id"),
        (F.col("balance") + F.coalesce(F.col("_in"), F.lit(0))).cast("decimal(19,4)")
        .alias("balance"))


LEDGER_DEPOSITS_SQL = """
SELECT a.id AS account_id, CAST(a.balance + coalesce(d.total, 0) AS DECIMAL(19,4)) AS balance
FROM accounts a LEFT JOIN (
  SELECT account_id, sum(amount) AS total
  FROM (SELECT DISTINCT seq, account_id, amount FROM account_requests WHERE kind = 'deposit')
  WHERE amount > 0 GROUP BY account_id) d ON d.account_id = a.id
"""


def ledger_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply only withdrawals, in arrival order per account; a refused request
    does not stop later smaller ones."""
    return engine.final_balances(tables.load(spark, tables_dir, "accounts"),
                                 run_ledger(spark, tables_dir, ("withdraw",), ()))


LEDGER_WITHDRAWALS_SQL = """
WITH RECURSIVE w AS (
  SELECT account_id, amount,
         row_number() OVER (PARTITION BY account_id ORDER BY seq) AS rn
  FROM (SELECT DISTINCT seq, account_id, amount FROM account_requests WHERE kind = 'withdraw')
  WHERE account_id IN (SELECT id FROM accounts WHERE balance IS NOT NULL) AND amount > 0),
run AS (
  SELECT a.id AS account_id, CAST(0 AS BIGINT) AS rn, CAST(a.balance AS DECIMAL(38,4)) AS bal
  FROM accounts a WHERE a.balance IS NOT NULL AND a.id IN (SELECT account_id FROM w)
  UNION ALL
  SELECT r.account_id, w.rn,
         CAST(CASE WHEN r.bal - w.amount >= 0 THEN r.bal - w.amount ELSE r.bal END AS DECIMAL(38,4))
  FROM run r JOIN w ON w.account_id = r.account_id AND w.rn = r.rn + 1)
SELECT a.id AS account_id, CAST(coalesce(f.bal, a.balance) AS DECIMAL(19,4)) AS balance
FROM accounts a LEFT JOIN (SELECT account_id, arg_max(bal, rn) AS bal FROM run GROUP BY account_id) f
  ON f.account_id = a.id
"""


def ledger_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply only transfers in arrival order, both legs or neither."""
    return engine.final_balances(tables.load(spark, tables_dir, "accounts"),
                                 run_ledger(spark, tables_dir, ("transfer",), ()))


def monthly_account_statements(spark: SparkSession, tables_dir: str, run: engine.LedgerRun | None = None
                               ) -> DataFrame:
    """Per account and month with a balance change: opening balance, number of changes,
    money in, money out and closing balance.

    Requests are accepted in arrival order, but count in the month (UTC) of their own
    time, so that a late one changes the statement of the month it belongs to. Balances
    between months can therefore be negative.
    """
    run = run or run_ledger(spark, tables_dir)
    moved, zero = engine.signed_amount(), F.lit(0)
    month = F.trunc(dates.utc_wall(F.col("ts")), "month")
    months = (run.verdicts.where("ok").select(F.col("account").alias("account_id"), month.alias("month"), moved.alias("moved"))
              .groupBy("account_id", "month").agg(
                  F.count("*").alias("changes"),
                  F.sum(F.greatest("moved", zero)).alias("money_in"), F.sum(F.greatest(-F.col("moved"), zero)).alias("money_out")))
    # An account has a row per month here, so its window stays small however busy it is.
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    accounts = tables.load(spark, tables_dir, "accounts").select(F.col("id").alias("account_id"), "balance")
    change = F.col("money_in") - F.col("money_out")
    closing = F.col("balance") + F.sum(change).over(so_far)
    amounts = {"money_in": F.col("money_in"), "money_out": F.col("money_out"),
               "opening_balance": closing - change, "closing_balance": closing}
    return months.join(accounts, "account_id").select(
        "account_id", "month", "changes", *(c.cast("decimal(29,4)").alias(n) for n, c in amounts.items()))
