"""Streaming jobs run to completion over the tables as they stand.

Each job streams a table (every file available now), keeps its progress in a
folder under the session's checkpoint folder (or ``out_dir``) and returns the
result as a batch DataFrame. Running a job again with the same ``out_dir``
resumes from the saved progress and processes only new files. The balance, audit
and notification reports can share one ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import work_path
from tablewright.sources import tables
from tablewright.streaming import ledger_stream, likes_stream


def ledger_stream_balances(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running balances from streamed deposit and withdraw requests."""
    out = out_dir or work_path(spark, "balance_stream")
    ledger_stream.run_balance_stream(spark, tables_dir, out, max_files_per_trigger)
    accounts = tables.load(spark, tables_dir, "accounts")
    return ledger_stream.balances_from_changes(accounts, ledger_stream.read_changes(spark, out))


LEDGER_STREAM_BALANCES_SQL = """
WITH RECURSIVE m AS (
  SELECT account_id, kind, amount, row_number() OVER (PARTITION BY account_id ORDER BY seq) AS rn
  FROM (SELECT DISTINCT seq, kind, account_id, amount FROM account_requests
        WHERE kind IN ('deposit', 'withdraw'))
  WHERE account_id IN (SELECT id FROM accounts WHERE balance IS NOT NULL) AND amount > 0),
run AS (
  SELECT a.id AS account_id, CAST(0 AS BIGINT) AS rn, CAST(a.balance AS DECIMAL(38,4)) AS bal
  FROM accounts a WHERE a.balance IS NOT NULL AND a.id IN (SELECT account_id FROM m)
  UNION ALL
  SELECT r.account_id, m.rn, CAST(CASE WHEN m.kind = 'deposit' THEN r.bal + m.amount
                                       WHEN r.bal - m.amount >= 0 THEN r.bal - m.amount
                                       ELSE r.bal END AS DECIMAL(38,4))
  FROM run r JOIN m ON m.account_id = r.account_id AND m.rn = r.rn + 1)
SELECT a.id AS account_id, CAST(coalesce(f.bal, a.balance) AS DECIMAL(19,4)) AS balance
FROM accounts a LEFT JOIN (SELECT account_id, arg_max(bal, rn) AS bal FROM run GROUP BY account_id) f
  ON f.account_id = a.id
"""


def ledger_stream_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Audit rows appended as deposit and withdraw requests stream in."""
    out = out_dir or work_path(spark, "balance_stream")
    ledger_stream.run_balance_stream(spark, tables_dir, out, max_files_per_trigger)
    return ledger_stream.audit_from_changes(ledger_stream.read_changes(spark, out))


def ledger_stream_notifications(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Notification messages appended as deposit and withdraw requests stream
    in, one per accepted request (id is its seq); nothing is sent."""
    out = out_dir or work_path(spark, "balance_stream")
    ledger_stream.run_balance_stream(spark, tables_dir, out, max_files_per_trigger)
    return ledger_stream.read_notifications(spark, out)


def photo_likes_stream_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running like counts per photo from streamed likes."""
    out = out_dir or work_path(spark, "likes_stream")
    likes_stream.run_like_counts(spark, tables_dir, out, max_files_per_trigger)
    return likes_stream.current_counts(spark, out)


PHOTO_LIKES_STREAM_COUNTS_SQL = """
SELECT photo_id, count(*) AS likes_count FROM (SELECT DISTINCT id, photo_id FROM photo_likes)
WHERE photo_id IS NOT NULL GROUP BY photo_id
"""
