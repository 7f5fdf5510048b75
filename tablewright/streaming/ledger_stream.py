"""Running account balances from a stream of deposit and withdraw requests.

Requests arrive as new files of the requests table, in any split and order, and
some arrive twice. Each micro-batch keeps the requests that are new. A late one
can change the verdict of every later request of its account, so the accounts
named in the batch are settled again from their earliest new ``seq`` on, starting
from the balance before it; the batch ledger does that, in blocks of limited size.

Every judged request gives a row (seq, account_id, old_sum, new_sum, ts,
accepted) with the number of its micro-batch. Readers take the newest row of each
request, so a verdict that has changed replaces the earlier one. All output goes
to ``batch_id=<n>`` folders with overwrite, and a batch reads only folders of
batches before it: replayed after a failure, it writes the same again.

Transfers touch two accounts and are left to the batch ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import ids
from tablewright.operators.ledger import (apply_requests, distinct_requests, notification_messages,
                                         spread)
from tablewright.session import cut_lineage, path_exists
from tablewright.sources import tables

KINDS = ("deposit", "withdraw")
REQUEST_SCHEMA = ("seq long, kind string, account_id long, amount decimal(19,4), ts timestamp, "
                  "batch_id long")
CHANGE_SCHEMA = ("seq long, account_id long, old_sum decimal(19,4), new_sum decimal(19,4), "
                 "ts timestamp, accepted boolean, batch_id long")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What earlier batches wrote; empty before the first."""
    return (spark.read.schema(schema).parquet(path) if path_exists(spark, path)
            else spark.createDataFrame([], schema))


def _newest(changes: DataFrame) -> DataFrame:
    """The last verdict of each request, if it was accepted."""
    columns = [c for c in changes.columns if c != "seq"]
    newest = spread(changes, changes.count(), "seq").groupBy("seq").agg(F.max_by(F.struct(*columns), "batch_id").alias("c"))
    return newest.select("seq", "c.*").where("accepted")


def _settle(accounts: DataFrame, out_dir: str):
    """Keep a micro-batch's new requests and settle the accounts that they name."""
    def settle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = F.col("batch_id") < batch_id
        known = _read(spark, f"{out_dir}/requests", REQUEST_SCHEMA).where(earlier).drop("batch_id")
        (distinct_requests(batch).join(known.select("seq"), "seq", "left_anti")
         .write.mode("overwrite").parquet(f"{out_dir}/requests/batch_id={batch_id}"))
        fresh = spark.read.parquet(f"{out_dir}/requests/batch_id={batch_id}")

        # Looked up by hash, so that no task sorts the requests of a busy account.
        since = fresh.groupBy("account_id").agg(F.min("seq").alias("since")).hint("shuffle_hash")
        changes = _newest(_read(spark, f"{out_dir}/changes", CHANGE_SCHEMA).where(earlier))
        before = (changes.join(since, "account_id").where("seq < since")
                  .groupBy("account_id").agg(F.max_by("new_sum", "seq").alias("reached")))
        opening = cut_lineage(accounts.join(since, accounts["id"] == since["account_id"])
                              .join(before, "account_id", "left")
                              .select("id", F.coalesce("reached", "balance").alias("balance")), "stream_accounts")
        later = cut_lineage(known.join(since, "account_id").where("seq >= since").drop("since"), "stream_requests")
        again = later.unionByName(fresh.select(*known.columns)).withColumn(
            "to_account_id", F.lit(None).cast("long"))
        run = apply_requests(opening, again, KINDS, carried=("ts",))
        (run.legs.select("seq", F.col("account").alias("account_id"), F.col("before").alias("old_sum"),
                         F.col("after").alias("new_sum"), "ts", F.col("ok").alias("accepted"))
         .write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}"))
    return settle


def run_balance_stream(spark: SparkSession, tables_dir: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Process every request file available now, resuming from the progress
    saved under ``out_dir``; verdicts land in ``out_dir/changes``."""
    accounts = tables.load(spark, tables_dir, "accounts").select("id", "balance")
    requests = tables.stream(spark, tables_dir, "account_requests", max_files_per_trigger)
    moves = requests.where(F.col("kind").isin(*KINDS)).select(
        "seq", "kind", "account_id", "amount", "ts")
    query = (moves.writeStream.foreachBatch(_settle(accounts, out_dir))
             .option("checkpointLocation", f"{out_dir}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The balance change of each accepted request, as the last batch left it."""
    changes = _newest(_read(spark, f"{out_dir}/changes", CHANGE_SCHEMA))
    return changes.select("seq", "account_id", "old_sum", "new_sum", "ts")


def read_notifications(spark: SparkSession, out_dir: str) -> DataFrame:
    """The notification message of each accepted request (id is its seq)."""
    return notification_messages(read_changes(spark, out_dir), "seq")


def balances_from_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Every account's balance after its last change (untouched and NULL
    balances stay as they are). The last change per account is one
    ``max_by`` aggregate."""
    last = changes.groupBy(F.col("account_id").alias("id")).agg(
        F.max_by("new_sum", "seq").alias("_last"))
    return accounts.join(last, "id", "left").select(
        F.col("id").alias("account_id"),
        F.coalesce(F.col("_last"), F.col("balance")).cast("decimal(19,4)").alias("balance"))


def audit_from_changes(changes: DataFrame) -> DataFrame:
    """Audit rows of the streamed changes, with log ids 1, 2, 3 ... by seq."""
    numbered = ids.number_rows(changes, [F.col("seq").asc()], "log_id")
    return numbered.select("log_id", "seq", "account_id", "old_sum", "new_sum")
