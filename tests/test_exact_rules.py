"""Hand-written cases at the edges of the rules: large means, near ties, scripts
with syllable blocks, logs that grow, and long chains of transfers."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pyarrow.parquet as pq

from tablewright.functions import text
from tablewright.operators import grouping, ledger
from tablewright.plans import ledger as jobs
from tablewright.sources.schemas import ACCOUNT_REQUESTS, ACCOUNTS
from tests.ledger_model import apply_serially
from tests.test_stream_properties import _arrow


def test_means_of_large_amounts_and_near_ties(spark):
    rows = spark.createDataFrame([(1, Decimal(10) ** 11), (1, Decimal(10) ** 11), (2, Decimal(-1)),
                                  (2, Decimal(0)), (2, Decimal(0)), (3, None)],
                                 "team int, pay decimal(19,4)")
    means = {r["team"]: r["m"] for r in grouping.group_means(rows, "team", "pay", "m").collect()}
    assert means == {1: Decimal(10) ** 11, 2: Decimal("-0.33333333"), 3: None}
    close = spark.range(30_000).selectExpr(
        "1 AS team", "CAST(IF(id = 0, 99.9999, 100) AS DECIMAL(19,4)) AS pay")
    assert grouping.above_group_mean(close, "team", "pay").count() == 29_999


def test_one_text_rule_for_columns_and_parameters(spark):
    names = spark.createDataFrame([("한국",), ("Śara",), ("Śara",), ("sora",)], "name string")

    def found(condition):
        return [r["name"] for r in names.where(condition).collect()]

    for rule in (text.equals_folded, text.starts_with_folded, text.contains_folded):
        assert found(rule("name", "한국")) == ["한국"]
        assert found(rule("name", "SÁRA")) == ["Śara", "Śara"]
    assert found(text.starts_with_folded("name", "sa")) == ["Śara", "Śara"]
    assert found(text.word_comprised("name", "국한")) == ["한국"]


def _tables(scratch, accounts, requests):
    folder = os.path.join(scratch, "edge-" + uuid.uuid4().hex[:8])
    os.makedirs(os.path.join(folder, "account_requests.parquet"))
    pq.write_table(_arrow(ACCOUNTS, [(i, i, b) for i, b in accounts.items()]),
                   os.path.join(folder, "accounts.parquet"))
    _add(folder, requests)
    return folder


def _add(folder, requests):
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    pq.write_table(_arrow(ACCOUNT_REQUESTS, [(*r, day) for r in requests]),
                   os.path.join(folder, "account_requests.parquet", uuid.uuid4().hex + ".parquet"))


def test_log_and_messages_grow_without_repeats(spark, scratch):
    # Invented accounts and requests.
    folder = _tables(scratch, {1: Decimal(5), 2: Decimal(0)},
                     [(1, "deposit", 1, None, Decimal(5)), (2, "transfer", 1, 2, Decimal(3))])
    logs, mails = os.path.join(folder, "logs"), os.path.join(folder, "mails")
    assert jobs.ledger_audit_log(spark, folder, logs).count() == 3
    _add(folder, [(3, "withdraw", 2, None, Decimal(1)), (4, "withdraw", 2, None, Decimal(9))])
    for _ in range(2):
        log = jobs.ledger_audit_log(spark, folder, logs).orderBy("log_id").collect()
        assert [(r["log_id"], r["seq"], r["account_id"]) for r in log] == \
            [(1, 1, 1), (2, 2, 1), (3, 2, 2), (4, 3, 2)]
        assert jobs.ledger_notifications(spark, folder, mails, logs).count() == 4


def test_chain_of_dependent_transfers(spark):
    # Each account can only pay on if the one before it could, and the first can't.
    accounts = {i: Decimal(1) for i in range(1, 16)}
    requests = [(i, "transfer", i, i + 1, Decimal(1)) for i in range(1, 15)]
    run = ledger.apply_requests(
        spark.createDataFrame(list(accounts.items()), "id long, balance decimal(19,4)"),
        spark.createDataFrame(requests, "seq long, kind string, account_id long, "
                                        "to_account_id long, amount decimal(19,4)"), serial_legs=0)
    _, want, _ = apply_serially(accounts, requests)
    assert {r["seq"]: r["accepted"] for r in run.requests.collect()} == want
    assert run.rounds > 10
