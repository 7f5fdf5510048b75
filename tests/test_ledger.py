import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.operators import ledger as engine
from tablewright.plans import ledger
from tablewright.sources import tables
from tests.ledger_model import apply_serially
from tests.oracle import assert_same, duckdb_connect

D = Decimal


def _model_inputs(path):
    accounts = {r["id"]: r["balance"] for r in pq.read_table(f"{path}/accounts.parquet").to_pylist()}
    requests = [(r["seq"], r["kind"], r["account_id"], r["to_account_id"], r["amount"])
                for r in pq.read_table(f"{path}/account_requests.parquet").to_pylist()]
    return accounts, requests


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    accounts, requests = _model_inputs(path)
    return path, accounts, requests


@pytest.mark.parametrize("block_size, serial_legs", [
    (engine.DEFAULT_BLOCK_SIZE, engine.DEFAULT_SERIAL_LEGS), (997, 0)])
def test_full_ledger_matches_serial_model(spark, dataset, block_size, serial_legs):
    path, accounts, requests = dataset
    balances, verdicts, log = apply_serially(accounts, requests)
    acc = tables.load(spark, path, "accounts")
    req = tables.load(spark, path, "account_requests")
    run = engine.apply_requests(acc, req, block_size=block_size, serial_legs=serial_legs)
    got_verdicts = {r.seq: r.accepted for r in run.requests.select("seq", "accepted").collect()}
    assert got_verdicts == verdicts
    got_balances = {r.account_id: r.balance for r in engine.final_balances(acc, run).collect()}
    assert got_balances == balances
    got_log = sorted((r.seq, r.role, r.account_id, r.old_sum, r.new_sum)
                     for r in engine.accepted_legs(run).collect())
    assert [(s, a, o, n) for s, _, a, o, n in got_log] == log


def test_transfers_conserve_money_and_match_model(spark, dataset):
    path, accounts, requests = dataset
    balances, _, _ = apply_serially(accounts, requests, kinds=("transfer",))
    got = {r.account_id: r.balance for r in ledger.ledger_transfers(spark, path).collect()}
    assert got == balances
    before = sum(v for v in accounts.values() if v is not None)
    assert sum(v for v in got.values() if v is not None) == before


def test_withdrawals_match_model(spark, dataset):
    path, accounts, requests = dataset
    balances, _, _ = apply_serially(accounts, requests, kinds=("withdraw",))
    got = {r.account_id: r.balance for r in ledger.ledger_withdrawals(spark, path).collect()}
    assert got == balances


@pytest.mark.parametrize("job", [ledger.ledger_deposits, ledger.ledger_withdrawals])
def test_sql_statements(spark, data_root, job):
    path = os.path.join(data_root, "sf0.01")
    assert_same(job(spark, path), duckdb_connect(path), getattr(ledger, job.__name__.upper() + "_SQL"))


def test_audit_log_numbering_and_notifications(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    accounts, requests = _model_inputs(path)
    _, _, log = apply_serially(accounts, requests)
    rows = ledger.ledger_audit_log(spark, path).orderBy("log_id").collect()
    assert [r.log_id for r in rows] == list(range(1, len(log) + 1))
    assert [(r.seq, r.account_id, r.old_sum, r.new_sum) for r in rows] == log
    stamps = {r["seq"]: r["ts"] for r in pq.read_table(f"{path}/account_requests.parquet").to_pylist()}
    want = [(i + 1, acc, f"Balance change for account: {acc}",
             f"On {stamps[seq].astimezone(dt.timezone.utc):%Y-%m-%d %H:%M:%S} your balance was "
             f"changed from {old:.4f} to {new:.4f}.")
            for i, (seq, acc, old, new) in enumerate(log)]
    notes = ledger.ledger_notifications(spark, path).orderBy("id").collect()
    assert [(r.id, r.recipient, r.subject, r.body) for r in notes] == want


def test_small_invented_requests(spark):
    # Invented accounts and requests covering each rule of the ledger.
    accounts = spark.createDataFrame(
        [(1, 10, D("100.0000")), (2, 10, D("0.0000")), (3, 11, None), (4, 12, D("5.0000"))],
        "id bigint, account_holder_id bigint, balance decimal(19,4)")
    rows = [
        (1, "withdraw", 1, None, D("60")),     # ok: 40 left
        (2, "withdraw", 1, None, D("50")),     # refused: would go below 0
        (3, "withdraw", 1, None, D("40")),     # ok: a refusal does not stop later ones
        (4, "transfer", 4, 2, D("2.5")),       # ok: 5 >= 2 * 2.5
        (5, "transfer", 4, 2, D("1.5")),       # refused: 2.5 < 3
        (6, "deposit", 3, None, D("10")),      # refused: NULL balance
        (7, "deposit", 9, None, D("10")),      # refused: unknown account
        (8, "deposit", 2, None, None),         # refused: NULL amount
        (9, "transfer", 2, 2, D("1")),         # refused: same account
        (10, "deposit", 1, None, D("-1")),     # refused: not above 0
        (10, "deposit", 1, None, D("-1")),     # a copy of request 10
        (11, "deposit", 1, None, D("0.0001")),  # ok
        (12, "refund", 1, None, D("5")),       # refused: unknown kind
    ]
    requests = spark.createDataFrame(
        rows, "seq bigint, kind string, account_id bigint, to_account_id bigint, amount decimal(19,4)")
    run = engine.apply_requests(accounts, requests, block_size=2)
    verdicts = {r.seq: r.accepted for r in run.requests.collect()}
    assert verdicts == {1: True, 2: False, 3: True, 4: True, 5: False, 6: False, 7: False,
                        8: False, 9: False, 10: False, 11: True, 12: False}
    final = {r.account_id: r.balance for r in engine.final_balances(accounts, run).collect()}
    assert final == {1: D("0.0001"), 2: D("2.5000"), 3: None, 4: D("2.5000")}


def test_multi_block_ledger_at_larger_scale(spark, data_root):
    # Blocks of 50,000 arrival numbers split busy accounts over several blocks
    # and make adaptive execution re-plan the joins before each fold.
    path = os.path.join(data_root, "sf0.1")
    accounts, requests = _model_inputs(path)
    balances, verdicts, _ = apply_serially(accounts, requests)
    acc = tables.load(spark, path, "accounts")
    run = engine.apply_requests(acc, tables.load(spark, path, "account_requests"),
                                block_size=50_000, serial_legs=500)
    assert {r.seq: r.accepted for r in run.requests.select("seq", "accepted").collect()} == verdicts
    assert {r.account_id: r.balance for r in engine.final_balances(acc, run).collect()} == balances


def test_only_open_legs_go_on(spark, sf01):
    # Bounds settle almost all requests before a single one is walked through.
    _, legs = engine._legs(engine.distinct_requests(tables.load(spark, sf01, "account_requests")),
                           tables.load(spark, sf01, "accounts"), engine.KINDS, 1 << 20)
    bounded = engine._settle_by_bounds(legs)
    settled = bounded.where("ok is not null").select("seq", "ok")
    left = engine._still_open(bounded.drop("ok"), settled)
    assert left.join(settled, "seq", "left_semi").isEmpty()
    assert 0 < left.count() < legs.count() / 2


def test_long_chains_through_a_busy_account_take_few_rounds(spark):
    # Invented transfers: account 1 is always nearly empty and pays on what it is paid,
    # so that each verdict hangs on the one before.
    accounts = {1: D(0), **{i: D(4) for i in range(2, 62)}}
    rows = []
    for i in range(2, 61):
        rows += [(2 * i, "transfer", i, 1, D(2 + i % 3)), (2 * i + 1, "transfer", 1, i + 1, D(1))]
    balances, verdicts, _ = apply_serially(accounts, rows)
    acc = spark.createDataFrame(list(accounts.items()), "id bigint, balance decimal(19,4)")
    run = engine.apply_requests(acc, spark.createDataFrame(
        rows, "seq bigint, kind string, account_id bigint, to_account_id bigint, amount decimal(19,4)"),
        serial_legs=20)
    assert {r.seq: r.accepted for r in run.requests.collect()} == verdicts
    assert {r.account_id: r.balance for r in engine.final_balances(acc, run).collect()} == balances
    assert run.rounds <= 5


def test_chain_longer_than_a_slice_takes_few_rounds(spark):
    # Invented transfers: each account can pay on only once the one before it has paid.
    accounts = {1: D(2), **{i: D(1) for i in range(2, 20)}}
    rows = [(i, "transfer", i, i + 1, D(1)) for i in range(1, 19)]
    balances, _, _ = apply_serially(accounts, rows)
    acc = spark.createDataFrame(list(accounts.items()), "id bigint, balance decimal(19,4)")
    run = engine.apply_requests(acc, spark.createDataFrame(
        rows, "seq bigint, kind string, account_id bigint, to_account_id bigint, amount decimal(19,4)"),
        serial_legs=10)
    assert run.rounds <= 5
    assert {r.account_id: r.balance for r in engine.final_balances(acc, run).collect()} == balances


def test_no_valid_requests_leaves_balances(spark):
    # Invented accounts; every request is refused before any balance is read.
    accounts = spark.createDataFrame([(1, 1, D("5.0000")), (2, 1, None)],
                                     "id bigint, account_holder_id bigint, balance decimal(19,4)")
    requests = spark.createDataFrame(
        [(1, "deposit", 9, None, D("1")), (2, "withdraw", 1, None, None)],
        "seq bigint, kind string, account_id bigint, to_account_id bigint, amount decimal(19,4)")
    run = engine.apply_requests(accounts, requests)
    assert {r.seq: r.accepted for r in run.requests.collect()} == {1: False, 2: False}
    assert {r.account_id: r.balance for r in engine.final_balances(accounts, run).collect()} == \
        {1: D("5.0000"), 2: None}
    assert engine.accepted_legs(run).count() == 0


def test_log_holds_the_times_that_messages_name(spark, sf001, scratch):
    logs = os.path.join(scratch, "logs-with-times")
    messages = ledger.ledger_notifications(spark, sf001, logs_dir=logs)
    log = spark.read.parquet(logs)
    assert log.where("ts is null").isEmpty() and log.count() == messages.count() > 0


@pytest.mark.parametrize("kinds", [engine.KINDS, ("withdraw",)])
def test_requests_are_written_once(spark, sf001, monkeypatch, kinds):
    written, write = [], engine.cut_lineage
    monkeypatch.setattr(engine, "cut_lineage", lambda rows, name: written.append(write(rows, name)) or written[-1])
    ledger.run_ledger(spark, sf001, kinds)
    asked = tables.load(spark, sf001, "account_requests").where(F.col("kind").isin(*kinds)).distinct().count()
    assert sum(table.count() > 0.9 * asked for table in written) == 1


def test_statements_take_months_from_the_legs(spark, sf001):
    files = ledger.monthly_account_statements(spark, sf001).inputFiles()
    assert files and not any("requests" in file for file in files)


def test_tasks_get_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(engine, "ROWS_PER_TASK", 100)
    assert engine.spread(spark.range(500), 500, "id").rdd.getNumPartitions() == 5
