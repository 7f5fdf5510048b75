from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.operators import ledger as engine
from tests.ledger_model import apply_serially

ACCOUNT_IDS = [1, 2, 3, 4]
amounts = st.one_of(st.none(), st.integers(min_value=-2, max_value=60).map(lambda v: Decimal(v)))
requests = st.lists(
    st.tuples(st.sampled_from(["deposit", "withdraw", "transfer", "refund"]),
              st.sampled_from(ACCOUNT_IDS + [9, None]),
              st.sampled_from(ACCOUNT_IDS + [9, None]), amounts),
    min_size=1, max_size=40)
balances = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=80).map(Decimal)),
                    min_size=len(ACCOUNT_IDS), max_size=len(ACCOUNT_IDS))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(requests=requests, opening=balances, block_size=st.sampled_from([1, 3, 1 << 20]),
       repeat=st.integers(min_value=0, max_value=5), serial_legs=st.sampled_from([0, 5, 1000]))
def test_ledger_equals_serial_model(spark, requests, opening, block_size, repeat, serial_legs):
    # Invented accounts and requests; some rows are sent twice.
    rows = [(seq + 1, kind, acc, to if kind == "transfer" else None, amount)
            for seq, (kind, acc, to, amount) in enumerate(requests)]
    if repeat and rows:
        rows = rows + rows[::repeat]
    accounts = dict(zip(ACCOUNT_IDS, opening))
    want_balances, want_verdicts, want_log = apply_serially(accounts, rows)
    acc_df = spark.createDataFrame([(i, 100 + i, b) for i, b in accounts.items()],
                                   "id bigint, account_holder_id bigint, balance decimal(19,4)")
    req_df = spark.createDataFrame(
        rows, "seq bigint, kind string, account_id bigint, to_account_id bigint, amount decimal(19,4)")
    run = engine.apply_requests(acc_df, req_df, block_size=block_size, serial_legs=serial_legs)
    assert {r.seq: r.accepted for r in run.requests.collect()} == want_verdicts
    got = {r.account_id: r.balance for r in engine.final_balances(acc_df, run).collect()}
    assert got == want_balances
    legs = sorted((r.seq, r.role, r.account_id, r.old_sum, r.new_sum)
                  for r in engine.accepted_legs(run).collect())
    assert [(s, a, o, n) for s, _, a, o, n in legs] == want_log


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(requests=requests, opening=balances)
def test_transfers_conserve_money(spark, requests, opening):
    # Invented transfers only.
    rows = [(seq + 1, "transfer", acc, to, amount)
            for seq, (_, acc, to, amount) in enumerate(requests)]
    accounts = dict(zip(ACCOUNT_IDS, opening))
    acc_df = spark.createDataFrame([(i, 1, b) for i, b in accounts.items()],
                                   "id bigint, account_holder_id bigint, balance decimal(19,4)")
    req_df = spark.createDataFrame(
        rows, "seq bigint, kind string, account_id bigint, to_account_id bigint, amount decimal(19,4)")
    run = engine.apply_requests(acc_df, req_df, block_size=2)
    got = [r.balance for r in engine.final_balances(acc_df, run).collect()]
    assert sum(b for b in got if b is not None) == sum(b for b in opening if b is not None)
    assert all(b is None or b >= 0 for b in got)
