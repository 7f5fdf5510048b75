"""Monthly statements and savings goals on made-up accounts."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import functions as F

from tablewright.functions import sql
from tablewright.plans import ledger
from tests.ledger_model import apply_serially
from tests.test_users_and_stores import _write


def test_statements_follow_the_time_of_requests(spark, tmp_path):
    moves = [("deposit", 1, None, 50, 3), ("withdraw", 1, None, 120, 1), ("transfer", 1, 2, 10, 2),
             ("transfer", 2, 1, 90, 2), ("deposit", 2, None, 5, 3), ("withdraw", 1, None, 999, 3),
             ("deposit", 3, None, 5, 1), ("transfer", 2, 1, 8, 1)]
    requests = [(seq, kind, a, b, Decimal(n), dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc))
                for seq, (kind, a, b, n, month) in enumerate(moves, 1)]
    opening = {1: Decimal(100), 2: Decimal(20), 3: None, 4: Decimal(7)}
    folder = _write(spark, tmp_path, accounts=[{"id": i, "balance": b} for i, b in opening.items()],
                    account_requests=[dict(zip(("seq", "kind", "account_id", "to_account_id", "amount", "ts"), r))
                                      for r in requests + requests[:2]])
    final, _, log = apply_serially(opening, [r[:5] for r in requests])
    months = {r[0]: r[5].date() for r in requests}
    expected, balance = [], dict(opening)
    for account, month in sorted({(a, months[seq]) for seq, a, _, _ in log}):
        moved = [new - old for seq, a, old, new in log if (a, months[seq]) == (account, month)]
        before = balance[account]
        balance[account] += sum(moved)
        expected.append((account, month, len(moved), sum(m for m in moved if m > 0), -sum(m for m in moved if m < 0),
                         before, balance[account]))
    found = ledger.monthly_account_statements(spark, folder).orderBy("account_id", "month")
    assert [tuple(r) for r in found.collect()] == expected and balance == final
    # The withdrawal of January arrived after the deposit of March that covers it.
    assert expected[0][6] < 0


def test_statements_close_at_the_final_balances(spark, sf001):
    run = ledger.run_ledger(spark, sf001)
    last = ledger.monthly_account_statements(spark, sf001, run).groupBy("account_id").agg(
        F.max_by("closing_balance", "month").alias("closing"))
    final = ledger.ledger_apply_requests(spark, sf001, run=run)
    assert last.count() > 100 and last.join(final, "account_id").where("closing != balance").isEmpty()


def test_years_to_goal_are_exact():
    def plain(balance, goal, rate):
        if balance <= 0:
            return None
        years, have = 0, Fraction(balance)
        while have < goal:
            if rate <= 0:
                return None
            years, have = years + 1, have * (1 + Fraction(rate))
        return years

    cases = [(Decimal(b), Decimal(g), Decimal(r)) for b in ("-1", "0", "0.0001", "100", "121", "82644.6281", "99999.9999")
             for g in ("121", "100000", "161.051", "161.0511", "-5") for r in ("0.1", "0", "0.5", "0.07")]
    found = sql.years_to_goal(*(pd.Series(c, dtype=object) for c in zip(*cases)))
    assert [None if pd.isna(y) else int(y) for y in found] == [plain(*c) for c in cases]
