"""Serial model of the ledger: apply requests one at a time, in arrival order.

Used only by tests, as the brute-force statement of what the Spark ledger must
return.
"""

from __future__ import annotations

from decimal import Decimal


def apply_serially(accounts: dict[int, Decimal | None], requests: list[tuple],
                   kinds=("deposit", "withdraw", "transfer")):
    """``accounts`` maps id -> balance; ``requests`` holds (seq, kind,
    account_id, to_account_id, amount) rows, copies allowed. Returns (final
    balances, verdicts by seq, log rows (seq, account, old, new) in order)."""
    balances = dict(accounts)
    verdicts, log = {}, []
    seen = {}
    for row in requests:
        seen.setdefault(row[0], row)
    for seq in sorted(seen):
        _, kind, acc, to, amount = seen[seq]
        ok = False
        if kind in kinds and amount is not None and amount > 0:
            if kind == "deposit":
                if acc in balances and balances[acc] is not None:
                    ok = True
                    log.append((seq, acc, balances[acc], balances[acc] + amount))
                    balances[acc] += amount
            elif kind == "withdraw":
                if acc in balances and balances[acc] is not None and balances[acc] - amount >= 0:
                    ok = True
                    log.append((seq, acc, balances[acc], balances[acc] - amount))
                    balances[acc] -= amount
            elif kind == "transfer":
                if (acc in balances and to in balances and acc != to
                        and balances[acc] is not None and balances[to] is not None
                        and balances[acc] >= 2 * amount):
                    ok = True
                    log.append((seq, acc, balances[acc], balances[acc] - amount))
                    balances[acc] -= amount
                    log.append((seq, to, balances[to], balances[to] + amount))
                    balances[to] += amount
        verdicts[seq] = ok
    return balances, verdicts, log
