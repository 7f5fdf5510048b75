"""The account ledger: deposit, withdraw and transfer requests applied in order.

Semantics
---------
Requests carry an arrival number ``seq``; copies of a request (same ``seq``)
count once. Requests apply one at a time in ascending ``seq``, starting from the
accounts' balances. A request is accepted only if every account it changes is
on file with a non-NULL balance and its amount is non-NULL and above 0, and:

* a withdrawal leaves the balance at 0 or more;
* a transfer names two different accounts and its source holds at least twice
  the amount before the debit (the funds test runs after the debit).

A rejected request changes nothing, so each verdict depends on every earlier
accepted request, across accounts, through transfers.

Parallel evaluation
-------------------
Each request becomes one or two *legs*: a decision leg on the account it debits
or credits, and for a transfer a credit leg on the destination. An account's opening
balance is a deposit before all others, without a ``seq``. The legs of an account
with more than ``block_size`` of them are dealt to *blocks* of ``block_size`` consecutive
arrival numbers, so no task has to hold a busy account whole. Copies of a request meet
in the same block, so the shuffle that brings an account's legs together also removes them.

Deposits are accepted as they are. All other verdicts come from bounds: an account
holds the least if every earlier open debit is accepted and no open credit, and the
most if it is the other way round. A request that fits the least is accepted, and one
that exceeds the most is refused.

1. Sums over windows give both bounds for all legs at once. They settle every
   request on an account that never comes near a refusal.
2. The legs still open carry the balance that settled legs left them, and only they
   go on. A round walks each block in ``seq`` order, so that a verdict narrows the
   bounds of the next one at once; what stays open waits for a transfer from another
   account.
3. Once no more than ``serial_legs`` are open, one task applies them in order. If more
   are open and a round settles less than half of them, the verdicts hang on each other
   in a long chain, as those of a busy account that is always nearly empty. The legs are
   then cut into slices of about ``serial_legs`` consecutive ones, applied slice after
   slice. Each hands an account's balance on to the next slice that names the account.

So the open legs at least halve from round to round, and the work grows with the number
of requests, whatever the chains. Balances stay exact ``Decimal`` values.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tablewright.functions import dates
from tablewright.session import cut_lineage, work_path

KINDS = ("deposit", "withdraw", "transfer")
DEPOSIT, WITHDRAW, TRANSFER = 0, 1, 2
DECISION, CREDIT = 0, 1
MONEY = DecimalType(19, 4)
DEFAULT_BLOCK_SIZE = 1 << 18
DEFAULT_LEGS_PER_BUCKET = 200_000
DEFAULT_SERIAL_LEGS = 200_000
ROWS_PER_TASK = 1 << 18
VERDICT = "seq long, ok boolean"
# What a slice tells: verdicts, and for later slices what it added to a balance.
TOLD = "seq long, ok boolean, account long, moved decimal(38,4), slice int"
VERDICTS = -1
# The block of an account that isn't split, and that of a split account's opening balance.
WHOLE = -(1 << 62)
OPENING = WHOLE + 1


@dataclass
class LedgerRun:
    """Result of applying requests: ``requests`` has one row per distinct seq
    with ``accepted``, ``received`` the same rows without it; ``legs`` has one row
    per account change of an accepted or candidate request with exact
    ``before``/``after`` balances, ``verdicts`` the same rows without these;
    ``size`` is about how many legs there are, and ``rounds`` how often verdicts
    were sought."""
    requests: DataFrame
    received: DataFrame
    legs: DataFrame
    verdicts: DataFrame
    size: int
    rounds: int


def deal(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to so many tasks that each sorts a bounded number."""
    return rows.repartition(-(-count // ROWS_PER_TASK), *keys) if count > ROWS_PER_TASK else rows.repartition(*keys)


def spread(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows`` dealt like that if they are many; few rows are left to Spark."""
    return deal(rows, count, *keys) if count > ROWS_PER_TASK else rows


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``. Rows sharing a seq are identical copies of one
    request, so a distinct over all columns gives the same rows as deduplicating on
    seq, without the sort-based ``first()`` aggregate that string columns force."""
    return deal(requests, requests.count(), "seq").distinct()


def _legs(requests: DataFrame, accounts: DataFrame, kinds: Sequence[str], block_size: int,
          carried: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Judge what can be judged without balances, and explode the well-formed
    requests into legs, after the opening balances. Copies of requests stay.
    Returns (well-formed requests, legs)."""
    opening = accounts.where(F.col("balance").isNotNull())
    kind = F.col("kind")
    code = F.when(kind == "deposit", DEPOSIT).when(kind == "withdraw", WITHDRAW).otherwise(TRANSFER)
    transfer = F.col("kind_code") == TRANSFER
    asked = requests.where(kind.isin(list(kinds)) & (F.col("amount") > 0) & F.col("account_id").isNotNull()).select(
        "seq", code.alias("kind_code"), "account_id", F.when(kind == "transfer", F.col("to_account_id")).alias(
            "to_account_id"), "amount", *carried).where(~transfer | (F.col("account_id") != F.col("to_account_id")))

    # Accounts that need care are few as a rule: those not on file, and busy ones.
    named = asked.select(F.explode(F.array("account_id", "to_account_id")).alias("account"))
    named = named.where("account is not null").groupBy("account").count()
    special = cut_lineage(named.join(opening.select(F.col("id").alias("account"), F.lit(True).alias("on_file")),
                                     "account", "left")
                          .where(F.col("on_file").isNull() | (F.col("count") > block_size)), "ledger_accounts")
    unknown, good = special.where("on_file is null"), asked
    for account in ("account_id", "to_account_id"):
        good = good.join(unknown.select(F.col("account").alias(account)), account, "left_anti")

    def leg(account: str, role: int) -> Column:
        return F.struct(F.col(account).alias("account"), F.lit(role).alias("role"))

    decision, credit = leg("account_id", DECISION), leg("to_account_id", CREDIT)
    legs = good.select("seq", "kind_code", "amount", *carried, F.explode(
        F.when(transfer, F.array(decision, credit)).otherwise(F.array(decision))).alias("leg"))
    first = opening.select(F.col("id").alias("account"), F.lit(DECISION).alias("role"), F.lit(DEPOSIT).alias(
        "kind_code"), F.col("balance").alias("amount"))
    legs = legs.select("leg.*", "seq", "kind_code", "amount", *carried).unionByName(first, allowMissingColumns=True)
    busy = special.where("on_file").select("account", F.lit(True).alias("busy"))
    place = F.coalesce(F.floor(F.col("seq") / F.lit(block_size)).cast("long"), F.lit(OPENING))
    return good, legs.join(F.broadcast(busy), "account", "left").select(
        "account", F.when(F.col("busy"), place).otherwise(WHOLE).alias("block"),
        "seq", "role", "kind_code", "amount", *carried)


def signed_amount(amount: str = "amount") -> Column:
    """What a leg adds to its account's balance, if it is accepted."""
    credit = (F.col("role") == CREDIT) | (F.col("kind_code") == DEPOSIT)
    return F.when(credit, F.col(amount)).otherwise(-F.col(amount))


def _block_starts(legs: DataFrame, amounts: dict[str, Column]) -> DataFrame:
    """Per block of a split account, the sum of each amount over the account's earlier
    blocks. Blocks are as many as ``block_size`` legs fit into the table, at most."""
    blocks = (legs.where(F.col("block") != WHOLE).groupBy("account", "block")
              .agg(*[F.sum(a).alias(n) for n, a in amounts.items()]))
    earlier = Window.partitionBy("account").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    return blocks.select("account", "block", *[
        F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_start") for n in amounts])


def _sums_before(legs: DataFrame, amounts: dict[str, Column], count: int = 0) -> DataFrame:
    """``legs`` with the sum of each amount over the account's earlier legs."""
    earlier = Window.partitionBy("account", "block").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1)
    sums = spread(legs, count, "account", "block").select(*legs.columns, *[
        F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"{n}_here") for n, a in amounts.items()])
    return sums.join(F.broadcast(_block_starts(legs, amounts)), ["account", "block"], "left").select(
        *legs.columns, *[(F.col(f"{n}_here") + F.coalesce(F.col(f"{n}_start"), F.lit(0))).alias(n)
                         for n in amounts])


def _open_amounts() -> dict[str, Column]:
    """What an open leg can take from its account at most, and add to it."""
    credit, none = F.col("role") == CREDIT, F.lit(0)
    return {"least": F.when(credit, none).otherwise(-F.col("amount")),
            "most": F.when(credit, F.col("amount")).otherwise(none)}


def _settle_by_bounds(legs: DataFrame, count: int = 0) -> DataFrame:
    """Each leg once, with the verdict (``ok``) where the request is a deposit or the
    bounds of the balance tell it, else with the balance that deposits leave (``base``)."""
    deposit = F.col("kind_code") == DEPOSIT
    amounts = {n: F.when(~deposit, a) for n, a in _open_amounts().items()}
    # Copies stand next to each other once the legs are sorted for the sums.
    copy = F.row_number().over(Window.partitionBy("account", "block", "seq").orderBy("role"))
    once = deal(legs, count, "account", "block").withColumn("copy", copy).where("copy = 1").drop("copy")
    bounded = _sums_before(once, {"base": F.when(deposit, F.col("amount")), **amounts})
    base = F.col("base")
    need = F.col("amount") * F.when(F.col("kind_code") == TRANSFER, 2).otherwise(1)
    ok = (F.when(F.col("role") == CREDIT, F.lit(None).cast("boolean")).when(deposit, True)
          .when(base + F.col("least") >= need, True).when(base + F.col("most") < need, False))
    return bounded.select(*legs.columns, ok.alias("ok"), base).withColumn(
        "base", F.when(F.col("ok").isNull(), base))


def _with_verdicts(bounded: DataFrame, count: int, later: DataFrame | None = None) -> DataFrame:
    """``bounded`` with the verdicts of transfers on their credit legs too, and with the
    ``later`` ones. Only legs that don't hold their own verdict look for it."""
    verdicts = bounded.where((F.col("kind_code") == TRANSFER) & F.col("ok").isNotNull()).select("seq", "ok")
    verdicts = verdicts.unionByName(later) if later else verdicts
    told = spread(bounded.where(F.col("ok").isNull()).drop("ok"), count, "seq").join(
        verdicts.hint("shuffle_hash"), "seq", "left")
    return bounded.where(F.col("ok").isNotNull()).unionByName(told)


def _moved() -> Column:
    """What an accepted leg adds to the ``base`` of later ones, which holds all deposits already."""
    return F.when(F.col("ok") & (F.col("kind_code") != DEPOSIT), signed_amount())


def _open_legs(told: DataFrame, count: int = 0) -> DataFrame:
    """The legs without a verdict, each with the balance that accepted ones leave it."""
    moved = _sums_before(told, {"moved": _moved()}, count).where(F.col("ok").isNull())
    return moved.withColumn("base", (F.col("base") + F.col("moved")).cast("decimal(38,4)")).drop("ok", "moved")


def _still_open(legs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The legs that ``verdicts`` leave open, with the balance that accepted ones leave them."""
    return _open_legs(legs.join(verdicts, "seq", "left"))


def _walk_blocks(legs: pd.DataFrame) -> pd.DataFrame:
    """Verdicts that whole blocks of open legs give, each walked in order."""
    block, settled = None, []
    columns = ["account", "block", "seq", "role", "kind_code", "amount", "base",
               "least_start", "most_start"]
    for account, number, seq, role, kind, amount, base, least_start, most_start in (
            legs.sort_values(["account", "block", "seq"])[columns].itertuples(index=False, name=None)):
        if (account, number) != block:
            block, least, most = (account, number), least_start, most_start
        if role == CREDIT:
            most += amount
            continue
        need = 2 * amount if kind == TRANSFER else amount
        if base + most < need:
            settled.append((seq, False))
            continue
        if base + least >= need:
            settled.append((seq, True))
            most -= amount
        least -= amount
    return pd.DataFrame(settled, columns=["seq", "ok"])


def _settle_by_blocks(legs: DataFrame, buckets: int) -> DataFrame:
    """Verdicts of one round over open legs; many blocks share a task."""
    starts = _block_starts(legs, _open_amounts())
    return (legs.join(F.broadcast(starts), ["account", "block"], "left")
            .fillna(0, ["least_start", "most_start"])
            .groupBy(F.pmod(F.xxhash64("account", "block"), F.lit(buckets)).alias("bucket"))
            .applyInPandas(_walk_blocks, VERDICT))


def _settle_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Verdicts of open legs that arrive in order, a transfer's credit after its debit;
    then what each account named again in a later slice has gained in this one."""
    moved, later, ok = defaultdict(Decimal), {}, False
    columns = ["account", "seq", "role", "kind_code", "amount", "base", "carried", "later"]
    for legs in batches:
        settled = []
        for account, seq, role, kind, amount, base, carried, then in legs[columns].itertuples(
                index=False, name=None):
            if account not in moved:
                moved[account] = carried
                if then != VERDICTS:
                    later[account] = then
            if role == DECISION:
                ok = base + moved[account] >= (2 * amount if kind == TRANSFER else amount)
                settled.append((seq, ok, None, None, VERDICTS))
            if ok:
                moved[account] += amount if role == CREDIT else -amount
        yield pd.DataFrame(settled, columns=["seq", "ok", "account", "moved", "slice"])
    if later:
        yield pd.DataFrame([(None, None, account, moved[account], then) for account, then in later.items()],
                           columns=["seq", "ok", "account", "moved", "slice"])


def _settle_by_slices(legs: DataFrame, slices: int) -> DataFrame:
    """Verdicts of all open legs, applied in order, one slice after the other."""
    spark, path = legs.sparkSession, work_path(legs.sparkSession, "ledger_slices")
    ranged = legs if slices == 1 else legs.repartitionByRange(slices, "seq")
    ranged = cut_lineage(ranged.withColumn("slice", F.spark_partition_id() if slices > 1 else F.lit(0)),
                         "ledger_ranges")
    # An account has a row per slice here, however busy it is.
    following = F.lead("slice").over(Window.partitionBy("account").orderBy("slice"))
    stays = ranged.select("account", "slice").distinct().select(
        "account", "slice", F.coalesce(following, F.lit(VERDICTS)).alias("later"))
    ranged.join(stays, ["account", "slice"]).repartition(slices, "slice").write.partitionBy("slice").parquet(
        f"{path}/legs")
    told = f"{path}/told"
    for number in range(slices):
        part = spark.read.parquet(f"{path}/legs").where(F.col("slice") == number).drop("slice")
        if number:
            carried = spark.read.schema(TOLD).parquet(told).where(F.col("slice") == number)
            part = part.join(carried.select("account", F.col("moved").alias("carried")), "account", "left")
        else:
            part = part.withColumn("carried", F.lit(None).cast("decimal(38,4)"))
        (part.fillna(0, ["carried"]).repartition(1).sortWithinPartitions("seq", "role")
         .mapInPandas(_settle_in_order, TOLD).write.mode("append").partitionBy("slice").parquet(told))
    return spark.read.schema(TOLD).parquet(told).where(F.col("slice") == VERDICTS).select("seq", "ok")


def apply_requests(accounts: DataFrame, requests: DataFrame, kinds: Sequence[str] = KINDS,
                   block_size: int = DEFAULT_BLOCK_SIZE, legs_per_bucket: int = DEFAULT_LEGS_PER_BUCKET,
                   serial_legs: int = DEFAULT_SERIAL_LEGS, carried: Sequence[str] = ()) -> LedgerRun:
    """Apply ``requests`` (seq, kind, account_id, to_account_id, amount, ...) of
    the given ``kinds`` to ``accounts`` (id, balance) in ascending seq.

    ``serial_legs`` is about how many open legs one task applies in order; the result is
    the same at every value. With 0, rounds alone settle all requests, at most as many as
    the longest chain of requests that change each other's verdict. Legs and verdicts hold
    the columns ``carried`` of their requests too.
    """
    spark = accounts.sparkSession
    asked = requests.where(F.col("kind").isin(list(kinds)))
    count = accounts.count() + asked.count() + asked.where(F.col("kind") == "transfer").count()
    _, legs = _legs(requests, accounts, kinds, block_size, carried)
    bounded = cut_lineage(_settle_by_bounds(legs, count), "ledger_bounds")
    told = _with_verdicts(bounded.where(F.col("kind_code") != DEPOSIT).drop(*carried), count)
    left = cut_lineage(_open_legs(told, count), "ledger_open")
    path, rounds, before, later = work_path(spark, "ledger_verdicts"), 1, None, None
    while n_open := left.count():
        # Rounds go on while each settles half of the open legs.
        in_order = serial_legs and (n_open <= serial_legs or (before and 2 * n_open > before))
        if in_order:
            found = _settle_by_slices(left, -(-n_open // serial_legs))
        else:
            buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                          -(-n_open // legs_per_bucket))
            found = _settle_by_blocks(left, buckets)
        found.write.parquet(f"{path}/round={rounds}")
        later = spark.read.schema(VERDICT).parquet(path).select("seq", "ok")
        rounds += 1
        if in_order:
            break
        settled = spark.read.schema(VERDICT).parquet(f"{path}/round={rounds - 1}")
        left, before = cut_lineage(_still_open(left, settled), "ledger_open"), n_open
    judged = _with_verdicts(bounded.drop("base"), count, later)
    verdicts = judged.where(F.col("seq").isNotNull())
    balance = F.col("balance").cast(MONEY)
    after = F.when(F.col("ok"), balance + signed_amount()).otherwise(balance).cast(MONEY)
    changes = _sums_before(judged, {"balance": F.when(F.col("ok"), signed_amount())}, count).where(
        F.col("seq").isNotNull()).select("account", "seq", "role", "kind_code", "amount", *carried, "ok",
                                         balance.alias("before"), after.alias("after"))
    accepted = verdicts.where(F.col("ok") & (F.col("role") == DECISION)).select("seq", F.lit(True).alias("accepted"))
    received = distinct_requests(requests)
    decided = received.join(accepted, "seq", "left").fillna(False, ["accepted"])
    return LedgerRun(requests=decided, received=received, legs=changes, verdicts=verdicts, size=count, rounds=rounds)


def final_balances(accounts: DataFrame, run: LedgerRun) -> DataFrame:
    """Every account's balance after the accepted legs (NULL balances stay
    NULL; untouched accounts keep theirs). Accepted amounts are summed per
    account with partial aggregation, so a busy account is no bottleneck."""
    moved = (run.verdicts.where("ok").groupBy(F.col("account").alias("id"))
             .agg(F.sum(signed_amount()).alias("_moved")))
    return (accounts.join(moved, "id", "left")
            .select(F.col("id").alias("account_id"),
                    (F.col("balance") + F.coalesce(F.col("_moved"), F.lit(0))).cast(MONEY)
                    .alias("balance")))


def accepted_legs(run: LedgerRun) -> DataFrame:
    """(account_id, seq, role, old_sum, new_sum) and carried columns of every accepted leg;
    a transfer's source leg (role 0) precedes its destination leg (role 1)."""
    columns = {"account": "account_id", "before": "old_sum", "after": "new_sum"}
    return run.legs.where("ok").drop("kind_code", "amount", "ok").withColumnsRenamed(columns)


def notification_messages(changes: DataFrame, id_col: str = "log_id") -> DataFrame:
    """The message an email trigger writes for each balance change (``changes``
    carries ``id_col``, account_id, old_sum, new_sum and the request's ``ts``):
    recipient, subject, and a body with the request time in UTC and both
    balances printed with four decimal places. Nothing is sent."""
    when = dates.wall_format(dates.utc_wall(F.col("ts")))
    body = F.concat(F.lit("On "), when, F.lit(" your balance was changed from "),
                    F.col("old_sum").cast("string"), F.lit(" to "),
                    F.col("new_sum").cast("string"), F.lit("."))
    return changes.select(
        F.col(id_col).alias("id"), F.col("account_id").alias("recipient"),
        F.concat(F.lit("Balance change for account: "), F.col("account_id").cast("string"))
        .alias("subject"),
        body.alias("body"))
