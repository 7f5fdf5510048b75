import datetime as dt
import os
import uuid
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.plans import streams
from tablewright.sources.schemas import ACCOUNT_REQUESTS, ACCOUNTS
from tests.ledger_model import apply_serially

ACCOUNT_IDS = [1, 2, 3]
requests = st.lists(
    st.tuples(st.sampled_from(["deposit", "withdraw", "transfer"]),
              st.sampled_from(ACCOUNT_IDS + [7]),
              st.one_of(st.none(), st.integers(min_value=-1, max_value=40).map(Decimal))),
    min_size=1, max_size=30)


def _arrow(schema, rows):
    fields = []
    for f in schema.fields:
        name = f.dataType.simpleString()
        if name.startswith("decimal"):
            fields.append(pa.field(f.name, pa.decimal128(19, 4)))
        elif name == "timestamp":
            fields.append(pa.field(f.name, pa.timestamp("us", tz="UTC")))
        elif name == "string":
            fields.append(pa.field(f.name, pa.string()))
        else:
            fields.append(pa.field(f.name, pa.int64()))
    return pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], pa.schema(fields))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(reqs=requests, parts=st.integers(min_value=1, max_value=4),
       resend=st.integers(min_value=0, max_value=3),
       opening=st.lists(st.one_of(st.none(), st.integers(0, 50).map(Decimal)),
                        min_size=3, max_size=3), order=st.randoms())
def test_stream_balances_in_any_split(spark, scratch, reqs, parts, resend, opening, order):
    # Invented accounts and requests, delivered in any order over several
    # files, with some rows sent again in the next file.
    work = os.path.join(scratch, "stream-prop-" + uuid.uuid4().hex[:8])
    folder = os.path.join(work, "tables", "account_requests.parquet")
    os.makedirs(folder)
    accounts = dict(zip(ACCOUNT_IDS, opening))
    pq.write_table(_arrow(ACCOUNTS, [(i, 100 + i, b) for i, b in accounts.items()]),
                   os.path.join(work, "tables", "accounts.parquet"))
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, kind, acc, None, amount, t0 + dt.timedelta(minutes=i))
            for i, (kind, acc, amount) in enumerate(reqs)]
    want, _, _ = apply_serially(accounts, [r[:5] for r in rows], kinds=("deposit", "withdraw"))
    order.shuffle(rows)
    bounds = [len(rows) * k // parts for k in range(parts + 1)]
    out = os.path.join(work, "out")
    carry = []
    for k in range(parts):
        chunk = carry + rows[bounds[k]:bounds[k + 1]]
        carry = chunk[::resend] if resend else []
        if chunk:
            pq.write_table(_arrow(ACCOUNT_REQUESTS, chunk), os.path.join(folder, f"part-{k}.parquet"))
        got = streams.ledger_stream_balances(spark, os.path.join(work, "tables"), out_dir=out,
                                             max_files_per_trigger=1)
    assert {r.account_id: r.balance for r in got.collect()} == want


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(likes=st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(1, 5)),
                      min_size=1, max_size=40),
       parts=st.integers(min_value=1, max_value=3), resend=st.integers(min_value=0, max_value=2))
def test_like_counts_in_any_split_with_resends(spark, scratch, likes, parts, resend):
    # Invented likes, delivered over several files, some sent twice.
    from tablewright.sources.schemas import PHOTO_LIKES
    work = os.path.join(scratch, "likes-prop-" + uuid.uuid4().hex[:8])
    folder = os.path.join(work, "tables", "photo_likes.parquet")
    os.makedirs(folder)
    rows = [(i + 1, photo, user) for i, (photo, user) in enumerate(likes)]
    want = {}
    for _, photo, _ in rows:
        if photo is not None:
            want[photo] = want.get(photo, 0) + 1
    bounds = [len(rows) * k // parts for k in range(parts + 1)]
    out = os.path.join(work, "out")
    carry = []
    for k in range(parts):
        chunk = carry + rows[bounds[k]:bounds[k + 1]]
        carry = chunk[::resend] if resend else []
        if chunk:
            pq.write_table(_arrow(PHOTO_LIKES, chunk), os.path.join(folder, f"part-{k}.parquet"))
        got = streams.photo_likes_stream_counts(spark, os.path.join(work, "tables"), out_dir=out,
                                                max_files_per_trigger=1)
    assert {r.photo_id: r.likes_count for r in got.collect()} == want
