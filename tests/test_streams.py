import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright.plans import streams
from tests.ledger_model import apply_serially
from tests.oracle import assert_same, duckdb_connect


def _split_table(src_dir, dst_dir, name, key, parts, resend_every=0):
    """Write table ``name`` of ``src_dir`` as ``parts`` files in ``dst_dir``,
    ordered by ``key`` (arrival order). With ``resend_every``, every n-th row of
    a part is delivered again in the next part, as a client resending it."""
    table = pq.read_table(f"{src_dir}/{name}.parquet").sort_by(key)
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    files, carry = [], None
    for i in range(parts):
        part = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if carry is not None:
            part = pa.concat_tables([carry, part])
        carry = part.take(list(range(0, part.num_rows, resend_every))) if resend_every else None
        files.append((os.path.join(folder, f"part-{i:03d}.parquet"), part))
    return files


def _copy(src_dir, dst_dir, name):
    pq.write_table(pq.read_table(f"{src_dir}/{name}.parquet"), f"{dst_dir}/{name}.parquet")


def test_stream_balances_single_pass_matches_serial_model(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    accounts = {r["id"]: r["balance"] for r in pq.read_table(f"{path}/accounts.parquet").to_pylist()}
    requests = [(r["seq"], r["kind"], r["account_id"], r["to_account_id"], r["amount"])
                for r in pq.read_table(f"{path}/account_requests.parquet").to_pylist()]
    want, _, log = apply_serially(accounts, requests, kinds=("deposit", "withdraw"))
    got = {r.account_id: r.balance for r in streams.ledger_stream_balances(spark, path).collect()}
    assert got == want
    audit = streams.ledger_stream_audit(spark, path).collect()
    assert sorted((r.seq, r.account_id, r.old_sum, r.new_sum) for r in audit) == log
    assert sorted(r.log_id for r in audit) == list(range(1, len(log) + 1))
    assert_same(streams.ledger_stream_balances(spark, path), duckdb_connect(path),
                streams.LEDGER_STREAM_BALANCES_SQL)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stream_balances_survive_restarts_and_resends(spark, data_root, scratch, dataset):
    path = os.path.join(data_root, dataset)
    work = os.path.join(scratch, f"balance-restarts-{dataset}")
    tables_dir = os.path.join(work, "tables")
    os.makedirs(tables_dir)
    _copy(path, tables_dir, "accounts")
    files = _split_table(path, tables_dir, "account_requests", "seq", parts=6, resend_every=7)
    out = os.path.join(work, "out")
    accounts = {r["id"]: r["balance"] for r in pq.read_table(f"{path}/accounts.parquet").to_pylist()}
    requests = [(r["seq"], r["kind"], r["account_id"], r["to_account_id"], r["amount"])
                for r in pq.read_table(f"{path}/account_requests.parquet").to_pylist()]
    want, _, _ = apply_serially(accounts, requests, kinds=("deposit", "withdraw"))
    for first, last in [(0, 2), (2, 3), (3, 6)]:
        for file_path, part in files[first:last]:
            pq.write_table(part, file_path)
        got = streams.ledger_stream_balances(spark, tables_dir, out_dir=out, max_files_per_trigger=1)
    assert {r.account_id: r.balance for r in got.collect()} == want


def test_like_counts_survive_restarts_and_resends(spark, data_root, scratch):
    path = os.path.join(data_root, "odd")
    work = os.path.join(scratch, "likes-restarts")
    tables_dir = os.path.join(work, "tables")
    os.makedirs(tables_dir)
    files = _split_table(path, tables_dir, "photo_likes", "id", parts=5, resend_every=3)
    out = os.path.join(work, "out")
    for first, last in [(0, 1), (1, 4), (4, 5)]:
        for file_path, part in files[first:last]:
            pq.write_table(part, file_path)
        got = streams.photo_likes_stream_counts(spark, tables_dir, out_dir=out,
                                                max_files_per_trigger=2)
    assert_same(got, duckdb_connect(path), streams.PHOTO_LIKES_STREAM_COUNTS_SQL)


def test_stream_notifications_match_serial_model(spark, data_root):
    import datetime as dt
    path = os.path.join(data_root, "sf0.01")
    accounts = {r["id"]: r["balance"] for r in pq.read_table(f"{path}/accounts.parquet").to_pylist()}
    raw = pq.read_table(f"{path}/account_requests.parquet").to_pylist()
    requests = [(r["seq"], r["kind"], r["account_id"], r["to_account_id"], r["amount"]) for r in raw]
    stamps = {r["seq"]: r["ts"] for r in raw}
    _, _, log = apply_serially(accounts, requests, kinds=("deposit", "withdraw"))
    want = sorted((seq, acc, f"Balance change for account: {acc}",
                   f"On {stamps[seq].astimezone(dt.timezone.utc):%Y-%m-%d %H:%M:%S} your balance "
                   f"was changed from {old:.4f} to {new:.4f}.") for seq, acc, old, new in log)
    got = sorted(tuple(r) for r in streams.ledger_stream_notifications(spark, path).collect())
    assert got == want
