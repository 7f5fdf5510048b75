"""Jobs on the retail and user tables: hand-written rows, and SQL over whole tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tablewright.plans import retail, users
from tests.oracle import assert_same, duckdb_connect
from tests.test_users_and_stores import _rows, _write

DAY = dt.datetime(2020, 2, 3)


def _product(i, price, stores, day=DAY, **more):
    return {"id": i, "name": f"p{i}", "price": Decimal(price), "store_ids": stores, "picture_url": "u",
            "picture_added_on": day, **more}


def _person(i, store, salary, year=2000, manager=None):
    return {"id": i, "first_name": "A", "last_name": "B", "store_id": store, "salary": Decimal(salary),
            "hire_date": dt.date(year, 1, 1), "manager_id": manager}


def _store(i, name, address="0 A", town=1):
    return {"id": i, "name": name, "address": address, "town_id": town, "rating": 1.0}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (retail.retail_store_summary, retail.RETAIL_STORE_SUMMARY_SQL),
    (retail.reprice_by_address, retail.REPRICE_BY_ADDRESS_SQL),
    (retail.store_reorganisation, retail.STORE_REORGANISATION_SQL),
    (retail.retail_schema_build, retail.RETAIL_SCHEMA_BUILD_SQL),
    (users.users_table_create_and_fill, users.USERS_TABLE_CREATE_AND_FILL_SQL),
    (users.user_address_changes, users.USER_ADDRESS_CHANGES_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), duckdb_connect(path), sql)


def test_store_summary(spark, tmp_path):
    folder = _write(
        spark, tmp_path, towns=[{"town_id": 1, "name": "Ålby"}],
        stores=[_store(1, "abc"), _store(2, "né", town=9), _store(3, "cheap"), _store(4, "empty")],
        products=[_product(1, "11", [1, 1, 2, 99]), _product(2, "12.5", [1], dt.datetime(2020, 3, 11)),
                  _product(3, "10.00", [3]), _product(4, "5", [])],
        store_employees=[_person(1, 1, "1"), _person(2, 1, "1"), _person(3, 1, "1")])
    assert _rows(retail.retail_store_summary(spark, folder)) == [
        (1, "cba", "ÅLBY-0 A", 6, Decimal("11"), 6, "11th-Mar-2020", 3, 2),
        (2, "én", None, 0, Decimal("11"), 1, "3rd-Feb-2020", 0, 1)]


def test_reprice_by_address(spark, tmp_path):
    folder = _write(spark, tmp_path, stores=[_store(1, "a", "07 Läntern"), _store(2, "b", "07 lantern"), _store(3, "c", "7 X")],
                    products=[_product(1, "1", [1, 2, 2]), _product(2, "1", [3]), _product(3, "1", [])])

    def prices(address):
        return {r["id"]: int(r["price"]) for r in retail.reprice_by_address(spark, folder, address).collect()}

    assert prices("07 LANTERN") == {1: 101, 2: 1, 3: 1}
    assert prices("7 x") == {1: 1, 2: 201, 3: 1}
    assert prices("07 lantern ") == {1: 1, 2: 1, 3: 1}


def test_store_reorganisation(spark, tmp_path):
    staff = [_person(1, 1, "6400", 2004), _person(2, 1, "6500", 2004), _person(3, 2, "9000", 2010),
             _person(4, 1, "6000", manager=1), _person(5, 1, "9000"), _person(6, 77, "10", 2010)]
    folder = _write(spark, tmp_path / "a", stores=[_store(1, "x"), _store(2, "Marigold"), _store(3, "tin lántern")],
                    products=[_product(1, "1.01", []), _product(2, "1.02", [1, 1, 3]), _product(3, "9", [99])],
                    store_employees=staff)
    # 6400 becomes 5900 and stays; 6500 becomes 6000 and goes, as does the managed 6000.
    assert _rows(retail.store_reorganisation(spark, folder, out_dir=str(tmp_path / "next"))) == [
        (1, "x", 2, Decimal("14900"), 2, Decimal("1.02")), (2, "Marigold", 1, Decimal("9000"), 0, None),
        (3, "tin lántern", 0, Decimal("0"), 1, Decimal("1.02"))]
    written = spark.read.parquet(str(tmp_path / "next" / "store_employees"))
    assert {(r["id"], r["manager_id"], int(r["salary"])) for r in written.collect()} == {
        (1, 3, 5900), (3, None, 9000), (5, None, 9000), (6, 3, -490)}
    assert [r["staff"] for r in retail.store_reorganisation(spark, folder, ("x", "nowhere")).orderBy("store_id").collect()] \
        == [3, 1, 0]
    twice = _write(spark, tmp_path / "b", stores=[_store(1, "Marigold"), _store(2, "marigold")], products=[],
                   store_employees=staff)
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        retail.store_reorganisation(spark, twice)


def test_accounts_are_accepted_or_refused(spark, tmp_path):
    # Made-up users; of equal names the first that is valid counts.
    rows = [(1, "Ann", "x" * 27), (2, "ann", "ok"), (3, "ÁNN", "ok"), (4, "n" * 31, "ok"), (5, "é" * 30, "x" * 26),
            (6, " ann", "ok"), (7, None, "ok")]
    folder = _write(spark, tmp_path, users=[{"id": i, "username": u, "password": p} for i, u, p in rows])
    for _ in range(2):
        accepted = users.users_table_create_and_fill(spark, folder, namespace="tw_users")
        assert [r["id"] for r in accepted.orderBy("id").collect()] == [2, 5, 6]
        assert {str(r[0]) for r in accepted.selectExpr("string(last_login_time)").collect()} == {"2024-01-01 00:00:00"}
        refused = {r["id"]: r["rule"] for r in spark.table("tw_users.refused_users").collect()}
        assert refused == {1: "password at most 26 characters", 3: "username unique",
                           4: "username at most 30 characters", 7: "username required"}


def test_user_address_changes(spark, tmp_path):
    # Made-up users. The row added for user 9 gets the id 9, a multiple of 3, and goes again.
    folder = _write(spark, tmp_path, users=[
        {"id": 9, "username": "u9", "password": "p9", "ip": "10.0", "gender": "m", "age": 40,
         "addresses": [(1, "a", "t", "brazil"), (3, "a", "t", "x")]},
        {"id": 5, "username": "u5", "password": "p5", "ip": "Þ", "gender": "M", "age": 50, "addresses": []},
        {"id": 7, "username": "u7", "password": "p7", "ip": "b", "gender": "F", "age": 60,
         "addresses": [(6, "a", "t", "Peru"), (7, "a", "t", " Peru")]}])
    assert _rows(users.user_address_changes(spark, folder)) == [
        (1, "a", "t", "Blocked", 9), (7, "a", "t", " Peru", 7), (8, "u5", "p5", "Þ", 50)]


def test_retail_tables_keep_their_ids(spark, tmp_path):
    folder = _write(spark, tmp_path, stores=[_store(1, "s", "b", None), _store(2, "s", "b", None), _store(3, "s", "B")],
                    products=[_product(1, "1", [1, 2, 2, 50]), _product(2, "1", [3]), _product(3, "1", [], None)])
    for _ in range(2):
        sold = retail.retail_schema_build(spark, folder, "tw_retail")
        assert _rows(sold) == [(1, 1, 2, 2), (1, 2, 2, 2), (2, 3, 2, 1)]
        assert _rows(spark.table("tw_retail.refused_links")) == [(1, 50)]
        assert spark.table("tw_retail.products").count() == 3 and not spark.catalog.tableExists("tw_retail.links")
