"""Table definition operators. Every row in this module is made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.operators import changes, ids
from tablewright.sources import catalog, schemas


def test_namespace_table_lifecycle(spark, scratch):
    catalog.use_namespace(spark, "tw_people", os.path.join(scratch, "ns"))
    people = catalog.create_table(spark, "people", schemas.TOWNS)
    assert people.count() == 0 and people.schema == schemas.TOWNS
    grown = catalog.insert_values(people, [(1, "Ålby"), (2, None)])
    stored = catalog.create_table_as(grown, "people_copy")
    assert stored.count() == 2
    assert catalog.truncate_table(spark, "people_copy").count() == 0
    catalog.drop_table(spark, "people_copy")
    catalog.drop_table(spark, "people")
    assert not spark.catalog.tableExists("people")
    spark.catalog.setCurrentDatabase("default")


def test_insert_by_partial_column_list_takes_defaults(spark):
    accounts = spark.createDataFrame([], schemas.ACCOUNTS)
    out = catalog.insert_values(accounts, [(7, 3), (8, 4)], columns=["account_holder_id", "id"],
                                defaults={"balance": Decimal("0")})
    rows = sorted(out.collect())
    assert rows == [(3, 7, Decimal("0.0000")), (4, 8, Decimal("0.0000"))]
    explicit = catalog.insert_values(accounts, [(1, 1, None)])
    assert explicit.first().balance is None


def test_insert_select_matches_by_position(spark):
    towns = spark.createDataFrame([(1, "A")], schemas.TOWNS)
    source = spark.createDataFrame([("9", "B")], "x string, y string")
    out = catalog.insert_select(towns, source)
    assert sorted(out.collect()) == [(1, "A"), (9, "B")]


def test_modify_column_refuses_nulls_unless_defaulted(spark):
    df = spark.createDataFrame([(1, None), (2, Decimal("5"))], "id bigint, balance decimal(19,4)")
    with pytest.raises(ValueError):
        changes.modify_column(df, "balance", nullable=False)
    filled = changes.modify_column(df, "balance", nullable=False, default=0)
    assert sorted(r.balance for r in filled.collect()) == [Decimal("0.0000"), Decimal("5.0000")]


def test_fill_defaults_keeps_explicit_nulls(spark):
    rows = spark.createDataFrame([(1, None)], "id bigint, balance decimal(19,4)")
    out = changes.fill_defaults(rows, {"id": "bigint", "account_holder_id": "bigint",
                                       "balance": "decimal(19,4)"}, {"account_holder_id": 0})
    assert out.first() == (1, 0, None)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_ids_do_not_depend_on_partitioning(spark, partitions):
    rows = [(f"t{i % 7}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "txt string, k bigint").repartition(partitions)
    out = ids.number_rows(df, [F.col("txt").asc(), F.col("k").asc()], "n", start=11,
                          num_partitions=partitions)
    got = [(r.txt, r.k, r.n) for r in out.orderBy("n").collect()]
    want = [(t, k, i + 11) for i, (t, k) in enumerate(sorted(rows))]
    assert got == want


def test_safe_modulo(spark):
    df = spark.createDataFrame([(7, 0), (7, 3)], "a int, b int")
    assert [r[0] for r in df.select(changes.safe_modulo(F.col("a"), F.col("b"))).collect()] == [None, 1]


def test_touch_stamps_only_real_changes(spark):
    stamp = F.lit(dt.datetime(2020, 10, 18, tzinfo=dt.timezone.utc))
    df = spark.createDataFrame([(1, 1), (1, 2), (None, None)], "o int, n int")
    got = [r[0] for r in df.select(changes.touch_on_update(F.col("o"), F.col("n"), stamp)).collect()]
    assert got[0] is None and got[1] is not None and got[2] is None


def test_drop_and_truncate_leave_other_tables_alone(spark, scratch):
    catalog.use_namespace(spark, "tw_others", os.path.join(scratch, "ns-others"))
    # A managed table made outside the library.
    spark.sql("CREATE TABLE foreign_rows (n INT) USING parquet")
    spark.sql("INSERT INTO foreign_rows VALUES (1), (2)")
    with pytest.raises(ValueError):
        catalog.truncate_table(spark, "foreign_rows")
    assert spark.table("foreign_rows").count() == 2
    with pytest.raises(ValueError):
        catalog.drop_table(spark, "foreign_rows")
    assert spark.catalog.tableExists("foreign_rows")
    spark.sql("DROP TABLE foreign_rows")
    spark.catalog.setCurrentDatabase("default")


def test_declared_table_takes_defaults_changes_and_truncation(spark, scratch):
    catalog.declare_table(spark, "tw_declared.people", ["id BIGINT NOT NULL", "seen DATE", "active BOOLEAN DEFAULT true"])
    catalog.insert_by_name(spark.range(2), "tw_declared.people")
    catalog.change_column(spark, "tw_declared.people", "seen", "TIMESTAMP DEFAULT TIMESTAMP '2024-01-01 00:00:00 UTC'")
    catalog.insert_by_name(spark.createDataFrame([(None, 7)], "active boolean, id long"), "tw_declared.people")
    rows = sorted(spark.table("tw_declared.people").selectExpr("id", "string(seen)", "active").collect())
    assert [tuple(r) for r in rows] == [(0, None, True), (1, None, True), (7, "2024-01-01 00:00:00", None)]
    files = spark.table("tw_declared.people").inputFiles()
    assert catalog.truncate_table(spark, "tw_declared.people").count() == 0
    assert all(os.path.exists(f.removeprefix("file://")) for f in files)
    catalog.insert_by_name(spark.range(1), "tw_declared.people")
    assert spark.table("tw_declared.people").where("active").count() == 1
