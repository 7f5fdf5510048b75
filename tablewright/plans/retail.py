"""Reports on retail stores, and changes to their products and staff."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import dates, text
from tablewright.operators import changes, grouping
from tablewright.operators.ids import number_rows
from tablewright.session import work_path
from tablewright.sources import catalog, tables


def _sold(products: DataFrame) -> DataFrame:
    """Each product once for every store that its list names."""
    return products.withColumn("store_id", F.explode(F.array_distinct("store_ids")))


def store_parking_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store with its address, its town if on file, and whether it has parking.
    A store that doesn't say has none."""
    towns = tables.load(spark, tables_dir, "towns").select("town_id", F.col("name").alias("town"))
    return (tables.load(spark, tables_dir, "stores").join(towns, "town_id", "left")
            .select(F.col("id").alias("store_id"), "name", "address", "town",
                    F.when(F.col("has_parking"), "Parking").otherwise("No parking").alias("parking")))


def retail_store_summary(spark: SparkSession, tables_dir: str, floor=Decimal(10)) -> DataFrame:
    """Stores whose cheapest product costs more than ``floor``: name in reverse, address
    with town, lowest price, newest picture, and product and staff counts, both as one
    joined query multiplies them and as they are.

    Products and staff are counted per store before they meet.
    """
    t = tables.load_many(spark, tables_dir, "stores", "towns", "products", "store_employees")
    goods = _sold(t["products"]).groupBy("store_id").agg(
        F.count("*").alias("products"), F.min("price").alias("min_price"),
        F.max("picture_added_on").alias("newest")).where(F.col("min_price") > F.lit(floor))
    stores = t["stores"].withColumnRenamed("id", "store_id").join(goods, "store_id")
    stores = grouping.child_counts(stores, "store_id", {"staff": (t["store_employees"], "store_id")})
    stores = stores.join(t["towns"].select("town_id", F.col("name").alias("town")), "town_id", "left")
    products_count, employees_count = grouping.fanout_counts(F.col("products"), F.col("staff"))
    return stores.select(
        "store_id", F.reverse("name").alias("reversed_name"),
        F.concat(F.upper("town"), F.lit("-"), "address").alias("full_address"),
        employees_count.alias("employees_count"), "min_price", products_count.alias("products_count"),
        dates.ordinal_date(F.col("newest")).alias("newest_pic"), "staff", "products")


RETAIL_STORE_SUMMARY_SQL = """
WITH p AS (SELECT id, price, picture_added_on, unnest(list_distinct(store_ids)) AS store_id FROM products),
g AS (SELECT store_id, count(*) AS n, min(price) AS low, max(picture_added_on) AS pic FROM p GROUP BY store_id),
e AS (SELECT store_id, count(*) AS n FROM store_employees GROUP BY store_id)
SELECT s.id AS store_id, reverse(s.name) AS reversed_name, upper(t.name) || '-' || s.address AS full_address,
  g.n * coalesce(e.n, 0) AS employees_count, g.low AS min_price, g.n * greatest(coalesce(e.n, 0), 1) AS products_count,
  day(pic) || CASE WHEN day(pic) IN (11, 12, 13) THEN 'th' WHEN day(pic) % 10 = 1 THEN 'st'
    WHEN day(pic) % 10 = 2 THEN 'nd' WHEN day(pic) % 10 = 3 THEN 'rd' ELSE 'th' END || strftime(pic, '-%b-%Y')
    AS newest_pic, coalesce(e.n, 0) AS staff, g.n AS products
FROM stores s JOIN g ON g.store_id = s.id LEFT JOIN e ON e.store_id = s.id LEFT JOIN towns t ON t.town_id = s.town_id
WHERE g.low > 10
"""


def reprice_by_address(spark: SparkSession, tables_dir: str, address_name: str = "07 Lantern Parade",
                       out_dir: str | None = None) -> DataFrame:
    """Write the next products table: products sold at a store with this address (the
    whole address, ignoring case and accents) cost 100 more if it starts with 0, else
    200 more, once however many such stores sell them."""
    products = tables.load(spark, tables_dir, "products")
    stores = tables.load(spark, tables_dir, "stores").where(text.equals_folded("address", address_name))
    chosen = _sold(products).join(stores.select(F.col("id").alias("store_id")), "store_id", "left_semi")
    raised = changes.raise_once_per_item(products, "id", "price", chosen,
                                         F.lit(Decimal(100 if address_name.startswith("0") else 200)))
    return tables.write(raised, out_dir or work_path(spark, "products")).drop("store_ids")


REPRICE_BY_ADDRESS_SQL = """
SELECT id, name, best_before,
  CAST(CASE WHEN list_has_any(store_ids, (SELECT coalesce(list(id), []) FROM stores
                                          WHERE strip_accents(lower(address)) = '07 lantern parade'))
            THEN price + 100 ELSE price END AS DECIMAL(10,2)) AS price, description, picture_url, picture_added_on
FROM products
"""


def _store_id(stores: DataFrame, name: str) -> Column:
    """Id of the store with a name, ignoring case and accents: NULL if none has it. The
    query fails if two have it."""
    return stores.where(text.equals_folded("name", name)).select("id").scalar()


def store_reorganisation(spark: SparkSession, tables_dir: str, names=("Marigold", "Tin Lantern"),
                         out_dir: str | None = None) -> DataFrame:
    """Staff, payroll, products and mean price per store after three changes, each made to
    what the last one left.

    Products in no store go to store 1. Employees hired after 2003 outside the named
    stores get manager 3 and 500 less pay; nobody does if a name has no store. Then
    employees with a manager and 6000 or more are removed. The next ``products`` and
    ``store_employees`` tables are written to ``out_dir``.
    """
    out = out_dir or work_path(spark, "stores")
    t = tables.load_many(spark, tables_dir, "stores", "products", "store_employees")
    placed = changes.update_where(t["products"], F.size("store_ids") == 0, {"store_ids": F.array(F.lit(1))})
    products = tables.write(placed, f"{out}/products")

    elsewhere = F.col("hire_date") >= F.lit(dt.date(2004, 1, 1))
    for name in names:
        elsewhere &= F.col("store_id") != _store_id(t["stores"], name)
    staff = changes.update_where(t["store_employees"], elsewhere,
                                 {"manager_id": F.lit(3), "salary": F.col("salary") - F.lit(Decimal(500))})
    staff = changes.delete_where(staff, F.col("manager_id").isNotNull() & (F.col("salary") >= 6000))
    staff = tables.write(staff, f"{out}/store_employees")

    stores = t["stores"].select(F.col("id").alias("store_id"), "name")
    paid = staff.groupBy("store_id").agg(F.count("*").alias("staff"), F.sum("salary").alias("payroll"))
    priced = grouping.outer_group_stats(
        stores, "store_id", _sold(products).select("store_id", F.col("id").alias("product_id")), "product_id",
        products.select(F.col("id").alias("product_id"), "price"), "price", "products", "mean_price")
    return priced.join(paid, "store_id", "left").select(
        "store_id", "name", F.coalesce("staff", F.lit(0)).alias("staff"),
        F.coalesce("payroll", F.lit(0)).cast("decimal(29,2)").alias("payroll"), "products", "mean_price")


STORE_REORGANISATION_SQL = """
WITH p AS (SELECT id, price, unnest(list_distinct(CASE WHEN len(store_ids) = 0 THEN [1] ELSE store_ids END)) AS s
           FROM products),
g AS (SELECT s, count(*) AS n, sum(price) AS total, count(price) AS priced FROM p GROUP BY s),
named AS (SELECT (SELECT id FROM stores WHERE strip_accents(lower(name)) = 'marigold') AS a,
                 (SELECT id FROM stores WHERE strip_accents(lower(name)) = 'tin lantern') AS b),
m AS (SELECT e.*, coalesce(year(hire_date) > 2003 AND store_id <> a AND store_id <> b, false) AS hit
      FROM store_employees e, named),
c AS (SELECT store_id, CASE WHEN hit THEN 3 ELSE manager_id END AS manager_id,
             CASE WHEN hit THEN salary - 500 ELSE salary END AS salary FROM m),
e AS (SELECT store_id, count(*) AS n, sum(salary) AS total FROM c
      WHERE NOT coalesce(manager_id IS NOT NULL AND salary >= 6000, false) GROUP BY store_id)
SELECT s.id AS store_id, s.name, coalesce(e.n, 0) AS staff, CAST(coalesce(e.total, 0) AS DECIMAL(29,2)) AS payroll,
  coalesce(g.n, 0) AS products,
  CASE WHEN g.priced > 0 THEN CAST(((2 * CAST(g.total * 100 AS HUGEINT) + g.priced) // (2 * g.priced)) * 0.01
                                   AS DECIMAL(14,2)) END AS mean_price
FROM stores s LEFT JOIN e ON e.store_id = s.id LEFT JOIN g ON g.s = s.id
"""


def retail_schema_build(spark: SparkSession, tables_dir: str, namespace: str = "retail") -> DataFrame:
    """Split the wide store and product tables into five related tables of a database,
    and return every product on sale with its picture and the store's address.

    Pictures and addresses get the ids 1, 2, 3 ... in the order of their values, so the
    same input gives the same ids. Links to stores not on file go to ``refused_links``.
    A rerun empties the tables and fills them again.
    """
    t = tables.load_many(spark, tables_dir, "stores", "products")
    links = ["product_id BIGINT", "store_id BIGINT"]
    declared = {
        "pictures": ["id BIGINT NOT NULL", "url STRING", "added_on TIMESTAMP_NTZ"],
        "addresses": ["id BIGINT NOT NULL", "name STRING", "town_id INT"],
        "products": ["id BIGINT NOT NULL", "name STRING", "best_before DATE", "price DECIMAL(10,2)",
                     "description STRING", "picture_id BIGINT"],
        "stores": ["id BIGINT NOT NULL", "name STRING", "rating FLOAT", "has_parking BOOLEAN", "address_id BIGINT"],
        "products_stores": links, "refused_links": links, "links": links}
    name = {table: f"{namespace}.{table}" for table in declared}
    for table, columns in declared.items():
        if spark.catalog.tableExists(name[table]):
            catalog.truncate_table(spark, name[table])
        else:
            catalog.declare_table(spark, name[table], columns)

    def fill(table: str, rows: DataFrame) -> DataFrame:
        catalog.insert_by_name(rows, name[table])
        return spark.table(name[table])

    def numbered(rows: DataFrame) -> DataFrame:
        return number_rows(rows.distinct(), [F.col(c).asc_nulls_first() for c in rows.columns], "id")

    pictures = fill("pictures", numbered(t["products"].select(
        F.col("picture_url").alias("url"), F.col("picture_added_on").alias("added_on"))))
    addresses = fill("addresses", numbered(t["stores"].select(F.col("address").alias("name"), "town_id")))
    wide, p = t["products"], pictures.select(F.col("id").alias("picture_id"), "url", "added_on")
    products = fill("products", wide.join(
        p, wide["picture_url"].eqNullSafe(p["url"]) & wide["picture_added_on"].eqNullSafe(p["added_on"]), "left")
        .select("id", "name", "best_before", "price", "description", "picture_id"))
    wide, a = t["stores"], addresses.select(F.col("id").alias("address_id"), F.col("name").alias("line"),
                                            F.col("town_id").alias("town"))
    stores = fill("stores", wide.join(
        a, wide["address"].eqNullSafe(a["line"]) & wide["town_id"].eqNullSafe(a["town"]), "left")
        .select("id", "name", "rating", "has_parking", "address_id"))

    links = fill("links", _sold(t["products"]).select(F.col("id").alias("product_id"), "store_id"))
    on_file = stores.select(F.col("id").alias("store_id"), "address_id")
    fill("refused_links", links.join(on_file, "store_id", "left_anti"))
    sold = fill("products_stores", links.join(on_file, "store_id", "left_semi"))
    catalog.drop_table(spark, name["links"])
    return (sold.join(products.select(F.col("id").alias("product_id"), "picture_id"), "product_id")
            .join(on_file, "store_id").select("product_id", "store_id", "picture_id", "address_id"))


RETAIL_SCHEMA_BUILD_SQL = """
WITH pic AS (SELECT row_number() OVER (ORDER BY u, d) AS picture_id, u, d
             FROM (SELECT DISTINCT picture_url AS u, picture_added_on AS d FROM products)),
adr AS (SELECT row_number() OVER (ORDER BY a, t NULLS FIRST) AS address_id, a, t
        FROM (SELECT DISTINCT address AS a, town_id AS t FROM stores)),
p AS (SELECT id, picture_url, picture_added_on, unnest(list_distinct(store_ids)) AS store_id FROM products)
SELECT p.id AS product_id, p.store_id, picture_id, address_id
FROM p JOIN stores s ON s.id = p.store_id
JOIN pic ON u IS NOT DISTINCT FROM p.picture_url AND d IS NOT DISTINCT FROM p.picture_added_on
JOIN adr ON a IS NOT DISTINCT FROM s.address AND t IS NOT DISTINCT FROM s.town_id
"""
