"""Declared schemas of the tables the library reads.

Tables are always read with these schemas, never inferred, so that a file with a
drifting type fails loudly instead of silently changing query semantics.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, DoubleType, FloatType,
                               IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)

MONEY = DecimalType(19, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Staff tables.
TOWNS = _schema(("town_id", IntegerType()), ("name", StringType()))
DEPARTMENTS = _schema(("department_id", IntegerType()), ("name", StringType()),
                      ("manager_id", LongType()))
ADDRESSES = _schema(("address_id", LongType()), ("address_text", StringType()),
                    ("town_id", IntegerType()))
EMPLOYEES = _schema(("employee_id", LongType()), ("first_name", StringType()),
                    ("last_name", StringType()), ("middle_name", StringType()),
                    ("job_title", StringType()), ("department_id", IntegerType()),
                    ("manager_id", LongType()), ("hire_date", TimestampType()),
                    ("salary", MONEY), ("address_id", LongType()))
PROJECTS = _schema(("project_id", LongType()), ("name", StringType()),
                   ("description", StringType()), ("start_date", TimestampType()),
                   ("end_date", TimestampType()))
EMPLOYEES_PROJECTS = _schema(("employee_id", LongType()), ("project_id", LongType()))

# Bank tables.
ACCOUNT_HOLDERS = _schema(("id", LongType()), ("first_name", StringType()),
                          ("last_name", StringType()), ("ssn", StringType()))
ACCOUNTS = _schema(("id", LongType()), ("account_holder_id", LongType()),
                   ("balance", MONEY))
ACCOUNT_REQUESTS = _schema(("seq", LongType()), ("kind", StringType()),
                           ("account_id", LongType()), ("to_account_id", LongType()),
                           ("amount", MONEY), ("ts", TimestampType()))

# Photo sharing tables.
PHOTOS = _schema(("id", LongType()), ("description", StringType()),
                 ("date", TimestampNTZType()), ("views", IntegerType()))
PHOTO_COMMENTS = _schema(("id", LongType()), ("comment", StringType()),
                         ("date", TimestampNTZType()), ("photo_id", LongType()))
PHOTO_LIKES = _schema(("id", LongType()), ("photo_id", LongType()), ("user_id", LongType()))

# Order-processing tables, used as stand-in inputs for store and deposit reports.
REGION = _schema(("r_regionkey", IntegerType()), ("r_name", StringType()))
NATION = _schema(("n_nationkey", IntegerType()), ("n_name", StringType()),
                 ("n_regionkey", IntegerType()))
CUSTOMER = _schema(("c_custkey", LongType()), ("c_name", StringType()),
                   ("c_nationkey", IntegerType()), ("c_acctbal", DoubleType()),
                   ("c_mktsegment", StringType()))
SUPPLIER = _schema(("s_suppkey", LongType()), ("s_name", StringType()),
                   ("s_nationkey", IntegerType()), ("s_acctbal", DoubleType()))
PART = _schema(("p_partkey", LongType()), ("p_name", StringType()), ("p_brand", StringType()),
               ("p_type", StringType()), ("p_size", IntegerType()),
               ("p_retailprice", DoubleType()))
ORDERS = _schema(("o_orderkey", LongType()), ("o_custkey", LongType()),
                 ("o_orderstatus", StringType()), ("o_totalprice", DoubleType()),
                 ("o_orderdate", TimestampNTZType()), ("o_orderpriority", StringType()))
LINEITEM = _schema(("l_orderkey", LongType()), ("l_partkey", LongType()),
                   ("l_suppkey", LongType()), ("l_linenumber", IntegerType()),
                   ("l_quantity", DoubleType()), ("l_extendedprice", DoubleType()),
                   ("l_discount", DoubleType()), ("l_tax", DoubleType()),
                   ("l_returnflag", StringType()), ("l_linestatus", StringType()),
                   ("l_shipdate", TimestampNTZType()))
EVENTS = _schema(("event_id", LongType()), ("ts", TimestampNTZType()), ("user_id", LongType()),
                 ("event_type", StringType()), ("value", DoubleType()), ("props", StringType()))

USERS = _schema(("id", LongType()), ("username", StringType()), ("password", StringType()),
                ("email", StringType()), ("gender", StringType()), ("age", IntegerType()),
                ("job_title", StringType()), ("ip", StringType()),
                ("photo_ids", ArrayType(LongType())),
                ("addresses", ArrayType(_schema(("id", LongType()), ("address", StringType()),
                                                ("town", StringType()), ("country", StringType())))))
STORES = _schema(("id", LongType()), ("name", StringType()), ("rating", FloatType()),
                 ("has_parking", BooleanType()), ("address", StringType()),
                 ("town_id", IntegerType()))

PRODUCTS = _schema(("id", LongType()), ("name", StringType()), ("best_before", DateType()),
                   ("price", DecimalType(10, 2)), ("description", StringType()),
                   ("picture_url", StringType()), ("picture_added_on", TimestampNTZType()),
                   ("store_ids", ArrayType(LongType())))
STORE_EMPLOYEES = _schema(("id", LongType()), ("first_name", StringType()),
                          ("middle_name", StringType()), ("last_name", StringType()),
                          ("salary", DecimalType(19, 2)), ("hire_date", DateType()),
                          ("manager_id", LongType()), ("store_id", LongType()))

SCHEMAS: dict[str, StructType] = {
    "towns": TOWNS,
    "departments": DEPARTMENTS,
    "addresses": ADDRESSES,
    "employees": EMPLOYEES,
    "projects": PROJECTS,
    "employees_projects": EMPLOYEES_PROJECTS,
    "account_holders": ACCOUNT_HOLDERS,
    "accounts": ACCOUNTS,
    "account_requests": ACCOUNT_REQUESTS,
    "photos": PHOTOS,
    "photo_comments": PHOTO_COMMENTS,
    "photo_likes": PHOTO_LIKES,
    "users": USERS,
    "stores": STORES,
    "products": PRODUCTS,
    "store_employees": STORE_EMPLOYEES,
    "region": REGION,
    "nation": NATION,
    "customer": CUSTOMER,
    "supplier": SUPPLIER,
    "part": PART,
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "events": EVENTS,
}

STAFF_TABLES = ("towns", "departments", "addresses", "employees", "projects",
                "employees_projects")
BANK_TABLES = ("account_holders", "accounts", "account_requests")
