"""Reports on the users of the photo-sharing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import text
from tablewright.operators import changes, grouping, ids
from tablewright.plans.towns import TOWN_CODES, recode_by_initial
from tablewright.session import work_path
from tablewright.sources import catalog, tables


def user_email_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's email provider: the text after the last at sign, or the whole
    address if it has none."""
    return tables.load(spark, tables_dir, "users").select(
        F.col("id").alias("user_id"), "username",
        F.substring_index("email", "@", -1).alias("email_provider"))


def users_by_ip_shape(spark: SparkSession, tables_dir: str, shape: str = "___.1%.%.___") -> DataFrame:
    """Users whose whole IP address fits ``shape``: ``_`` is one character, ``%``
    any run of characters, and all others stand for themselves."""
    users = tables.load(spark, tables_dir, "users")
    return (users.where(F.col("ip").like(shape.replace("\\", "\\\\")))
            .select(F.col("id").alias("user_id"), "username", "ip"))


def user_photo_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, their photos on file and the views, likes and comments these drew.

    Likes and comments are counted per photo before photos meet their users, so
    that they never multiply each other.
    """
    t = tables.load_many(spark, tables_dir, "users", "photos", "photo_likes", "photo_comments")
    photos = grouping.child_counts(
        t["photos"].select(F.col("id").alias("photo_id"), "views"), "photo_id",
        {"likes_count": (t["photo_likes"], "photo_id"),
         "comments_count": (t["photo_comments"], "photo_id")})
    owned = t["users"].select(F.col("id").alias("user_id"),
                              F.explode(F.array_distinct("photo_ids")).alias("photo_id"))
    sums = owned.join(photos, "photo_id").groupBy("user_id").agg(
        F.count("*").alias("photos"),
        *(F.sum(c).alias(c) for c in ("views", "likes_count", "comments_count")))
    return (t["users"].select(F.col("id").alias("user_id"), "username")
            .join(sums, "user_id", "left")
            .fillna(0, ["photos", "views", "likes_count", "comments_count"]))


def users_table_create_and_fill(spark: SparkSession, tables_dir: str, loaded_at: str = "2024-01-01 00:00:00 UTC",
                                namespace: str = "photo_sharing") -> DataFrame:
    """Create the table ``users`` of accounts in a database of its own and fill it from
    the photo users; rows that its rules refuse go to ``refused_users`` with the rule.

    A username is required, has at most 30 characters and is unique, ignoring case and
    accents; a password is required and has at most 26. Rows count in ascending id, and a
    refused row keeps no name from a later one: of the rows with a valid name and
    password, the first of each name is accepted. The login time takes its default. A
    rerun replaces both tables.
    """
    accounts, refused = f"{namespace}.users", f"{namespace}.refused_users"
    catalog.declare_table(spark, accounts, [
        "id BIGINT NOT NULL", "username STRING NOT NULL", "password STRING NOT NULL", "profile_picture BINARY",
        "last_login_time DATE", "is_deleted BOOLEAN"])
    catalog.change_column(spark, accounts, "last_login_time", f"TIMESTAMP NOT NULL DEFAULT TIMESTAMP '{loaded_at}'")
    catalog.declare_table(spark, refused, ["id BIGINT", "username STRING", "password STRING", "rule STRING"])

    rows = tables.load(spark, tables_dir, "users").select("id", "username", "password")
    broken = (F.when(F.col("username").isNull(), "username required")
              .when(F.char_length("username") > 30, "username at most 30 characters")
              .when(F.col("password").isNull(), "password required")
              .when(F.char_length("password") > 26, "password at most 26 characters"))
    judged = rows.withColumn("rule", broken)
    # One aggregate keeps the first row of each name, however many share it.
    first = (judged.where("rule is null").groupBy(text.fold("username").alias("name"))
             .agg(F.min_by(F.struct(*rows.columns), "id").alias("row")).select("row.*"))
    catalog.insert_by_name(first, accounts)
    accepted = spark.table(accounts)
    catalog.insert_by_name(
        judged.join(accepted.select("id"), "id", "left_anti")
        .withColumn("rule", F.coalesce("rule", F.lit("username unique"))), refused)
    return accepted.select("id", "username", "password", "last_login_time", "is_deleted")


USERS_TABLE_CREATE_AND_FILL_SQL = """
SELECT id, username, password, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS last_login_time,
  CAST(NULL AS BOOLEAN) AS is_deleted
FROM users WHERE length(username) <= 30 AND length(password) <= 26
QUALIFY row_number() OVER (PARTITION BY strip_accents(lower(username)) ORDER BY id) = 1
"""


def user_address_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the next address table after three changes, each on what the last one left.

    Male users add a row by position: username, password, ip and age stand for address,
    town, country and user. Countries are then recoded by their first letter, and every
    third address is removed.
    """
    users = tables.load(spark, tables_dir, "users")
    table = users.select(F.inline("addresses"), F.col("id").alias("user_id"))
    table = tables.write(table.select("id", "address", "town", "country", "user_id"), work_path(spark, "addresses"))
    copied = users.where(F.lower("gender") == "m").select(
        F.col("username").alias("address"), F.col("password").alias("town"), F.col("ip").alias("country"),
        F.col("age").cast("long").alias("user_id"), F.col("id").alias("owner"))
    table = ids.assign_ids(table, copied, "id", [F.col("owner").asc()])
    table = recode_by_initial(table, "country", TOWN_CODES)
    table = changes.delete_where(table, F.col("id") % 3 == 0)
    return tables.write(table, out_dir or work_path(spark, "addresses"))


USER_ADDRESS_CHANGES_SQL = """
WITH a AS (SELECT unnest(addresses) AS a, id AS user_id FROM users),
t AS (
  SELECT a.id AS id, a.address AS address, a.town AS town, a.country AS country, user_id FROM a
  UNION ALL
  SELECT (SELECT coalesce(max(a.id), 0) FROM a) + row_number() OVER (ORDER BY id), username, password, ip, age
  FROM users WHERE lower(gender) = 'm')
SELECT id, address, town, CASE strip_accents(lower(left(country, 1))) WHEN 'b' THEN 'Blocked' WHEN 't' THEN 'Test'
  WHEN 'p' THEN 'In Progress' ELSE country END AS country, user_id
FROM t WHERE id % 3 <> 0
"""
