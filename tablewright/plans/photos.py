"""Reports over the photo-sharing tables: photos, comments and likes.

Comments and likes are skewed toward a few photos; every count is partially
aggregated per photo before it meets the photos table, so a hot photo adds one
row per map task to the shuffle, not one row per like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import dates, text
from tablewright.operators import grouping
from tablewright.sources import tables


def photo_engagement_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per photo, likes and comments counted independently, 0 when none."""
    photos = tables.load(spark, tables_dir, "photos").select(F.col("id").alias("photo_id"))
    likes = tables.load(spark, tables_dir, "photo_likes")
    comments = tables.load(spark, tables_dir, "photo_comments")
    return grouping.child_counts(photos, "photo_id", {
        "likes_count": (likes, "photo_id"), "comments_count": (comments, "photo_id")})


PHOTO_ENGAGEMENT_COUNTS_SQL = """
SELECT p.id AS photo_id,
  (SELECT count(*) FROM photo_likes l WHERE l.photo_id = p.id) AS likes_count,
  (SELECT count(*) FROM photo_comments c WHERE c.photo_id = p.id) AS comments_count
FROM photos p
"""


def top_commented_photos(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` photos on file with the most comments (ties by photo id)."""
    photos = tables.load(spark, tables_dir, "photos")
    comments = tables.load(spark, tables_dir, "photo_comments")
    counts = comments.groupBy("photo_id").agg(F.count(F.lit(1)).alias("comments_count"))
    joined = counts.join(photos.withColumnRenamed("id", "photo_id"), "photo_id")
    top = grouping.top_k(joined, [F.col("comments_count").desc(), F.col("photo_id").asc()], k)
    return top.select("position", "photo_id", F.col("date").alias("date_and_time"), "description",
                      "comments_count")


TOP_COMMENTED_PHOTOS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, p.id) AS INTEGER) AS position, p.id AS photo_id,
       p.date AS date_and_time, p.description, n AS comments_count
FROM photos p JOIN (SELECT photo_id, count(*) AS n FROM photo_comments GROUP BY photo_id) c
  ON c.photo_id = p.id
ORDER BY n DESC, p.id LIMIT 5
"""


def photo_summaries_day10(spark: SparkSession, tables_dir: str, day: int = 10, n: int = 30
                          ) -> DataFrame:
    """Photos taken on day ``day`` of any month, with the first ``n`` characters
    of their description followed by ``...``."""
    photos = tables.load(spark, tables_dir, "photos")
    return photos.where(F.dayofmonth("date") == day).select(
        F.col("id").alias("photo_id"), text.summary("description", n).alias("summary"), "date")


PHOTO_SUMMARIES_DAY10_SQL = """
SELECT id AS photo_id, substr(description, 1, 30) || '...' AS summary, date
FROM photos WHERE day(date) = 10
"""


def newest_comment_ordinal_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per photo on file with comments, the newest comment date and its
    day-ordinal label such as ``3rd-Feb-2020``."""
    photos = tables.load(spark, tables_dir, "photos").select(F.col("id").alias("photo_id"))
    comments = tables.load(spark, tables_dir, "photo_comments")
    newest = comments.groupBy("photo_id").agg(F.max("date").alias("newest_comment"))
    return (newest.join(photos, "photo_id")
            .select("photo_id", "newest_comment",
                    dates.ordinal_date(F.col("newest_comment")).alias("newest_label")))


NEWEST_COMMENT_ORDINAL_DATE_SQL = """
SELECT photo_id, newest_comment,
  CAST(day(newest_comment) AS VARCHAR)
  || CASE WHEN day(newest_comment) IN (11, 12, 13) THEN 'th'
          WHEN day(newest_comment) % 10 = 1 THEN 'st' WHEN day(newest_comment) % 10 = 2 THEN 'nd'
          WHEN day(newest_comment) % 10 = 3 THEN 'rd' ELSE 'th' END
  || strftime(newest_comment, '-%b-%Y') AS newest_label
FROM (SELECT photo_id, max(date) AS newest_comment FROM photo_comments
      WHERE photo_id IN (SELECT id FROM photos) GROUP BY photo_id)
"""


def long_description_summaries(spark: SparkSession, tables_dir: str, min_chars: int = 100,
                               before_year: int = 2019, min_views: int = 20, n: int = 10
                               ) -> DataFrame:
    """Older, much-viewed photos with long descriptions, with a short summary."""
    photos = tables.load(spark, tables_dir, "photos")
    chosen = photos.where((F.char_length("description") > min_chars)
                          & (F.col("date") < F.lit(f"{before_year}-01-01").cast("timestamp_ntz"))
                          & (F.col("views") > min_views))
    return chosen.select(F.col("id").alias("photo_id"), "views", "date",
                         text.summary("description", n).alias("short_description"))


LONG_DESCRIPTION_SUMMARIES_SQL = """
SELECT id AS photo_id, views, date, substr(description, 1, 10) || '...' AS short_description
FROM photos WHERE length(description) > 100 AND year(date) < 2019 AND views > 20
"""
