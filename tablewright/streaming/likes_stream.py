"""Running like counts per photo from a stream of like rows.

Likes arrive as new files of the likes table. A like delivered twice (same like
id) counts once: streaming deduplication keeps the like ids seen so far in the
state store, which is partitioned by id across the cluster. The deduplicated
likes feed a streaming count per photo in update mode; each micro-batch writes
the counts that changed into its own ``batch_id=<n>`` folder (overwritten on a
replay), and the current count of a photo is the largest count written for it,
since counts only grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablewright.session import path_exists
from tablewright.sources import tables

COUNT_SCHEMA = StructType([StructField("photo_id", LongType()),
                           StructField("likes_count", LongType())])


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def run_like_counts(spark: SparkSession, tables_dir: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Process every likes file available now, resuming from the progress saved
    under ``out_dir``; updated counts land in ``out_dir/counts``."""
    likes = tables.stream(spark, tables_dir, "photo_likes", max_files_per_trigger)
    counts = (likes.dropDuplicates(["id"]).where(F.col("photo_id").isNotNull())
              .groupBy("photo_id").agg(F.count(F.lit(1)).alias("likes_count")))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(_batch_writer(f"{out_dir}/counts"))
             .option("checkpointLocation", f"{out_dir}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest like count of every photo seen so far."""
    path = f"{out_dir}/counts"
    written = (spark.read.schema(COUNT_SCHEMA).parquet(path) if path_exists(spark, path)
               else spark.createDataFrame([], COUNT_SCHEMA))
    return written.groupBy("photo_id").agg(F.max("likes_count").alias("likes_count"))
