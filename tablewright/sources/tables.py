"""Reading and writing tables.

A "tables folder" holds one Parquet dataset per table, named ``<table>.parquet``.
Every read uses the declared schema from :mod:`tablewright.sources.schemas`.
Writes never overwrite their own input: table changes produce the next state of a
table, which is written to a new place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str,
         schema: StructType | None = None) -> DataFrame:
    """Scan one table with its declared schema (column pruning and filter
    pushdown still reach the Parquet reader)."""
    declared = schema or SCHEMAS[name]
    return spark.read.schema(declared).parquet(table_path(tables_dir, name))


def load_many(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    """Scan several tables, each with its declared schema."""
    return {name: load(spark, tables_dir, name) for name in names}


def write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what a previous run of the
    same job left there, and return a DataFrame that reads the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the Parquet table at ``path``."""
    df.write.mode("append").parquet(path)


def create_empty(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """An empty typed table at ``path``."""
    return write(spark.createDataFrame([], schema), path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
           ) -> DataFrame:
    """Read one table as a stream of newly arriving files, with its declared
    schema. A table stored as a folder is streamed from that folder; a table
    stored as a single file is streamed from its parent folder, restricted to
    that file name."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
