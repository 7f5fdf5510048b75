"""Bulk loads: read related tables with declared schemas, write them unchanged.

Loading never checks keys or references, so tables can be loaded in any order
(a table may refer to one loaded later) and every row is kept exactly as read,
repeats and broken references included. Rules are checked afterwards by the
integrity reports, which return the breaking rows instead of refusing them.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablewright.sources import tables

LOAD_REPORT = StructType([StructField("table_name", StringType(), False),
                          StructField("rows_read", LongType(), False),
                          StructField("rows_written", LongType(), False)])


def load_and_write(spark: SparkSession, source_dir: str, names: Sequence[str], out_dir: str,
                   parallel: int = 4) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Copy each named table from ``source_dir`` to ``out_dir`` with its
    declared schema (overwriting a previous run's copy). Returns a report with
    one row per table and the written tables.

    The copies do not depend on each other, so up to ``parallel`` of them run
    as concurrent Spark jobs; the scheduler shares the executors between them.
    """
    def copy(name: str) -> tuple[tuple[str, int, int], DataFrame]:
        source = tables.load(spark, source_dir, name)
        rows_read = source.count()
        written = tables.write(source, tables.table_path(out_dir, name))
        return (name.lower(), rows_read, written.count()), written

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(copy, names))
    report = spark.createDataFrame([counts for counts, _ in results], LOAD_REPORT)
    return report, {name: written for name, (_, written) in zip(names, results)}
