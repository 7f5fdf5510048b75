"""Dense, ordered row numbers and auto-increment ids, computed in parallel.

A global ``row_number()`` window without a partition key moves every row into
one task, and ``monotonically_increasing_id`` leaves gaps. Instead rows are
range-partitioned on the full (unique) sort key and sorted there, the partitions
are counted, and each row's number is its place in its partition plus the number of
rows in all earlier partitions. The per-partition counts form a table with one row
per partition, so its size is bounded by the partition count and it is safe to
broadcast. The sorted rows are checkpointed with their places first, so the sampled
partition bounds are fixed once and the counts and the numbering always agree,
also when executors are lost and work is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import cut_lineage

_PART = "_tw_part"
_PLACE = "_tw_place"
_OFFSET = "_tw_offset"
ROWS_PER_PARTITION = 1_000_000


def number_rows(df: DataFrame, order: Sequence[Column], name: str, start: int = 1,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``.

    ``order`` must be a total order (end it with a unique key); the numbering
    then does not depend on how the input is partitioned. Without
    ``num_partitions`` the rows are split into ranges of about
    ``ROWS_PER_PARTITION`` rows (at least the shuffle partition count), so each
    task sorts a bounded range whatever the table size.
    """
    spark = df.sparkSession
    if num_partitions is None:
        # Materialize the input once: counting it and range-partitioning it
        # then read the written rows instead of computing the input twice.
        df = cut_lineage(df, "numbering_input")
        num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                             -(-df.count() // ROWS_PER_PARTITION))
    # Spark's increasing ids count a partition's rows in their lower 33 bits.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = cut_lineage(df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
                         .withColumn(_PART, F.spark_partition_id()).withColumn(_PLACE, place),
                         "numbering_ranges")
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    numbered = ranged.join(F.broadcast(offsets), _PART).withColumn(
        name, (F.col(_PLACE) + F.col(_OFFSET) + F.lit(start)).cast("bigint"))
    return numbered.drop(_PART, _PLACE, _OFFSET)


def next_id(df: DataFrame, id_col: str) -> int:
    """The largest id in ``df`` (0 for an empty table): one aggregate value."""
    top = df.agg(F.max(id_col)).first()[0]
    return int(top) if top is not None else 0


def assign_ids(existing: DataFrame, new_rows: DataFrame, id_col: str,
               order: Sequence[Column]) -> DataFrame:
    """Append ``new_rows`` to ``existing`` with ids M+1, M+2, ... in ``order``,
    M being the largest existing id; existing rows keep their ids.

    ``new_rows`` carries every column of ``existing`` except ``id_col``.
    """
    start = next_id(existing, id_col) + 1
    numbered = number_rows(new_rows, order, id_col, start=start)
    return existing.unionByName(numbered.select(*existing.columns))
