"""Grouped and ranked reports that need more than one Spark call.

Every operator here aggregates before it joins or ranks, so skewed groups (one
key holding a large share of the rows) are reduced by map-side partial
aggregation before any shuffle, and no operator ever gathers a whole group into
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import money


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """One row per distinct combination of ``cols`` (repeated identical rows of a
    table count once). Selecting first keeps the shuffle to the needed columns."""
    return df.select(*cols).distinct()


def totals_above(df: DataFrame, keys: Sequence[str], value: str, threshold: Column,
                 total_name: str = "total") -> DataFrame:
    """Groups whose exact sum of ``value`` is strictly above ``threshold``.
    A group whose values are all NULL has a NULL total and is dropped."""
    return (df.groupBy(*keys).agg(F.sum(value).alias(total_name))
            .where(F.col(total_name) > threshold))


def group_means(df: DataFrame, key: str, value: str, mean_name: str, scale: int = 8,
                precision: int = 23) -> DataFrame:
    """Exact mean of the non-NULL ``value`` per ``key``, rounded half away
    from zero to ``scale`` places (NULL when a group has no values)."""
    sums = df.groupBy(key).agg(F.sum(value).alias("_total"), F.count(value).alias("_n"))
    return sums.select(key, money.rounded_mean("_total", "_n", scale, precision=precision)
                       .alias(mean_name))


def groups_with_min_mean(df: DataFrame, key: str, value: str,
                         mean_name: str = "avg_salary") -> DataFrame:
    """Every group whose mean of ``value`` equals the lowest group mean; ties kept.

    The per-group means form a table with one row per group; the global minimum
    is a one-row aggregate joined back as a broadcast (one row, size known).
    """
    means = group_means(df, key, value, mean_name).where(F.col(mean_name).isNotNull())
    lowest = means.agg(F.min(mean_name).alias("_lowest"))
    return (means.join(F.broadcast(lowest), F.col(mean_name) == F.col("_lowest"))
            .select(key, mean_name))


def nth_highest_distinct(df: DataFrame, key: str, value: str, n: int,
                         out_name: str) -> DataFrame:
    """The ``n``-th highest distinct non-NULL ``value`` per ``key``; groups with
    fewer distinct values are absent.

    Values are first reduced to distinct (key, value) pairs with partial
    aggregation; ``dense_rank() <= n`` then lets Spark insert a partial
    per-partition group limit before the shuffle by ``key``, so at most ``n``
    values per key and map task cross the network however large a group is.
    """
    pairs = (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
             .select(key, value).distinct())
    ranked = pairs.withColumn(
        "_rank", F.dense_rank().over(Window.partitionBy(key).orderBy(F.col(value).desc())))
    return (ranked.where(F.col("_rank") <= n).where(F.col("_rank") == n)
            .select(key, F.col(value).alias(out_name)))


def above_group_mean(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows whose ``value`` is strictly above the exact mean of their ``key`` group.

    No mean is computed: ``value * count > sum`` says the same without rounding.
    Sums and counts have one row per group and are joined back on the key; adaptive
    execution broadcasts them when they are measured small, and otherwise splits a
    skewed key's partition in the sort-merge join.
    """
    sums = (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sum(value).alias("_total"), F.count(value).cast("decimal(12,0)").alias("_n")))
    return (df.join(sums, key).where(F.col(value) * F.col("_n") > F.col("_total"))
            .drop("_total", "_n"))


def modes_per_group(df: DataFrame, key: str, value: str, min_count: int = 2,
                    count_name: str = "usage") -> DataFrame:
    """Per ``key``, every non-NULL ``value`` used by the most rows, ties kept,
    counting only values used at least ``min_count`` times.

    Counting is a partially aggregated group-by; the per-key maximum is another
    aggregate over the (much smaller) counts, joined back on the key.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(key, value).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) >= min_count))
    best = counts.groupBy(key).agg(F.max(count_name).alias("_best"))
    return (counts.join(best, key).where(F.col(count_name) == F.col("_best"))
            .drop("_best"))


def band_histogram(df: DataFrame, value: Column, bands: Sequence[tuple[int, str]],
                   otherwise: str, band_name: str = "band",
                   count_name: str = "count") -> DataFrame:
    """Count rows per labelled band. ``bands`` lists (inclusive upper bound,
    label) in order, first match wins; values above all bounds, and NULL, take
    ``otherwise``. Empty bands are absent."""
    label = None
    for upper, name in bands:
        label = (F.when(value <= upper, name) if label is None
                 else label.when(value <= upper, name))
    label = label.otherwise(otherwise) if label is not None else F.lit(otherwise)
    return df.groupBy(label.alias(band_name)).agg(F.count(F.lit(1)).alias(count_name))


def child_counts(parent: DataFrame, parent_key: str, children: dict[str, tuple[DataFrame, str]]
                 ) -> DataFrame:
    """Independent child counts per parent row, 0 when none.

    ``children`` maps an output column name to (child table, its key column).
    Each child table is aggregated on its own before the join, so counts never
    multiply each other and the joins see one row per key.
    """
    out = parent
    for name, (child, child_key) in children.items():
        counts = (child.where(F.col(child_key).isNotNull())
                  .groupBy(F.col(child_key).alias(parent_key))
                  .agg(F.count(F.lit(1)).alias(name)))
        out = out.join(counts, parent_key, "left").withColumn(
            name, F.coalesce(F.col(name), F.lit(0).cast("bigint")))
    return out


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          position_name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``order`` must end in a unique key so ties never cut arbitrarily. The limit
    runs first (``TakeOrderedAndProject``: a per-partition top-k, then a merge of
    at most k rows per partition), so the numbering window sees only k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position_name,
                           F.row_number().over(Window.orderBy(*order)).cast("int"))


def group_summary(df: DataFrame, key: str, amount: str, key_name: str | None = None,
                  count_name: str = "count") -> DataFrame:
    """Per ``key``: row count, largest, smallest and exact total ``amount``."""
    return df.groupBy(F.col(key).alias(key_name or key)).agg(
        F.count(F.lit(1)).alias(count_name),
        F.max(amount).alias("max_amount"), F.min(amount).alias("min_amount"),
        F.sum(amount).cast("decimal(29,4)").alias("total_amount"))


def outer_group_stats(parents: DataFrame, parent_key: str, links: DataFrame, child_key: str,
                      children: DataFrame, value: str, count_name: str, mean_name: str,
                      scale: int = 2, input_scale: int = 2, precision: int = 14) -> DataFrame:
    """Per parent row: the number of distinct children linked to it (links
    whose child is on file) and their exact mean ``value`` rounded half away
    from zero to ``scale`` places; 0 and NULL for parents with none.

    Links are deduplicated and aggregated per parent before the join with the
    parents, so the join sees one row per parent.
    """
    linked = links.select(parent_key, child_key).distinct().join(
        children.select(child_key, value), child_key)
    stats = linked.groupBy(parent_key).agg(F.count(F.lit(1)).alias(count_name),
                                           F.sum(value).alias("_total"),
                                           F.count(value).alias("_n"))
    return parents.join(stats, parent_key, "left").select(
        *[F.col(c) for c in parents.columns],
        F.coalesce(F.col(count_name), F.lit(0).cast("bigint")).alias(count_name),
        money.rounded_mean("_total", "_n", scale, input_scale=input_scale, precision=precision)
        .alias(mean_name))


def fanout_counts(items_per_parent: Column, staff_per_parent: Column) -> tuple[Column, Column]:
    """Row counts a report gets when it joins a parent's P items and E staff
    in one query (each item row repeats per staff row): items counted
    P * max(E, 1) times and staff max(P, 1) * E times."""
    p, e = items_per_parent, staff_per_parent
    return p * F.greatest(e, F.lit(1)), F.greatest(p, F.lit(1)) * e
