"""Table changes as DataFrame transformations.

Spark refuses UPDATE and DELETE on Parquet tables and refuses to overwrite a
table it is reading, so each change returns the *next state* of a table, which
the caller writes to a new place. Conditions follow SQL: a row whose condition
is NULL (unknown) is neither updated nor deleted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns in rows where ``cond`` is true; every assignment sees the old
    values, and results are cast back to the column's type."""
    types = dict(df.dtypes)
    hit = F.coalesce(cond, F.lit(False))
    changed = {name: F.when(hit, value.cast(types[name])).otherwise(F.col(name))
               for name, value in assignments.items()}
    return df.withColumns(changed)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """A new nullable column, last, NULL in every existing row."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def fill_null(df: DataFrame, col: str, value) -> DataFrame:
    """Replace NULLs of ``col`` by ``value``; other values stay."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def insert_missing(links: DataFrame, parents: DataFrame, key: str,
                   defaults: Mapping[str, object]) -> DataFrame:
    """Add one link with ``defaults`` for each distinct parent ``key`` that no
    link carries; existing links stay as they are. Running it on its own output
    adds nothing."""
    missing = parents.select(key).where(F.col(key).isNotNull()).distinct().join(
        links.select(key), key, "left_anti")
    types = dict(links.dtypes)
    new = missing.select(*[F.col(c) if c == key else F.lit(defaults[c]).cast(types[c]).alias(c)
                           for c in links.columns])
    return links.unionByName(new)


def touch_on_update(old: Column, new: Column, stamp: Column) -> Column:
    """``stamp`` where the value really changed (NULL-safe), else NULL."""
    return F.when(~old.eqNullSafe(new), stamp)


def raise_once_per_item(items: DataFrame, item_key: str, price: str, chosen: DataFrame,
                        amount: Column) -> DataFrame:
    """Add ``amount`` to ``price`` of every item whose key appears in
    ``chosen`` (one column ``item_key``), once per item however many times it
    appears: the chosen keys are deduplicated first, so the left join finds at
    most one match per item and never multiplies item rows."""
    hit = items.join(chosen.select(item_key).distinct().withColumn("_hit", F.lit(True)),
                     item_key, "left")
    types = dict(items.dtypes)
    return hit.select(*[(F.when(F.col("_hit"), F.col(price) + amount).otherwise(F.col(price))
                         .cast(types[price]).alias(price)) if c == price else F.col(c)
                        for c in items.columns])


def modify_column(df: DataFrame, name: str, dtype: str | None = None,
                  nullable: bool | None = None, default=None) -> DataFrame:
    """Change a column's type, nullability or default.

    A new type is a cast (ANSI casts fail on values that do not fit, as a
    column change on a filled table would). Making a column required fails
    when it holds NULLs; a default fills the NULLs of existing rows only when
    the column is made required, as a server fills them on such a change.
    """
    col = F.col(name) if dtype is None else F.col(name).cast(dtype)
    if nullable is False:
        if default is not None:
            col = F.coalesce(col, F.lit(default).cast(dtype or dict(df.dtypes)[name]))
        else:
            missing = df.where(F.col(name).isNull()).limit(1).count()
            if missing:
                raise ValueError(f"column {name} holds NULLs and cannot be made required")
    return df.withColumn(name, col)


def fill_defaults(rows: DataFrame, schema_columns: Mapping[str, str],
                  defaults: Mapping[str, object]) -> DataFrame:
    """Give rows the columns they omit: each omitted column takes its default
    (or NULL); columns the rows carry keep their values, NULLs included."""
    present = set(rows.columns)
    return rows.select(*[
        (F.col(name) if name in present else F.lit(defaults.get(name)).cast(dtype)).alias(name)
        for name, dtype in schema_columns.items()])


def safe_modulo(a, b):
    """``a % b`` that gives NULL for a zero divisor instead of failing."""
    return F.try_mod(a, b)
