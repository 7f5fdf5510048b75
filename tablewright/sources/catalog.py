"""Table definitions: namespaces, typed empty tables, inserts, truncation.

Parquet tables have no primary keys, identity columns or enforced NOT NULL, so
definitions here carry only names and types; keys, required columns and
references are checked by :mod:`tablewright.operators.quality`, defaults and
generated ids are filled by :mod:`tablewright.operators.changes` and
:mod:`tablewright.operators.ids`.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.session import work_path

# Catalog tables created by this process; only these may have their files
# removed by truncate_table and drop_table.
_CREATED: set[str] = set()


def _qualified(spark: SparkSession, name: str) -> str:
    return name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"


def use_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace (database) if it does not exist and make it current."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    spark.catalog.setCurrentDatabase(name)


def create_table(spark: SparkSession, name: str, schema: StructType, path: str | None = None,
                 if_not_exists: bool = True) -> DataFrame:
    """An empty Parquet table ``name`` with ``schema`` in the current namespace."""
    if if_not_exists and spark.catalog.tableExists(name):
        return spark.table(name)
    writer = spark.createDataFrame([], schema).write.format("parquet").mode("errorifexists")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    _CREATED.add(_qualified(spark, name))
    return spark.table(name)


def create_table_as(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Store a query result as an independent table (later changes to the
    source do not reach it)."""
    writer = df.write.format("parquet").mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    _CREATED.add(_qualified(df.sparkSession, name))
    return df.sparkSession.table(name)


def _is_external(spark: SparkSession, name: str) -> bool:
    kind = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Type'").first()
    return kind is not None and kind["data_type"].upper() == "EXTERNAL"


def truncate_table(spark: SparkSession, name: str) -> DataFrame:
    """Remove every row of a table and keep its schema.

    A managed table is emptied in place if this process created it, and refused
    otherwise: that would delete files this process did not make. An external table is
    pointed at a new, empty folder, and its old files stay.
    """
    if _is_external(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{work_path(spark, name)}'")
        spark.catalog.refreshTable(name)
    elif _qualified(spark, name) in _CREATED:
        spark.sql(f"TRUNCATE TABLE {name}")
    else:
        raise ValueError(f"refusing to empty managed table {name} that this process did not create")
    return spark.table(name)


def drop_table(spark: SparkSession, name: str, if_exists: bool = True) -> None:
    """Remove a catalog table.

    A table this process created is dropped with its files. Any other table is
    only unregistered, which is possible for an external table (its files
    stay); dropping another managed table would delete files this process did
    not make, so it is refused.
    """
    if not spark.catalog.tableExists(name):
        if if_exists:
            return
        raise ValueError(f"table {name} does not exist")
    if _qualified(spark, name) not in _CREATED and not _is_external(spark, name):
        raise ValueError(f"refusing to drop managed table {name} that this process did not create")
    spark.sql(f"DROP TABLE {name}")
    _CREATED.discard(_qualified(spark, name))


def rows_frame(spark: SparkSession, schema: StructType, rows: Sequence[Sequence],
               columns: Sequence[str] | None = None,
               defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Literal rows as a DataFrame with the table's ``schema``.

    ``columns`` names the values of each row (a partial or reordered column
    list); columns left out take their entry in ``defaults`` or NULL, while a
    NULL given explicitly stays NULL. Values are cast to the column types.
    """
    names = list(columns) if columns is not None else schema.names
    given = spark.createDataFrame([tuple(r) for r in rows],
                                  StructType([schema[n] for n in names]))
    defaults = defaults or {}
    return given.select(*[
        (F.col(f.name) if f.name in names
         else F.lit(defaults.get(f.name)).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def insert_values(table: DataFrame, rows: Sequence[Sequence], columns: Sequence[str] | None = None,
                  defaults: Mapping[str, object] | None = None) -> DataFrame:
    """``table`` with literal rows appended (see :func:`rows_frame`)."""
    new = rows_frame(table.sparkSession, table.schema, rows, columns, defaults)
    return table.unionByName(new)


def insert_select(table: DataFrame, source: DataFrame) -> DataFrame:
    """``table`` with a query result appended, columns matched by position and
    cast to the table's types."""
    if len(source.columns) != len(table.columns):
        raise ValueError(f"insert of {len(source.columns)} columns into {len(table.columns)}")
    aligned = source.select(*[F.col(f"`{s}`").cast(f.dataType).alias(f.name)
                              for s, f in zip(source.columns, table.schema.fields)])
    return table.unionByName(aligned)


def declare_table(spark: SparkSession, name: str, columns: Sequence[str]) -> DataFrame:
    """An empty external table ``namespace.name`` with columns declared in SQL, such as
    ``"active BOOLEAN NOT NULL DEFAULT true"``.

    Its rows go to a folder of their own. A table that an earlier run left under the
    name is only unregistered, so old and new rows never mix.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    drop_table(spark, name)
    spark.sql(f"CREATE TABLE {name} ({', '.join(columns)}) USING parquet LOCATION '{work_path(spark, name)}'")
    return spark.table(name)


def change_column(spark: SparkSession, name: str, column: str, declaration: str) -> DataFrame:
    """Declare a column anew (type, default) and keep the table's rows, whose values are
    cast. Parquet tables refuse this in place, so the table gets new files."""
    old = spark.table(name)
    columns = []
    for field in old.schema.fields:
        default = field.metadata.get("CURRENT_DEFAULT")
        same = f"{field.dataType.simpleString()}{f' DEFAULT {default}' if default else ''}"
        columns.append(f"`{field.name}` {declaration if field.name == column else same}")
    declare_table(spark, name, columns)
    insert_by_name(old, name)
    return spark.table(name)


def insert_by_name(rows: DataFrame, name: str) -> None:
    """Append the result of a query to a table, columns matched by name. Columns that
    the query leaves out take their declared defaults."""
    spark, view = rows.sparkSession, f"rows_{uuid.uuid4().hex}"
    rows.createTempView(view)
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    try:
        spark.sql(f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
