"""Town name reports: byte lengths, initials, prefixes, letter joins, spelling.

Text that is compared "ignoring case and accents" goes through
:func:`tablewright.functions.text.fold`; counts of letters and bytes are binary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import text
from tablewright.session import work_path
from tablewright.sources import tables


def towns_by_byte_length(spark: SparkSession, tables_dir: str, lengths=(5, 6)) -> DataFrame:
    """Towns whose name takes one of ``lengths`` UTF-8 bytes, with byte and
    character counts side by side."""
    towns = tables.load(spark, tables_dir, "towns")
    return (towns.select("town_id", "name", text.byte_length("name").alias("n_bytes"),
                         text.char_length("name").alias("n_chars"))
            .where(F.col("n_bytes").isin(list(lengths))))


TOWNS_BY_BYTE_LENGTH_SQL = """
SELECT town_id, name, CAST(octet_length(encode(name)) AS INTEGER) AS n_bytes,
       CAST(length(name) AS INTEGER) AS n_chars
FROM towns WHERE octet_length(encode(name)) IN (5, 6)
"""


def towns_by_initial(spark: SparkSession, tables_dir: str, any_of="MKBE", none_of="RBD"
                     ) -> DataFrame:
    """Per town: whether the name starts with one of ``any_of`` and whether it
    starts with none of ``none_of``, first characters ignoring case and accents."""
    towns = tables.load(spark, tables_dir, "towns")
    first = text.first_char_folded("name")
    starts_any = F.coalesce(first.isin([text.fold_text(c) for c in any_of]), F.lit(False))
    starts_none = ~F.coalesce(first.isin([text.fold_text(c) for c in none_of]), F.lit(False))
    return towns.select("town_id", "name", starts_any.alias("starts_mkbe"),
                        starts_none.alias("not_rbd"))


TOWNS_BY_INITIAL_SQL = """
SELECT town_id, name,
  coalesce(strip_accents(lower(left(name, 1))) IN ('m', 'k', 'b', 'e'), false) AS starts_mkbe,
  NOT coalesce(strip_accents(lower(left(name, 1))) IN ('r', 'b', 'd'), false) AS not_rbd
FROM towns
"""


def towns_starting_with(spark: SparkSession, tables_dir: str, prefix: str = "b") -> DataFrame:
    """Towns whose first characters equal ``prefix`` ignoring case and accents;
    ``%`` and ``_`` are plain characters."""
    towns = tables.load(spark, tables_dir, "towns")
    return towns.where(text.starts_with_folded("name", prefix)).select("town_id", "name")


TOWNS_STARTING_WITH_SQL = """
SELECT town_id, name FROM towns WHERE strip_accents(lower(left(name, 1))) = 'b'
"""


def towns_with_two_a(spark: SparkSession, tables_dir: str, letter: str = "a", at_least: int = 2
                     ) -> DataFrame:
    """Town names holding the exact character ``letter`` at least ``at_least``
    times (binary: capitals and accented forms do not count)."""
    towns = tables.load(spark, tables_dir, "towns")
    return (towns.select("town_id", "name", text.count_occurrences("name", letter).alias("a_count"))
            .where(F.col("a_count") >= at_least))


TOWNS_WITH_TWO_A_SQL = """
SELECT town_id, name, CAST(length(name) - length(replace(name, 'a', '')) AS INTEGER) AS a_count
FROM towns WHERE length(name) - length(replace(name, 'a', '')) >= 2
"""


def town_letter_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of towns (a town with itself included) where the last
    character of the first name equals the first character of the second,
    ignoring case and accents, with the merged lower-case word.

    An equi-join on the folded character, so only matching pairs are formed;
    the output is quadratic in the number of towns sharing a letter by nature.
    """
    towns = tables.load(spark, tables_dir, "towns")
    left = towns.select(F.col("town_id").alias("town_a"), F.col("name").alias("_a"),
                        text.last_char_folded("name").alias("_k"))
    right = towns.select(F.col("town_id").alias("town_b"), F.col("name").alias("_b"),
                         text.first_char_folded("name").alias("_k"))
    pairs = left.where(F.col("_k").isNotNull()).join(right.where(F.col("_k").isNotNull()), "_k")
    mix = F.lower(F.concat(F.col("_a"), F.substring(F.col("_b"), 2, 1 << 30)))
    return pairs.select("town_a", "town_b", mix.alias("mix"))


TOWN_LETTER_JOIN_SQL = """
SELECT a.town_id AS town_a, b.town_id AS town_b, lower(a.name || substr(b.name, 2)) AS mix
FROM towns a JOIN towns b
  ON strip_accents(lower(right(a.name, 1))) = strip_accents(lower(left(b.name, 1)))
WHERE length(a.name) > 0 AND length(b.name) > 0
"""


def towns_word_comprised(spark: SparkSession, tables_dir: str, chars: str = "oistmiahf"
                         ) -> DataFrame:
    """Whether each town name can be spelled from the letters of ``chars``
    (repeats allowed, ignoring case and accents; empty or NULL gives true)."""
    towns = tables.load(spark, tables_dir, "towns")
    return towns.select("town_id", "name", text.word_comprised("name", chars).alias("is_comprised"))


TOWNS_WORD_COMPRISED_SQL = """
SELECT town_id, name,
  coalesce(regexp_replace(strip_accents(lower(name)), '[oistmiahf]', '', 'g') = '', true) AS is_comprised
FROM towns
"""


def recode_by_initial(df, col: str, codes: dict[str, str]) -> DataFrame:
    """Replace values whose first character matches a key of ``codes``
    (ignoring case and accents) by that key's label; others stay."""
    first = text.first_char_folded(col)
    label = None
    for initial, value in codes.items():
        cond = first == F.lit(text.fold_text(initial))
        label = F.when(cond, value) if label is None else label.when(cond, value)
    return df.withColumn(col, label.otherwise(F.col(col)))


TOWN_CODES = {"B": "Blocked", "T": "Test", "P": "In Progress"}


def town_name_recode(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Recode town names by first letter (B Blocked, T Test, P In Progress) and
    write the next towns table to a new place."""
    towns = tables.load(spark, tables_dir, "towns")
    recoded = recode_by_initial(towns, "name", TOWN_CODES)
    return tables.write(recoded, out_dir or work_path(spark, "towns"))


TOWN_NAME_RECODE_SQL = """
SELECT town_id,
  CASE strip_accents(lower(left(name, 1))) WHEN 'b' THEN 'Blocked' WHEN 't' THEN 'Test'
       WHEN 'p' THEN 'In Progress' ELSE name END AS name
FROM towns
"""
