"""String helpers, all native Spark expressions (no Python UDFs).

Case- and accent-insensitive comparison
---------------------------------------
Names are compared the way a case- and accent-insensitive collation compares
them: two characters match when their lower-case forms, stripped of combining
marks after canonical decomposition, are equal. ``fold`` computes that key with a
single JVM ``translate`` whose table is derived at import time from the Unicode
database (every precomposed character maps to its base letter, every combining
mark is deleted). Characters such as ``ø``, ``æ`` or ``ß`` have no canonical
decomposition and stay distinct from ``o``, ``ae`` and ``ss``; that is why ICU
collations such as ``UNICODE_CI_AI``, which equate them, are not used here.

Stored columns are never collated, so ``replace`` and ``like`` stay binary.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARK_CATEGORIES = ("Mn", "Mc", "Me")
# Planes 0-2 hold every character with a canonical decomposition.
_FOLD_RANGE = 0x30000


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """(matching, replacement) strings for ``translate``.

    ``matching`` lists every precomposed character followed by every combining
    mark; ``replacement`` holds the base letter of each precomposed character and
    is shorter, so the trailing combining marks are deleted.
    """
    sources, bases, marks = [], [], []
    for code in range(_FOLD_RANGE):
        ch = chr(code)
        category = unicodedata.category(ch)
        if category in _MARK_CATEGORIES:
            marks.append(ch)
            continue
        if category == "Cs":
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed
                       if unicodedata.category(c) not in _MARK_CATEGORIES)
        # Only one-to-one mappings: multi-letter decompositions (Hangul syllables)
        # are bijective, so keeping the syllable gives the same equality.
        if len(base) == 1 and base != ch:
            sources.append(ch)
            bases.append(base)
    return "".join(sources) + "".join(marks), "".join(bases)


def fold_text(value: str | None) -> str | None:
    """Python form of :func:`fold`, for parameters and tests: the same table applies
    to stored texts and to parameters."""
    if value is None:
        return None
    matching, replacement = fold_table()
    marks = matching[len(replacement):]
    table = str.maketrans(matching[:len(replacement)], replacement, marks)
    return unicodedata.normalize("NFC", value).lower().translate(table)


def fold(col: Column | str) -> Column:
    """Case- and accent-insensitive comparison key of a string column."""
    matching, replacement = fold_table()
    return F.translate(F.lower(_col(col)), matching, replacement)


def equals_folded(col: Column | str, value: str) -> Column:
    """Whole-string equality ignoring case and accents."""
    return fold(col) == F.lit(fold_text(value))


def starts_with_folded(col: Column | str, prefix: str) -> Column:
    """The text begins with ``prefix`` ignoring case and accents, also accents
    written as marks of their own. ``%`` and ``_`` are plain characters; a leading
    space counts."""
    return fold(col).startswith(F.lit(fold_text(prefix)))


def contains_folded(col: Column | str, text: str) -> Column:
    """``text`` occurs as consecutive characters, ignoring case and accents."""
    return fold(col).contains(F.lit(fold_text(text)))


def like_folded(col: Column | str, pattern: str) -> Column:
    """SQL wildcard match (``_`` one character, ``%`` any run; a dot is a plain
    character) ignoring case and accents."""
    return fold(col).like(fold_text(pattern))


def locate_folded(needle: str, col: Column | str) -> Column:
    """1-based position of ``needle`` in the text ignoring case and accents, 0
    when absent (positions count characters of the folded text, which equal the
    stored text's unless it holds stand-alone combining marks)."""
    return F.locate(fold_text(needle), fold(col))


def first_char_folded(col: Column | str) -> Column:
    """Fold of the first character (NULL for an empty or NULL string)."""
    c = _col(col)
    return F.when(F.char_length(c) > 0, fold(F.substring(c, 1, 1)))


def last_char_folded(col: Column | str) -> Column:
    """Fold of the last character (NULL for an empty or NULL string)."""
    c = _col(col)
    return F.when(F.char_length(c) > 0, fold(F.substring(c, -1, 1)))


def byte_length(col: Column | str) -> Column:
    """Length in UTF-8 bytes, as a byte-counting ``LENGTH`` reports it."""
    return F.octet_length(_col(col))


def char_length(col: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(col))


def count_occurrences(col: Column | str, needle: str) -> Column:
    """Occurrences of ``needle`` (case-sensitive, binary), by the characters
    lost when it is removed."""
    c = _col(col)
    return ((F.char_length(c) - F.char_length(F.replace(c, F.lit(needle), F.lit(""))))
            / F.lit(len(needle))).cast("int")


def summary(col: Column | str, n: int) -> Column:
    """First ``n`` characters followed by ``...``, even for shorter text."""
    return F.concat(F.substring(_col(col), 1, n), F.lit("..."))


def word_comprised(word: Column | str, chars: str | None) -> Column:
    """Every character of ``word`` occurs in ``chars`` ignoring case and accents;
    letters may repeat. An empty word, a NULL word or NULL ``chars`` give true."""
    if chars is None:
        return F.lit(True)
    w = fold(word)
    allowed = fold_text(chars)
    return F.coalesce(F.translate(w, allowed, "") == F.lit(""), F.lit(True))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
