"""Statistics of whole texts that quality rules and models read."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_capitals", "n_digits", "n_marks", "n_distinct_words")
ASCII_CAPITALS = bytes(range(65, 91))


def text_statistics(text: str) -> tuple[int, ...]:
    """The FIELDS of a text.

    Words stand between ASCII white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line; ``n_repeat_words`` counts the words in
    windows of three that the text holds twice or more; ``n_marks`` counts
    exclamation and question marks.
    """
    data = text.encode()
    words = data.split()
    seen, repeated_lines, n_lines = set(), 0, 0
    for line in data.split(b"\n"):
        if line.strip():
            n_lines += 1
            repeated_lines += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    counts, repeated = Counter(windows), 0
    if len(counts) < len(windows):
        twice = np.fromiter((counts[w] > 1 for w in windows), dtype=bool, count=len(windows))
        covered = np.zeros(len(words), dtype=bool)
        for shift in range(3):
            covered[shift:len(words) - 2 + shift] |= twice
        repeated = int(covered.sum())
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            repeated_lines, repeated, n_lines, len(data) - len(data.translate(None, ASCII_CAPITALS)),
            len(data) - len(data.translate(None, b"0123456789")),
            data.count(b"!") + data.count(b"?"), len(set(words)))


def measure(texts: pa.Array) -> pa.RecordBatch:
    """The statistics of a batch of texts; a null text is empty."""
    found = np.array([text_statistics(t or "") for t in texts.to_pylist()], dtype=np.int64)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in found.reshape(-1, len(FIELDS)).T], FIELDS)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each ``text``; a null text is empty."""
    def add(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *measure(batch["text"]).columns],
                                             ["doc_id", *FIELDS])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        add, "doc_id long, " + ", ".join(f"{f} long" for f in FIELDS))


def ratios(table) -> np.ndarray:
    """Model inputs from a pandas table of statistics: sizes as logarithms, the
    rest per word or per character, so that they don't depend on the length."""
    c = {f: table[f].to_numpy(dtype=float) for f in FIELDS}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.column_stack([
        np.log1p(c["n_words"]), chars / words, c["n_symbols"] / words,
        c["n_dup_lines"] / np.maximum(c["n_lines"], 1), c["n_repeat_words"] / words,
        c["n_capitals"] / chars, c["n_digits"] / chars, c["n_marks"] / words,
        c["n_distinct_words"] / words])


def fold(doc_id: Column | str) -> Column:
    """Which quarter of the documents a row is in, from a checksum of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4))


def learning_labels(labels: DataFrame, column: str, held_out: int = 2) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of the rows that models may learn from.
    Rows without an id or a label are left out; of repeated ids, the largest label counts."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1)
                         & (fold("doc_id") != held_out))
            .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
            .agg(F.max(column).cast("int").alias("label")))


def bounded_sample(rows: DataFrame, size: int):
    """At most ``size`` rows as a pandas table: those with the smallest hashes of their ids.

    Rows are counted first, so that each partition sends its share of them and not a
    full sample.
    """
    place = F.xxhash64("doc_id")
    share = min(1.0, (1.2 * size + 1000) / max(1, rows.count()))
    likely = rows.where(place <= F.lit(min(2**63 - 1, int(-2**63 + share * 2**64))))
    return likely.orderBy(place, "doc_id").limit(size).toPandas()
