"""Turn texts into fill-in-the-middle examples, and back.

A text is cut at two places between units, a unit being a run of ASCII letters or
one other character. The three parts are written in another order, each behind a
mark, so that a model that reads from left to right learns to fill the middle in.

The cuts are found with a wavelet matrix over the classes of a text's bytes: the
ranks of two classes add up to the units before a place, and bisection on them
finds the place where a given unit begins. No list of units is ever made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.rolling import blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
BLOCK_BYTES = 4 << 20

# Classes of the bytes of UTF-8 text. The first two begin a unit, the last doesn't
# even begin a character.
OTHER, FIRST_LETTER, LETTER, INSIDE = range(4)
_CLASSES = np.full(256, OTHER, dtype=np.uint8)
_CLASSES[[*range(65, 91), *range(97, 123)]] = LETTER
_CLASSES[128:192] = INSIDE


class WaveletMatrix:
    """Counts of each symbol before any place of a sequence of small numbers.

    Each level keeps one bit of every symbol, packed, with the number of ones before
    each word of 64; the next level has the symbols with a zero first.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(ones) // 64 + 1, dtype=np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            counts = np.bitwise_count(words).astype(np.int64)
            before = np.cumsum(counts) - counts
            self.levels.append((bit, words, before, len(ones) - int(counts.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each of ``places``."""
        first, places = np.zeros(1, dtype=np.int64), np.asarray(places, dtype=np.int64)
        for bit, words, before, zeros in self.levels:
            def ones(at):
                low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                return before[at >> 6] + np.bitwise_count(words[at >> 6] & low)
            if symbol >> bit & 1:
                first, places = zeros + ones(first), zeros + ones(places)
            else:
                first, places = first - ones(first), places - ones(places)
        return places - first


class UnitIndex:
    """Units and characters of the texts in a block, counted by ranks."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        classes = _CLASSES[data]
        letters = np.flatnonzero(classes == LETTER)
        begins = np.ones(len(letters), dtype=bool)
        begins[1:] = np.diff(letters) > 1
        classes[letters[begins]] = FIRST_LETTER
        # A letter that begins a text begins a word, whatever stands before it.
        starts = starts[starts < len(classes)]
        classes[starts[classes[starts] == LETTER]] = FIRST_LETTER
        self.matrix = WaveletMatrix(classes, 2)

    def units(self, places: np.ndarray) -> np.ndarray:
        """How many units begin before each place."""
        return self.matrix.rank(OTHER, places) + self.matrix.rank(FIRST_LETTER, places)

    def characters(self, places: np.ndarray) -> np.ndarray:
        """How many characters begin before each place."""
        return places - self.matrix.rank(INSIDE, places)

    def place_after(self, units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each text's first ``units`` units end, by bisection."""
        wanted, low, high = self.units(starts) + units, starts.copy(), ends.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.units(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def _rearrange(texts: list[bytes], draws: np.ndarray) -> pa.RecordBatch:
    """Cut and reorder the texts of a block; ``draws`` has four numbers for each."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    index = UnitIndex(data, starts)
    n = index.units(ends) - index.units(starts)
    low, high = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1).T
    cuts = [index.place_after(k, starts, ends) for k in (low, high)]
    characters = np.diff([index.characters(p) for p in (starts, *cuts)], axis=0)
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    plain = (sizes == 0) | (draws[:, 2] % 100 >= 100 - PLAIN_PERCENT)
    plain |= np.array([any(m in t for m in marks) for t in texts], dtype=bool)
    suffix_first = draws[:, 3] % 100 < SUFFIX_FIRST_PERCENT
    forms, outputs = [], []
    for text, is_plain, is_spm, a, b in zip(texts, plain.tolist(), suffix_first.tolist(),
                                            *((c - starts).tolist() for c in cuts)):
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        p, s, m = marks
        forms.append("plain" if is_plain else "spm" if is_spm else "psm")
        outputs.append(text if is_plain else b"".join(
            (s, suffix, p, prefix, m, middle) if is_spm else (p, prefix, s, suffix, m, middle)))
    return pa.RecordBatch.from_arrays(
        [pa.array(n), pa.array(forms), *(pa.array(c, mask=plain) for c in characters),
         pa.array(outputs, type=pa.binary())],
        ["n", "form", "prefix_chars", "middle_chars", "output"])


def rearrange_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One example per document: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text as it is, which also holds for empty texts and for those that
    contain a mark. The cuts and the form follow from ``seed`` and ``doc_id`` alone, so
    repeated rows give equal examples; a row without an id counts as one with an empty
    id. A null text is empty. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def work(batches):
        for batch in batches:
            texts = [t or b"" for t in batch["text"].to_pylist()]
            numbers = np.column_stack([batch[f"draw{i}"].to_numpy() for i in range(4)])
            for first, _, lengths in blocks(texts, BLOCK_BYTES):
                part = slice(first, first + len(lengths))
                found = _rearrange(texts[part], numbers[part])
                yield pa.RecordBatch.from_arrays([batch["doc_id"][part], *found.columns],
                                                 ["doc_id", *found.schema.names])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), *draws)
    return rows.mapInArrow(work, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                 "output binary").withColumn("output", F.col("output").cast("string"))


def restore_text(output: Column | str, form: Column | str) -> Column:
    """The text from which an example was made."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # Marks begin with the only "<" in them, so they are found wherever a cut lies.
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def fill_in_middle_report(spark, tables_dir: str) -> DataFrame:
    """Per document: units, form and sizes of its example, and digests of the example
    and of the text restored from it."""
    made = rearrange_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore_text("output", "form"), 256).alias("restored_sha256"))
