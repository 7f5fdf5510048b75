"""Find license notices in documents.

Texts are compared by their runs of five words. Each document is cut into
overlapping windows that are long enough to hold a template at any offset, and
the smallest hashes of a window's runs are compared with those of the templates.
One equal hash is enough for a candidate; the number of hashes follows from how
similar a window with a match is at least. Candidates are then checked exactly.
Texts without any run of a template are passed over. Notices of fewer than five
words are found as one whole run. Where similar notices match the same words, as
those of two versions of a license do, the one that fits best counts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.license_texts import NOTICES
from tablewright.llm.rolling import ALPHANUMERIC, blocks, mix, word_runs

RUN_WORDS = 5
CONTAINMENT = 0.75
# Chance that the hashes miss a window that holds a notice.
MISSED = 1e-6


class Template:
    def __init__(self, name: str, text: str):
        data = text.encode()
        block = np.frombuffer(data, dtype=np.uint8), np.array([len(data)])
        words = int(word_runs(*block, 1, ALPHANUMERIC)[2][0])
        if not words:
            raise ValueError(f"the notice {name} has no words")
        self.run_words = min(words, RUN_WORDS)
        runs, _, _ = word_runs(*block, self.run_words, ALPHANUMERIC)
        self.name, self.runs = name, np.unique(runs)
        # Windows hold two strides of run starts, so one of them holds the whole notice.
        self.stride = len(runs)
        self.needed = math.ceil(CONTAINMENT * len(self.runs))
        similarity = self.needed / (2 * self.stride + len(self.runs) - self.needed)
        self.hashes = math.ceil(math.log(MISSED) / math.log(1 - similarity))


def _windows(runs: np.ndarray, counts: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """First run of each stride, and whether the next stride is of the same text."""
    strides = -(-counts // stride)
    text = np.repeat(np.arange(len(counts)), strides)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(strides) - strides, strides)) * stride
    return first + (np.cumsum(counts) - counts)[text], np.r_[text[1:] == text[:-1], False]


def _best(matches: list[tuple]) -> list[dict]:
    """Of (fit, places, match), the matches whose places no better one explains."""
    kept: list[tuple] = []
    for fit, places, match in sorted(matches, key=lambda m: (-m[0], m[2]["start"], m[2]["license"])):
        if all(2 * len(places & other) <= len(places) for other, _ in kept):
            kept.append((places, match))
    return sorted((m for _, m in kept), key=lambda m: (m["start"], m["license"]))


def find_notices(docs: DataFrame, notices: dict[str, str | tuple[str, ...]] | None = None) -> DataFrame:
    """License notices in each ``text``.

    Returns one row per input row: ``doc_id``, ``licenses`` (names found, sorted)
    and ``matches`` (name, first word, number of words searched and the share of
    the notice's five-word runs found there, at least 0.75). Words are runs of
    letters and digits without case. Other columns are ignored; a null text has no
    notice. ``notices`` has one or several texts for each name.
    """
    every = [Template(n, t) for n, texts in (notices or NOTICES).items()
             for t in ([texts] if isinstance(texts, str) else texts)]
    templates = [t for t in every if t.run_words == RUN_WORDS]
    short = [t for t in every if t.run_words < RUN_WORDS]
    known = np.unique(np.concatenate([np.empty(0, np.uint64), *(t.runs for t in templates)]))
    factors = mix(np.arange(max((t.hashes for t in templates), default=0)), 11) | np.uint64(1)
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()),
                               ("words", pa.int32()), ("share", pa.float64())]))

    def candidates(runs, counts):
        """Template and run span of each window with an equal smallest hash."""
        for stride in {t.stride for t in templates}:
            first, joined = _windows(runs, counts, stride)
            end = np.r_[first[1:], len(runs)]
            end = np.where(joined, np.r_[end[1:], len(runs)], end)
            same = [t for t in templates if t.stride == stride]
            hit = np.zeros((len(same), len(first)), dtype=bool)
            for k in range(max(t.hashes for t in same)):
                hashed = runs * factors[k]
                least = np.minimum.reduceat(hashed, first)
                least[:-1] = np.where(joined[:-1], np.minimum(least[:-1], least[1:]), least[:-1])
                for i, t in enumerate(same):
                    if k < t.hashes:
                        hit[i] |= least == (t.runs * factors[k]).min()
            for i, t in enumerate(same):
                for w in np.flatnonzero(hit[i]):
                    yield t, int(first[w]), int(end[w])

    def scan(batches):
        for batch in batches:
            texts = [t or b"" for t in batch["text"].to_pylist()]
            found, whole = [[] for _ in texts], [[] for _ in texts]
            for at, data, lengths in blocks(texts):
                for size in {t.run_words for t in short}:
                    runs, counts, _ = word_runs(data, lengths, size, ALPHANUMERIC)
                    ends = np.cumsum(counts)
                    for template in (t for t in short if t.run_words == size):
                        for place in np.flatnonzero(runs == template.runs[0]).tolist():
                            row = int(np.searchsorted(ends, place, side="right"))
                            whole[at + row].append({
                                "license": template.name, "start": place - int(ends[row] - counts[row]),
                                "words": size, "share": 1.0})
                runs, counts, _ = word_runs(data, lengths, RUN_WORDS, ALPHANUMERIC)
                if not len(runs) or not len(known):
                    continue
                row = np.repeat(np.arange(len(counts)), counts)
                hit = known[np.minimum(np.searchsorted(known, runs), len(known) - 1)] == runs
                rows = np.unique(row[hit])
                if not len(rows):
                    continue
                runs, counts = runs[np.isin(row, rows)], counts[rows]
                ends = np.cumsum(counts)
                for template, first, end in candidates(runs, counts):
                    inside = np.flatnonzero(np.isin(runs[first:end], template.runs))
                    shared = len(np.unique(runs[first:end][inside]))
                    if shared < template.needed:
                        continue
                    row = int(np.searchsorted(ends, first, side="right"))
                    places = inside + first - int(ends[row] - counts[row])
                    found[at + int(rows[row])].append((2 * shared - len(template.runs), {*places.tolist()}, {
                        "license": template.name, "start": int(places[0]),
                        "words": int(places[-1] - places[0]) + RUN_WORDS,
                        "share": shared / len(template.runs)}))
            found = [_best(f) + w for f, w in zip(found, whole)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([sorted({m["license"] for m in f}) for f in found],
                                           pa.list_(pa.string())),
                 pa.array(found, kind)], ["doc_id", "licenses", "matches"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(scan, "doc_id long, licenses array<string>, "
                          "matches array<struct<license: string, start: int, words: int, share: double>>")


def license_report(spark, tables_dir: str) -> DataFrame:
    """Per document: the licenses whose notices it carries, and where."""
    return find_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
