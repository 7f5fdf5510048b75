"""Find training documents that hold passages of benchmark items.

Each batch of training documents is a shard with its own suffix array, over the
words that occur in the benchmark at all. Every suffix of every test item is
looked up there by binary search. Test items are few and small, so each task
holds all of them; documents are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.rolling import ALPHANUMERIC, LOWER, blocks, find_words, word_hashes
from tablewright.llm.suffixes import order_names

WINDOW = 10
# Every task holds the whole benchmark; beyond this size it must be given in parts.
BENCHMARK_BYTES = 256 << 20

_RESULT = ("doc_id long, n_words long, n_hit long, items array<string>, "
           "matches array<struct<item: string, start: int, words: int>>")
_MATCHES = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("words", pa.int32())]))


def _hash_words(texts: list[bytes], name=lambda hashes: hashes) -> tuple[np.ndarray, np.ndarray]:
    """What ``name`` makes of the hashes of all words, block by block, and the words of each text."""
    names, counts = [name(np.empty(0, np.uint64))], [np.empty(0, np.int64)]
    for _, data, lengths in blocks(texts):
        start, end, count = find_words(data, lengths, ALPHANUMERIC)
        names.append(name(word_hashes(LOWER[data], start, end)))
        counts.append(count)
    return np.concatenate(names), np.concatenate(counts)


class TestItems:
    """The words of all items as numbers from 2 on, with 1 after each item."""

    def __init__(self, names: list[str], texts: list[bytes], window: int):
        hashes, counts = _hash_words(texts)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        self.names, self.window = names, window
        item = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
        left = counts[item] - place
        # An item shorter than a window is one window; suffixes without one aren't searched.
        wanted = np.minimum(counts[item], window)
        starts = left >= wanted
        self.words = np.r_[numbers + 2, 0]
        self.suffix, self.item, self.place = np.flatnonzero(starts), item[starts], place[starts]
        self.depth = wanted[starts]
        self.shortest = int(wanted.min()) if len(wanted) else window

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of training words; 1 for those that no item has."""
        if not len(self.vocabulary):
            return np.ones(len(hashes), dtype=np.int32)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 2, 1).astype(np.int32)


def _bound(text, array, low, high, depth, wanted, after: bool) -> np.ndarray:
    """First position in array[low:high] whose suffix has, ``depth`` words on, a word
    that isn't below the wanted one (or is above it, for ``after``)."""
    low, high = low.copy(), high.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        found = text[np.minimum(array[middle] + depth, len(text) - 1)]
        below = found <= wanted[open_] if after else found < wanted[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low


def search(items: TestItems, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in a shard where a test suffix occurs to its window's depth: the
    number of the suffix and the position in the text."""
    array = order_names(text)
    active = np.arange(len(items.suffix))
    low, high = np.zeros(len(active), np.int64), np.full(len(active), len(text))
    for depth in range(items.window):
        going = active[(items.depth[active] > depth) & (low[active] < high[active])]
        if not len(going):
            break
        wanted = items.words[items.suffix[going] + depth]
        begin = _bound(text, array, low[going], high[going], depth, wanted, False)
        high[going] = _bound(text, array, begin, high[going], depth, wanted, True)
        low[going] = begin
    size = np.maximum(high - low, 0)
    ends = np.cumsum(size)
    suffix = np.repeat(np.arange(len(size)), size)
    at = np.repeat(low - ends + size, size) + np.arange(int(ends[-1]) if len(ends) else 0)
    return suffix, array[at]


def _shard(words: np.ndarray, counts: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of benchmark words that are long enough to match, with a cut after
    each and the end mark last, and where each word stands among all words."""
    known = words > 1
    opens = np.zeros(len(words) + 1, dtype=bool)
    opens[np.cumsum(counts)] = opens[0] = True
    begin = np.flatnonzero(known & (opens[:-1] | ~np.r_[False, known[:-1]]))
    end = np.flatnonzero(known & (opens[1:] | ~np.r_[known[1:], False])) + 1
    long = end - begin >= shortest
    begin, size = begin[long], (end - begin)[long] + 1
    at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
    text = words[np.minimum(at, len(words) - 1)]
    text[np.cumsum(size) - 1] = 1
    return np.r_[text, 0], at


def _passage_finder(benchmark: DataFrame, window: int):
    """A function that looks up all items in a batch with ``doc_id`` and ``text`` (as bytes)."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.col("text").cast("binary").alias("text")).where("text is not null")
    size = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; give it in parts of at most "
                         f"{BENCHMARK_BYTES}")
    rows = items.distinct().collect()
    tests = TestItems([r["item"] for r in rows], [bytes(r["text"]) for r in rows], window)
    shared = benchmark.sparkSession.sparkContext.broadcast(tests)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        tests = shared.value
        words, counts = _hash_words([t or b"" for t in batch["text"].to_pylist()], tests.number)
        # Before each word, the passages that begin there less those that end.
        edge, found = np.zeros(len(words) + 1, dtype=np.int32), [[] for _ in counts]
        if len(words) and len(tests.suffix):
            text, place = _shard(words, counts, tests.shortest)
            suffix, at = search(tests, text)
            first, size = place[at], tests.depth[suffix]
            np.add.at(edge, first, 1)
            np.add.at(edge, first + size, -1)
            # Windows in a row, of an item and in the text, are one longer match.
            item, shift = tests.item[suffix], first - tests.place[suffix]
            order = np.lexsort((first, shift, item))
            item, shift, first, size = item[order], shift[order], first[order], size[order]
            new = np.r_[True, (np.diff(item) != 0) | (np.diff(shift) != 0)
                        | (np.diff(first) != 1)][:len(item)]
            last = np.r_[new[1:], True][:len(item)]
            ends = np.cumsum(counts)
            for i, a, b in zip(item[new].tolist(), first[new].tolist(),
                               (first + size)[last].tolist()):
                row = int(np.searchsorted(ends, a, side="right"))
                found[row].append({"item": tests.names[i], "words": b - a,
                                   "start": a - int(ends[row] - counts[row])})
        hit = np.flatnonzero(np.cumsum(edge, out=edge) > 0)
        ends = np.cumsum(counts)
        n_hit = np.searchsorted(hit, ends) - np.searchsorted(hit, ends - counts)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts), pa.array(n_hit),
             pa.array([sorted({m["item"] for m in f}) for f in found], pa.list_(pa.string())),
             pa.array(found, _MATCHES)], ["doc_id", "n_words", "n_hit", "items", "matches"])

    return find


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                            window: int = WINDOW) -> DataFrame:
    """Words of each document that stand in a passage of a benchmark item.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored. Words are runs of letters and digits
    and count without case (of A to Z). A passage is ``window`` words of an item in
    a row, or the whole of a shorter one. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside passages), ``items`` (ids of
    the items found, sorted) and ``matches`` (the longest verbatim matches, with
    their first word and length). A null text has no words.
    """
    find = _passage_finder(benchmark, window)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(lambda batches: map(find, batches), _RESULT)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows whose text holds no benchmark passage, with all their columns.

    Rows are judged where they are read, so that no text is shuffled.
    """
    find = _passage_finder(benchmark, window)

    def keep(batches):
        for batch in batches:
            found = find(pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"].cast(pa.binary())], ["doc_id", "text"]))
            yield batch.filter(pc.equal(found["n_hit"], 0))

    return docs.mapInArrow(keep, docs.schema)


def contamination_report(spark, tables_dir: str) -> DataFrame:
    """Per document: how many of its words a benchmark passage covers, and of which items."""
    found = find_benchmark_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                    spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
