"""Remove passages that an earlier document already holds, as paths of a word graph.

In the graph each window of ``length`` words is an edge, from its first words to
its last ones; a document is a walk. Most of a graph is plain paths without a
branch, so it is built compacted: windows in a row with the same anchor (see
``rolling.anchored_segments``) form a path with one label. Documents that hold an
anchor join there. If they all walk the same path it stays whole; where walks
part, the paths of that anchor are taken apart into single edges. Each path and
edge keeps the coordinates of its first source, which tell what to remove where.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.rolling import NOT_SPACE, anchored_segments, blocks, find_words, span_hashes, word_hashes
from tablewright.session import cut_lineage

ANCHOR_WORDS = 10
_NO_ID = 2**63 - 1
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SPAN = "start: int, end: int, source_id: long, source_start: int"


def _word_blocks(texts: list[bytes]):
    """Of each block of texts: the first one, words per text and the words' hashes."""
    for first, data, lengths in blocks(texts):
        start, end, counts = find_words(data, lengths, NOT_SPACE)
        yield first, counts, word_hashes(data, start, end)


def _labels(tokens, start, end) -> list[pa.Array]:
    """Two hashes that together name a run of words."""
    return [pa.array(span_hashes(tokens, start, end, seed).view(np.int64)) for seed in (1, 2)]


def _paths(docs: DataFrame, length: int) -> DataFrame:
    """The paths that documents walk: where each starts, its edges, anchor and label."""
    def walk(batches):
        for batch in batches:
            texts = [t or b"" for t in batch["text"].to_pylist()]
            for first, counts, tokens in _word_blocks(texts):
                start, edges, anchor = anchored_segments(tokens, counts, length, ANCHOR_WORDS)
                ends = np.cumsum(counts)
                row = np.searchsorted(ends, start, side="right")
                who = pa.array(row + first)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(who), batch["text_key"].take(who),
                     pa.array((start - ends[row] + counts[row]).astype(np.int32)),
                     pa.array(edges.astype(np.int32)), pa.array(anchor.view(np.int64)),
                     *_labels(tokens, start, start + edges + length - 1)],
                    ["doc_id", "text_key", "start", "edges", "anchor", "label_a", "label_b"])

    return docs.mapInArrow(walk, "doc_id long, text_key long, start int, edges int, anchor long, "
                                 "label_a long, label_b long")


def _single_edges(docs: DataFrame, paths: DataFrame, length: int) -> DataFrame:
    """The edges of given paths, each with its label and place."""
    def take_apart(batches):
        for batch in batches:
            texts, paths = batch["text"].to_pylist(), batch["paths"].to_pylist()
            for first, counts, tokens in _word_blocks(texts):
                begin = np.cumsum(counts) - counts
                parts = [(first + i, b + p["start"], p["edges"], p["start"])
                         for i, b in enumerate(begin.tolist()) for p in paths[first + i]]
                row, at, edges, place = np.array(parts, dtype=np.int64).reshape(-1, 4).T
                step = np.arange(int(edges.sum())) - np.repeat(np.cumsum(edges) - edges, edges)
                at, who = np.repeat(at, edges) + step, pa.array(np.repeat(row, edges))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(who), batch["text_key"].take(who),
                     pa.array((np.repeat(place, edges) + step).astype(np.int32)),
                     *_labels(tokens, at, at + length)],
                    ["doc_id", "text_key", "start", "label_a", "label_b"])

    walked = paths.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "edges")).alias("paths"))
    return docs.join(walked, ["doc_id", "text_key"]).mapInArrow(
        take_apart, "doc_id long, text_key long, start int, label_a long, label_b long")


def _repeated(walks: DataFrame, label: list[str], size) -> DataFrame:
    """Walks whose label an earlier document has as well, with the first source."""
    first = walks.groupBy(*label).agg(F.min(F.struct("doc_id", "start")).alias("source"))
    return (walks.join(first, label).where("doc_id > source.doc_id")
            .select("doc_id", "text_key", "start", (F.col("start") + size).alias("end"),
                    F.col("source.doc_id").alias("source_id"),
                    F.col("source.start").alias("source_start")))


def _join_spans(spans: list[dict]) -> list[dict]:
    """Spans in a row that continue in the same source, made one."""
    joined: list[dict] = []
    for s in sorted(spans, key=lambda s: (s["source_id"], s["source_start"] - s["start"], s["start"])):
        last = joined[-1] if joined else None
        if (last and last["source_id"] == s["source_id"] and s["start"] <= last["end"]
                and last["source_start"] - last["start"] == s["source_start"] - s["start"]):
            last["end"] = max(last["end"], s["end"])
        else:
            joined.append(dict(s))
    return sorted(joined, key=lambda s: (s["start"], s["end"]))


def _keyed(docs: DataFrame) -> DataFrame:
    """Ids and texts without nulls, with a key that tells apart texts of the same id."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
        F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary")).alias("text"),
    ).withColumn("text_key", F.xxhash64("text"))


def _find_spans(docs: DataFrame, length: int) -> DataFrame:
    """The repeated spans of each keyed document that has any."""
    if length <= ANCHOR_WORDS:
        raise ValueError(f"length must be over {ANCHOR_WORDS} words")
    paths = cut_lineage(_paths(docs, length), "paths")

    # Only paths through anchors of several documents can repeat.
    meeting = paths.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    paths = cut_lineage(paths.join(meeting.where("low < high").select("anchor"), "anchor"), "meeting")
    whole = _repeated(paths, ["anchor", "label_a", "label_b"], F.col("edges") + (length - 1))

    sources = paths.groupBy("anchor", "label_a", "label_b").agg(F.min("doc_id").alias("doc_id"))
    branching = sources.groupBy("anchor").agg(F.count("*").alias("paths")).where("paths > 1")
    # A document may walk a path more than once: all its places in the first one count.
    parted = paths.join(sources.join(branching, "anchor"),
                        ["doc_id", "anchor", "label_a", "label_b"], "left_semi")
    edges = cut_lineage(_single_edges(docs, parted, length), "edges")
    return (whole.union(_repeated(edges, ["label_a", "label_b"], F.lit(length)))
            .groupBy("doc_id", "text_key")
            .agg(F.collect_list(F.struct("start", "end", "source_id", "source_start")).alias("spans")))


def _gone(n_words: int, spans: list[dict]) -> np.ndarray:
    """Which words of a text its spans cover."""
    edge = np.zeros(n_words + 1, dtype=np.int64)
    for span in spans:
        edge[span["start"]] += 1
        edge[span["end"]] -= 1
    return np.cumsum(edge)[:-1] > 0


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word covered by a run of ``length`` words that also starts in a
    document with a smaller ``doc_id``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Words stand between
    ASCII white space. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed``, ``spans`` (repeated word ranges with the document and word where
    they first stand) and ``kept`` (the other words, joined by single spaces). A
    null text has no words. Rows with the same id count as one document and don't
    remove each other's text. Rows without an id come after all others.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("source_id", pa.int64()),
                               ("source_start", pa.int32())]))

    def cut(batches):
        for batch in batches:
            sizes, removed, found, kept = [], [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                words = text.split()
                joined = _join_spans(spans or [])
                left = words
                if joined:
                    left = [words[i] for i in np.flatnonzero(~_gone(len(words), joined))]
                sizes.append(len(words))
                removed.append(len(words) - len(left))
                found.append(joined)
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(found, kind), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "spans", "kept"])

    docs = _keyed(docs)
    return (docs.join(_find_spans(docs, length), ["doc_id", "text_key"], "left")
            .mapInArrow(cut, f"doc_id long, n_words long, n_removed long, "
                             f"spans array<struct<{_SPAN}>>, kept string")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID))))


def cut_words(text: str, spans: list[dict]) -> str:
    """A text without the words of its spans and the white space after them."""
    data, kept = text.encode(), []
    words = [m.span() for m in _WORD.finditer(data)]
    gone = _gone(len(words), spans)
    change = np.flatnonzero(np.diff(np.r_[False, gone]))
    at = 0
    for start, end in zip(change[::2], [*change[1::2], None][:len(change[::2])]):
        kept.append(data[at:words[start][0]])
        at = len(data) if end is None else words[end][0]
    return b"".join([*kept, data[at:]]).decode()


def replace_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """The same rows and columns, with repeated passages cut out of ``text``.

    See ``remove_repeated_passages`` for what counts as repeated. The white space
    between the other words stays. ``n_chars``, if there is one, is counted anew.
    """
    names = docs.columns
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    keyed = _keyed(rows)
    rows = rows.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
                       F.xxhash64(F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary")))
                       .alias("text_key"), "row")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None or t is None else cut_words(t, s)
                          for t, s in zip(texts, spans)], dtype=object)

    spans = _find_spans(keyed, length)
    new = rows.join(spans, ["doc_id", "text_key"], "left").select("row", cut("row.text", "spans").alias("cut"))
    columns = {n: F.col("row")[n] for n in names} | {"text": F.col("cut")}
    if "n_chars" in names:
        columns["n_chars"] = F.length("cut").cast(docs.schema["n_chars"].dataType)
    return new.select(*(c.alias(n) for n, c in columns.items()))


def repeated_passages_report(spark, tables_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document already holds, and a
    digest of what is left."""
    found = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
