"""Group documents whose sets of five-word runs are nearly equal.

Sets are sketched by throwing their elements into bins; bands of the sketch deal
similar sets into common buckets. In each bucket the full sets are compared, in
blocks of limited size, and documents that are linked form groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.rolling import NOT_SPACE, blocks, mix, span_hashes, word_runs
from tablewright.session import cut_lineage

RUN_WORDS = 5
# Sets that share three quarters of their elements meet in one of the 32 bands of
# four coordinates each with a chance of 0.999995.
BANDS, BAND_COORDINATES = 32, 4
# Documents in a block, and text that one task compares.
BLOCK_DOCUMENTS = 256
SHARED_DOCUMENTS = 8
PACK_BYTES = 8 << 20
SKETCH_BYTES = 1 << 20
_EMPTY = np.uint64(2**64 - 1)


def sketch_sets(elements: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """A sketch of each set, with ``size`` coordinates. Two sets agree in each
    coordinate with a chance equal to their similarity.

    Every round throws all elements of a set into random bins until none is empty,
    which takes few rounds for a large set. A bin keeps the smallest value of the
    first round that reaches it. Sets that are still not done after ``size`` rounds
    go on with one bin per round, so every coordinate gets filled.
    """
    found = np.full(len(counts) * size, _EMPTY)
    owner = np.repeat(np.arange(len(counts)) * size, counts)
    for turn in range(2 * size):
        if not len(elements):
            break
        value = mix(elements, 100 + turn)
        place = owner + ((value % np.uint64(size)).astype(np.int64) if turn < size else turn - size)
        empty = found[place] == _EMPTY
        np.minimum.at(found, place[empty], value[empty] >> np.uint64(8))
        if turn < 8 or turn % 8 == 0:
            open_ = (found.reshape(-1, size) == _EMPTY).any(axis=1)[owner // size]
            owner, elements = owner[open_], elements[open_]
    return found.reshape(-1, size)


def shingle_sets(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of five lower-cased words of each text in a block, sorted,
    and how many there are. A text of fewer words has one run, a text without none."""
    runs, counts, words = word_runs(data, lengths, RUN_WORDS, NOT_SPACE)
    text = np.repeat(np.arange(len(lengths)), counts)
    short = np.flatnonzero((words > 0) & (words < RUN_WORDS))
    if len(short):
        for size in np.unique(words[short]):
            some, of, _ = word_runs(data, np.asarray(lengths), int(size), NOT_SPACE)
            first = np.cumsum(of) - of
            these = short[words[short] == size]
            runs, text = np.r_[runs, some[first[these]]], np.r_[text, these]
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.r_[True, (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])][:len(runs)]
    return runs[new], np.bincount(text[new], minlength=len(lengths))


def _sketch(batches):
    for batch in batches:
        texts = [t or b"" for t in batch["text"].to_pylist()]
        for first, data, lengths in blocks(texts, SKETCH_BYTES):
            sets, counts = shingle_sets(data, lengths)
            ends = np.cumsum(counts)
            sketch = sketch_sets(sets, counts, BANDS * BAND_COORDINATES).reshape(-1)
            at = np.arange(len(counts) * BANDS) * BAND_COORDINATES
            bands = span_hashes(sketch, at, at + BAND_COORDINATES)
            bands = mix(bands ^ np.tile(np.arange(BANDS, dtype=np.uint64), len(counts)), 5)
            offsets = pa.array(np.arange(len(counts) + 1) * BANDS, type=pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][first:first + len(counts)], pa.array(counts),
                 *(pa.array(span_hashes(sets, ends - counts, ends, seed).view(np.int64))
                   for seed in (1, 2)),
                 pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64)))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _linked(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets share at least three quarters of all their elements."""
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), np.zeros((len(sets), len(sets)))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, len(values), 8192):
        a, b = np.searchsorted(column, (low, low + 8192))
        holds = np.zeros((len(sets), min(8192, len(values) - low)), dtype=np.float32)
        holds[row[a:b], column[a:b] - low] = 1
        shared += holds @ holds.T
    return 100 * shared >= 75 * (sizes[:, None] + sizes[None, :] - shared)


def _compare(key, table):
    ids, texts = table["doc_id"].to_numpy(), table["text"].to_pylist()
    sets = []
    for _, data, lengths in blocks(texts):
        found, counts = shingle_sets(data, lengths)
        sets += np.split(found, np.cumsum(counts)[:-1])
    bucket = np.column_stack([table[c].to_numpy() for c in ("bucket", "low", "high")])
    order = np.lexsort(bucket.T)
    ends = np.flatnonzero(np.r_[(np.diff(bucket[order], axis=0) != 0).any(axis=1), True]) + 1
    links = [np.empty((0, 2), dtype=np.int64)]
    for rows in np.split(order, ends[:-1]):
        linked = _linked([sets[r] for r in rows])
        # Each document's link to the smallest one it reaches in this block stands for all.
        least, before = ids[rows], None
        while before is None or (least != before).any():
            before, least = least, np.where(linked, least[None, :], least[:, None]).min(axis=1)
        other = least != ids[rows]
        links.append(np.column_stack([ids[rows][other], least[other]]))
    links = np.unique(np.concatenate(links), axis=0)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _compared(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Links within blocks of documents (``first_id``, ``bucket``, ``low``, ``high``),
    several small blocks to a task."""
    blocks = cut_lineage(blocks.join(docs.select(
        F.col("doc_id").alias("first_id"), F.octet_length("text").alias("bytes")), "first_id"), "blocks")
    packs = max(1, math.ceil((blocks.agg(F.sum("bytes")).first()[0] or 0) / PACK_BYTES))
    texts = docs.join(blocks.drop("bytes").hint("merge"), docs["doc_id"] == blocks["first_id"]).select(
        "doc_id", "text", "bucket", "low", "high",
        F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(packs)).alias("pack"))
    return cut_lineage(texts.groupBy("pack").applyInArrow(_compare, "a long, b long"), "found-links")


def _dealt(size: Column | str, salt: int) -> Column:
    """One of so many numbers that blocks of ``size`` rows get about BLOCK_DOCUMENTS."""
    return F.pmod(F.xxhash64("first_id", "bucket", F.lit(salt)), F.ceil(F.col(size) / BLOCK_DOCUMENTS))


def _at_home(members: DataFrame) -> DataFrame:
    """Blocks of the largest bucket of each document. A few documents of a bucket stand
    in all of its blocks, so that near copies in different blocks still meet."""
    home = members.groupBy("first_id").agg(F.max(F.struct("size", "bucket")).alias("home")).select("first_id", "home.*")
    parts = F.ceil(F.col("size") / BLOCK_DOCUMENTS)
    shared = (parts > 1) & (F.pmod(F.xxhash64("first_id"), F.col("size")) < SHARED_DOCUMENTS)
    everywhere = F.sequence(F.lit(0).cast("long"), parts - 1)
    return home.select("first_id", "bucket", F.lit(0).cast("long").alias("low"),
                       F.explode(F.when(shared, everywhere).otherwise(F.array(_dealt("size", 0)))).alias("high"))


def _across_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks that bring together all documents of a bucket that are in different groups.

    Those outside a bucket's largest group are few; each block has some of them, and
    some of all.
    """
    named = members.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").withColumn(
        "component", F.coalesce("component", "first_id"))
    largest = (named.groupBy("bucket", "component").agg(F.count("*").alias("n"))
               .groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("size"))
               .select("bucket", F.col("most.component").alias("most"), (F.col("size") - F.col("most.n")).alias("others"))
               .where("others > 0"))
    named = named.join(largest, "bucket")
    counts = [F.sequence(F.lit(0).cast("long"), F.ceil(F.col(c) / BLOCK_DOCUMENTS) - 1) for c in ("others", "size")]
    as_any = named.select("first_id", "bucket", F.explode(counts[0]).alias("low"), _dealt("size", 1).alias("high"))
    as_other = named.where("component != most").select(
        "first_id", "bucket", _dealt("others", 2).alias("low"), F.explode(counts[1]).alias("high"))
    return as_any.union(as_other).distinct()


def _links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between different sets, each named by the first document that has it.

    Each text is first compared in one bucket only, which brings most near copies
    together. Then only buckets with documents of different groups are left.
    """
    members = sets.select("first_id", F.explode("bands").alias("bucket"))
    name = F.xxhash64("first_id")
    buckets = (members.groupBy("bucket")
               .agg(F.count("*").alias("size"), F.bit_xor(name).alias("x"),
                    F.sum(F.shiftright(name, 16)).alias("s"))
               .where("size > 1")
               # Copies mostly share many buckets; one of those with equal members is enough.
               .groupBy("size", "x", "s").agg(F.min("bucket").alias("bucket")))
    members = cut_lineage(members.join(buckets.select("bucket", "size"), "bucket"), "buckets")
    # All texts are shuffled once; the comparisons read only those that share a bucket.
    docs = cut_lineage(docs.join(members.select(F.col("first_id").alias("doc_id")).distinct().hint("merge"),
                                 "doc_id", "left_semi"), "texts-to-compare")
    links = _compared(docs, _at_home(members))
    return links.union(_compared(docs, _across_groups(members, connected_components(links))))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents are linked if their sets of five-word runs share at least 75 of
    100 elements; links of links belong to the same group. Reads ``doc_id`` and
    ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``n_shingles`` (size of the set) and ``component_id`` (the smallest id of the
    group). Texts without words, null texts and rows without an id are linked with
    nothing. Rows that repeat an id are the same document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    sketches = cut_lineage(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    sets = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
            .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")))
    groups = connected_components(_links(docs.dropna(subset=["doc_id", "text"]), sets))
    named = (sets.select("set_a", "set_b", "first_id")
             .join(groups, F.col("first_id") == F.col("node"), "left")
             .select("set_a", "set_b", F.coalesce("component", "first_id").alias("group_id")))
    linked = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("group_id"))
    return (sketches.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce(linked, "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group, with all columns."""
    later = (group_near_duplicates(docs).where("doc_id != component_id")
             .select(F.col("doc_id").alias("later_id")).distinct())
    return docs.join(later, docs["doc_id"] == later["later_id"], "left_anti")


def near_duplicate_report(spark, tables_dir: str) -> DataFrame:
    """Per document: the size of its set, its group, and whether it is the one to keep."""
    found = group_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("kept", F.expr("doc_id <=> component_id"))
