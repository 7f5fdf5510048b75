"""A manifest of a dataset: one digest that stands for all of its documents.

Every document is a leaf of its source's tree. Runs of three nodes become one node,
level by level, until one is left; the sources' last nodes form a tree of their own,
whose last node is the root. A document is checked against the root with the digests
of its siblings on the way up, without reading any other document.

A leaf's place is the number of smaller ids in its source. Bitmaps of the ids, one
word of 64 at a time, with the number of ids before each word, answer that without
sorting any documents. Seven levels are then reduced at once: the nodes below a
common ancestor meet in one array, keyed by their slots.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.ids import number_rows
from tablewright.session import cut_lineage

FANOUT = 3
STEP_LEVELS = 7  # levels reduced in one array, of 3**7 nodes at most
_ID_BITS = 6  # a word of a bitmap holds 64 ids
_NO_ID = -(1 << 58)  # the word of rows without an id, before all others
_PATH = "array<struct<left:string,right:string>>"


def leaf_digest(*fields: Column | str) -> Column:
    """Digest of a document: of each field's size in bytes, a colon and its value, or
    of ``-`` for a null."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reduce_levels(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and ``levels`` levels above them."""
    found = [nodes]
    for _ in range(levels):
        below = found[-1]
        found.append([_digest(*below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return found


def siblings(found: list[list[str]], slot: int) -> list[tuple[str, str]]:
    """What stands left and right of a node in its run, and of each node above it."""
    path = []
    for nodes in found[:-1]:
        first = slot - slot % FANOUT
        path.append(("".join(nodes[first:slot]), "".join(nodes[slot + 1:first + FANOUT])))
        slot //= FANOUT
    return path


# ------------------------------------------------------------ places of leaves

def _id_words(rows: DataFrame) -> DataFrame:
    """Bitmaps of the ids of each tree: ``tree``, ``word``, ``bits``, and ``before``, the
    number of ids in earlier words.

    Counts are summed up per range of 65,536 words, then per range of ranges, so that
    no sum runs over more than that many rows, however many ids a tree has.
    """
    words = cut_lineage(rows.groupBy("tree", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")),
                        "id-words")
    levels = [words.select("tree", "word", F.bit_count("bits").cast("long").alias("n"))]
    for _ in range(3):
        levels.append(levels[-1].groupBy("tree", F.shiftright("word", 16).alias("word")).agg(F.sum("n").alias("n")))
    before = None
    for level in reversed(levels):
        level = level.withColumn("range", F.lit(0) if before is None else F.shiftright("word", 16))
        earlier = Window.partitionBy("tree", "range").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
        level = level.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        if before is not None:
            above = before.select("tree", F.col("word").alias("range"), F.col("before").alias("above"))
            level = level.join(above, ["tree", "range"]).withColumn("before", F.col("before") + F.col("above"))
        before = level.select("tree", "word", "before")
    return words.join(before, ["tree", "word"])


def place_leaves(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``slot``, the number of smaller ids in a row's ``tree``; and return the number
    of leaves, ``n``, of each tree. Reads ``tree`` and ``doc_id``; rows without an id
    share the first slot."""
    rows = rows.withColumns({
        "word": F.coalesce(F.shiftright("doc_id", _ID_BITS), F.lit(_NO_ID)),
        "bit": F.coalesce(F.expr(f"int(doc_id & {(1 << _ID_BITS) - 1})"), F.lit(0))})
    words = cut_lineage(_id_words(rows), "id-directory")
    lower = F.expr("bits & ~shiftleft(-1L, bit)")
    placed = (rows.join(words, ["tree", "word"])
              .withColumn("slot", F.col("before") + F.bit_count(lower)).drop("word", "bit", "bits", "before"))
    return placed, words.groupBy("tree").agg(F.sum(F.bit_count("bits")).alias("n"))


# ------------------------------------------------------------ up and down the trees

def _levels(nodes: int) -> int:
    levels = 0
    while FANOUT ** levels < nodes:
        levels += 1
    return levels


def _arrays(nodes: DataFrame, sizes: DataFrame, *carried: str) -> DataFrame:
    """The nodes below each common ancestor, as arrays keyed by slot."""
    block = F.expr(f"slot div {FANOUT ** STEP_LEVELS}")
    arrays = nodes.groupBy("tree", block.alias("block")).agg(
        F.collect_list(F.struct("slot", "digest", *carried)).alias("nodes"))
    return cut_lineage(arrays.join(sizes, "tree"), "slot-arrays")


def _slots(column: pa.ListArray, row: int) -> tuple[pa.StructArray, list[int], list[str]]:
    """The entries of a row's array, the place of each among its slots, and the digest
    of each slot: the smallest of those that share it."""
    entries = column[row].values
    digests: dict[int, str] = {}
    slots = entries.field("slot").to_pylist()
    for slot, digest in zip(slots, entries.field("digest").to_pylist()):
        digests[slot] = min(digest, digests.get(slot, digest))
    first = min(digests)
    return entries, [s - first for s in slots], [digests[s] for s in sorted(digests)]


def _tops(batches):
    """The ancestor of each array."""
    for batch in batches:
        tops = []
        for row, levels in enumerate(batch["levels"].to_pylist()):
            tops.append(reduce_levels(_slots(batch["nodes"], row)[2], levels)[-1][0])
        yield pa.RecordBatch.from_arrays([batch["tree"], batch["block"], pa.array(tops, type=pa.string())],
                                         ["tree", "slot", "digest"])


def _grow(nodes: DataFrame, sizes: DataFrame, *carried: str) -> tuple[list[DataFrame], DataFrame]:
    """The arrays of each step from the leaves up, and the last node of each tree.
    ``sizes`` has the number of leaves, ``n``, of each ``tree``."""
    most = sizes.agg(F.max("n")).first()[0] or 0
    levels = F.lit(0)
    for level in range(_levels(most)):
        levels = levels + (F.col("n") > FANOUT ** level).cast("int")
    sizes = sizes.select("tree", levels.alias("levels"))
    steps = []
    while not steps or most > FANOUT ** (STEP_LEVELS * len(steps)):
        here = F.least(F.greatest(F.col("levels") - STEP_LEVELS * len(steps), F.lit(0)), F.lit(STEP_LEVELS))
        steps.append(_arrays(nodes, sizes.select("tree", here.alias("levels")), *(carried if not steps else ())))
        nodes = steps[-1].mapInArrow(_tops, "tree string, slot long, digest string")
    return steps, cut_lineage(nodes.select("tree", "digest"), "tree-tops")


def _paths(batches):
    """The siblings on the way from each node of an array to the root."""
    for batch in batches:
        for row, (tree, levels, path) in enumerate(zip(*(batch[c].to_pylist() for c in ("tree", "levels", "path")))):
            entries, slots, digests = _slots(batch["nodes"], row)
            found = reduce_levels(digests, levels)
            paths = [[{"left": a, "right": b} for a, b in siblings(found, s)] + path for s in slots]
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree] * len(slots)), entries.field("slot"),
                 pa.array(paths, type=pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))],
                ["tree", "slot", "path"])


def _with_paths(array: DataFrame, paths: DataFrame) -> DataFrame:
    return array.join(paths.withColumnRenamed("slot", "block"), ["tree", "block"])


def _descend(steps: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The arrays of the leaves, each with the ``path`` from its ancestor to the root,
    given the path of each tree's last node."""
    paths = tops.select("tree", F.lit(0).cast("long").alias("slot"), "path")
    for array in reversed(steps[1:]):
        paths = _with_paths(array, paths).select("tree", "levels", "path", "nodes").mapInArrow(
            _paths, f"tree string, slot long, path {_PATH}")
    return _with_paths(steps[0], paths)


def _check(batches):
    """Fold the digest of each received document with its siblings up to the root."""
    for batch in batches:
        columns = zip(*(batch[c].to_pylist() for c in ("levels", "path", "subroot", "root")))
        for row, (levels, above, subroot, root) in enumerate(columns):
            entries, slots, digests = _slots(batch["nodes"], row)
            found = reduce_levels(digests, levels)
            above = [(p["left"], p["right"]) for p in above]
            proofs, folded = [], []
            for slot, digest in zip(slots, entries.field("received").to_pylist()):
                path = siblings(found, slot) + above
                proofs.append(_digest(*(part for pair in path for part in pair)))
                for left, right in path:
                    digest = _digest(left, digest, right)
                folded.append(digest)
            yield pa.RecordBatch.from_arrays(
                [entries.field("doc_id"), entries.field("digest"), pa.array([subroot] * len(slots)),
                 pa.array([root] * len(slots)), pa.array(proofs), pa.array(folded),
                 pa.array([f == root for f in folded])],
                ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def verify_documents(docs: DataFrame, received: Column | str = "text") -> DataFrame:
    """Build the manifest of ``docs`` and check received texts against it.

    Reads ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; ``received`` is the
    text of the same document as it arrived. Returns one row per document: ``doc_id``,
    ``leaf`` (its digest), ``subroot`` (of its source), ``root``, ``proof_sha256`` (digest
    of its siblings, from the leaf to the root, each run from left to right),
    ``folded_root`` (what the received text and the siblings add up to) and ``verified``.

    Leaves ascend by id, sources by their bytes; a null id or source comes first. Rows
    of one source that share an id share a leaf: the smallest of their digests is on
    record, so copies are verified and other versions aren't.
    """
    received = F.col(received) if isinstance(received, str) else received
    doc_id, others = F.col("doc_id").cast("long"), ["source", "lang", "n_chars"]
    leaves = docs.select(
        doc_id.alias("doc_id"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        leaf_digest(doc_id, *others, "text").alias("digest"), leaf_digest(doc_id, *others, received).alias("received"))
    leaves, sizes = place_leaves(leaves)
    steps, tops = _grow(leaves, sizes, "doc_id", "received")

    top_nodes = number_rows(tops, [F.col("tree").asc()], "slot", start=0)
    top_nodes = cut_lineage(top_nodes.withColumnRenamed("tree", "source_tree").withColumn("tree", F.lit("")), "sources")
    top_steps, root = _grow(top_nodes, top_nodes.groupBy("tree").agg(F.count("*").alias("n")), "source_tree")
    over = _descend(top_steps, root.select("tree", F.expr(f"cast(array() as {_PATH})").alias("path")))
    over = over.select("tree", "levels", "path", "nodes").mapInArrow(_paths, f"tree string, slot long, path {_PATH}")
    last = root.first()
    tops = top_nodes.join(over.select("slot", "path"), "slot").select(
        F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"),
        F.lit(last and last["digest"]).cast("string").alias("root"), "path")
    tops = cut_lineage(tops, "source-paths")
    arrays = _descend(steps, tops).join(tops.select("tree", "subroot", "root"), "tree")
    return arrays.select("levels", "path", "subroot", "root", "nodes").mapInArrow(
        _check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
                "verified boolean")
