"""Quality rules: two fixed limits, then an isolation forest on the statistics.

Random splits separate unusual documents from the others in few steps. The
forest's trees split where a few dozen documents each lead them. All documents then
count: how many reach a leaf gives its path length, and those labelled as good set
how short a path may be before a document is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.statistics import (FIELDS, bounded_sample, learning_labels, measure,
                                        ratios, with_statistics)
from tablewright.llm.trees import Forest
from tablewright.session import cut_lineage

TREES, TREE_ROWS = 200, 64
# Rates that ordinary documents share whatever their length: characters, symbols
# and exclamation marks per word. Few rows per tree keep groups of junk rare in it.
INPUTS = [1, 2, 7]
# Share of documents labelled as good that the forest may reject.
GOOD_REJECTED = 0.002
# Ranks are exact up to this many documents, and off by one in as many above it.
RANKS = 1_000_000


def base_failed(rows):
    """Fewer than 50 words, or more than half of them in repeated windows, for a
    Spark or pandas table of statistics."""
    return (rows["n_words"] < 50) | (100 * rows["n_repeat_words"] > 50 * rows["n_words"])


def _expected_path(n) -> np.ndarray:
    """Mean depth at which a random tree over n rows isolates one."""
    n = np.maximum(np.asarray(n, dtype=float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n,
                    np.where(n == 2, 1.0, 0.0))


def fit_isolation_forest(rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS,
                         seed: int = 17) -> Forest:
    """Trees of random splits; each leaf holds the path length of its rows."""
    random, forest = np.random.default_rng(seed), Forest()
    limit = int(np.ceil(np.log2(max(2, tree_rows))))
    for _ in range(trees):
        root = forest.add_node()
        forest.roots.append(root)
        chosen = random.choice(len(rows), min(tree_rows, len(rows)), replace=False)
        todo = [(root, rows[chosen], 0)]
        while todo:
            node, part, depth = todo.pop()
            low, high = part.min(axis=0), part.max(axis=0)
            usable = np.flatnonzero(high > low)
            if depth >= limit or not len(usable):
                forest.value[node] = depth + float(_expected_path(len(part)))
                continue
            feature = random.choice(usable)
            threshold = random.uniform(low[feature], high[feature])
            left = forest.split(node, int(feature), float(threshold), depth)
            goes_left = part[:, feature] <= threshold
            todo += [(left, part[goes_left], depth + 1), (left + 1, part[~goes_left], depth + 1)]
    return forest


def _anomaly(forest: Forest, table) -> np.ndarray:
    """0 to 1; near 1 for rows that few splits isolate."""
    if not len(table):
        return np.zeros(0)
    mean = forest.predict(ratios(table)[:, INPUTS]) / len(forest.roots)
    return 2.0 ** (-mean / float(_expected_path(TREE_ROWS)))


def weigh_leaves(forest: Forest, stats: DataFrame) -> None:
    """Set the path length of each leaf from the share of all documents that reach it."""
    def count_leaves(batches):
        counts = np.zeros(len(forest.left), dtype=np.int64)
        for batch in batches:
            for leaf in forest.leaves(ratios(batch.to_pandas())[:, INPUTS]):
                counts += np.bincount(leaf, minlength=len(counts))
        nodes = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(counts[nodes])], ["node", "documents"])

    # One row for each leaf of the forest, however many documents there are.
    found = (stats.mapInArrow(count_leaves, "node long, documents long")
             .groupBy("node").agg(F.sum("documents").alias("documents")).toPandas())
    documents, depth = np.zeros(len(forest.left)), np.zeros(len(forest.left))
    documents[found["node"]] = found["documents"]
    for node, left in enumerate(forest.left):
        if left != node:
            depth[left:left + 2] = depth[node] + 1
    # Out of TREE_ROWS documents, so many reach the leaf on average.
    expected = np.maximum(1, TREE_ROWS * documents * len(forest.roots) / documents.sum())
    whole, part = np.floor(expected), expected % 1
    forest.value = list(depth + (1 - part) * _expected_path(whole) + part * _expected_path(whole + 1))


def _anomaly_rule(stats: DataFrame, labels: DataFrame) -> tuple[Forest | None, float]:
    """The forest of a corpus, and the anomaly above which it rejects a document."""
    passed = stats.where(~base_failed(stats))
    # An isolation forest draws few documents for each tree's splits; all of them weigh its leaves.
    sample = bounded_sample(passed, TREES * TREE_ROWS)
    if not len(sample):
        return None, 2.0
    forest = fit_isolation_forest(ratios(sample)[:, INPUTS])
    weigh_leaves(forest, passed)
    good = learning_labels(labels, "quality").where("label = 1").select("doc_id")
    known = passed.join(good, "doc_id")
    count = known.count()
    if not count:
        return forest, 2.0
    # The limit lies between the anomalies of two neighbouring ranks.
    place, part = divmod((count - 1) * (1 - GOOD_REJECTED), 1)
    ranks = [(place + 0.5) / count, min(1.0, (place + 1.5) / count)]
    low, high = _with_anomaly(known, forest).agg(
        F.percentile_approx("anomaly", ranks, RANKS)).first()[0]
    return forest, low + part * (high - low)


def _with_anomaly(stats: DataFrame, forest: Forest | None) -> DataFrame:
    """``stats`` with the ``anomaly`` of each row; 0 without a forest."""
    def score(batches):
        for batch in batches:
            anomaly = _anomaly(forest, batch.to_pandas()) if forest else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(anomaly)],
                                             [*batch.schema.names, "anomaly"])

    return stats.mapInArrow(score, "doc_id long, " + ", ".join(f"{f} long" for f in FIELDS)
                            + ", anomaly double")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of each document with ``base_failed``, ``anomaly`` and ``kept``.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` and ``quality`` (1 is
    good) of ``labels``; other columns are ignored. A document is kept if it
    passes the two fixed limits and the forest doesn't single it out. Without
    labelled documents the forest rejects none. A null text has no words.
    """
    stats = cut_lineage(with_statistics(docs), "statistics")
    forest, limit = _anomaly_rule(stats, labels)

    scored = _with_anomaly(stats, forest)
    return (scored.withColumn("base_failed", base_failed(scored))
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit)))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns.

    Each text is measured again where it is read, which costs less than a shuffle
    of all texts to bring them together with a verdict.
    """
    forest, limit = _anomaly_rule(cut_lineage(with_statistics(docs), "statistics"), labels)

    def keep(batches):
        for batch in batches:
            table = measure(batch["text"].cast(pa.string())).to_pandas()
            kept = ~base_failed(table).to_numpy()
            if forest:
                kept &= _anomaly(forest, table) <= limit
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(keep, docs.schema)


def quality_rules_report(spark, tables_dir: str) -> DataFrame:
    """Per document: the statistics behind the rules, and whether it is kept."""
    judged = judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "anomaly")
