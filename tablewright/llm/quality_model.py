"""A quality classifier: boosted trees over document statistics.

Statistics are cut into bins once, so that growing a level of a tree takes one
histogram of gradients per feature. The finished trees are flat arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.statistics import (bounded_sample, fold, learning_labels, ratios,
                                        with_statistics)
from tablewright.llm.trees import Forest
from tablewright.session import cut_lineage

TREES, DEPTH, BINS, RATE = 60, 4, 64, 0.2
# Labelled documents that the trees are grown on, at most.
TRAINING_ROWS = 40_000


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, trees: int = TREES,
                      depth: int = DEPTH, bins: int = BINS, rate: float = RATE,
                      least_weight: float = 2.0) -> Forest:
    """Trees whose leaf values add up to the log-odds of label 1."""
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1]))
             for f in range(width)]
    binned = np.column_stack([np.searchsorted(edges[f], rows[:, f]) for f in range(width)])
    forest = Forest()
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    forest.roots.append(forest.add_node(start))
    odds = np.full(n, start)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        gradient, weight = labels - chance, chance * (1 - chance)
        root = forest.add_node()
        forest.roots.append(root)
        nodes, of = [root], np.zeros(n, dtype=np.int64)
        for level in range(depth + 1):
            count = len(nodes)
            sums = np.bincount(of, gradient, count), np.bincount(of, weight, count)
            for i, node in enumerate(nodes):
                forest.value[node] = rate * float(sums[0][i] / (sums[1][i] + 1.0))
            if level == depth:
                break
            best = np.full(count, 1e-6)
            choice = np.full((count, 2), -1)
            for f in range(width):
                key = of * bins + binned[:, f]
                g, h = (np.bincount(key, x, count * bins).reshape(count, bins).cumsum(axis=1)
                        for x in (gradient, weight))
                g_right, h_right = g[:, -1:] - g, h[:, -1:] - h
                gain = (g ** 2 / (h + 1) + g_right ** 2 / (h_right + 1)
                        - g[:, -1:] ** 2 / (h[:, -1:] + 1))
                gain[(h < least_weight) | (h_right < least_weight)] = 0
                gain[:, len(edges[f]):] = 0
                at = gain.argmax(axis=1)
                better = gain[np.arange(count), at] > best
                best[better] = gain[np.arange(count), at][better]
                choice[better] = np.column_stack([np.full(count, f), at])[better]
            grown, target = [], np.zeros((count, 2), dtype=np.int64)
            for i, (f, at) in enumerate(choice.tolist()):
                if f < 0:
                    target[i] = len(grown)
                    grown.append(nodes[i])
                    continue
                left = forest.split(nodes[i], f, float(edges[f][at]), level)
                target[i] = len(grown), len(grown) + 1
                grown += [left, left + 1]
            f, at = choice[of, 0], choice[of, 1]
            right = (f >= 0) & (binned[np.arange(n), f] > at)
            of, nodes = target[of, right.astype(np.int64)], grown
        odds += np.array([forest.value[node] for node in nodes])[of]
    return forest


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` of each document: how likely it is good.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` and ``quality`` of
    ``labels``; other columns are ignored. Only statistics of the text enter the
    score. Labels of held-out documents are never read. Without any label every
    score is 0.5. A null text is empty and scored like other empty texts.
    """
    stats = cut_lineage(with_statistics(docs), "statistics")
    known = bounded_sample(stats.join(learning_labels(labels, "quality"), "doc_id"),
                           TRAINING_ROWS)
    forest = fit_boosted_trees(ratios(known), known["label"].to_numpy(dtype=float)) \
        if len(known) else None

    def score(batches):
        for batch in batches:
            odds = forest.predict(ratios(batch.to_pandas())) if forest else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-odds)))],
                                             ["doc_id", "score"])

    return (stats.mapInArrow(score, "doc_id long, score double")
            .select("doc_id", F.coalesce(fold("doc_id") == 2, F.lit(False)).alias("held_out"),
                    "score"))


def quality_scores(spark, tables_dir: str) -> DataFrame:
    """Per document: its quality score, and the label it would get."""
    scored = score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
