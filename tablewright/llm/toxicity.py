"""Toxicity from two language models, one of toxic and one of ordinary documents.

Both models give a word the discounted share it has in their documents and fill
the rest from the word's beginning, its first five bytes: many forms of a word
share one. A beginning that is rare itself falls back to how many different
words it starts, counted over both kinds of documents together. So a word that
neither model knows says nothing, and a known word counts as much as its share
differs.

A document is compared by the difference of its log-likelihoods per word, with
that of its two most telling words beside it: a long text may hold few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.rolling import ALPHANUMERIC, LOWER, blocks, find_words, word_hashes
from tablewright.llm.statistics import bounded_sample, fold, learning_labels
from tablewright.session import cut_lineage

BEGINNING = 5
DISCOUNT = 0.75
SHARED_MASS = 0.3
# Words that are at least this frequent in a model are broadcast, at most 1 / RARE of
# each however large the corpus is. All others are joined to the documents they are in.
RARE = 1e-6
CALIBRATION_ROWS = 20_000
INPUTS = ("per_word", "first", "second", "size")


def _words(texts: list[bytes]):
    """Of each block: its first text, words per text, hashes of words and beginnings."""
    for first, data, lengths in blocks(texts):
        letters = LOWER[data]
        start, end, counts = find_words(data, lengths, ALPHANUMERIC)
        yield (first, counts, word_hashes(letters, start, end).view(np.int64),
               word_hashes(letters, start, np.minimum(end, start + BEGINNING)).view(np.int64))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of each word in toxic and in ordinary documents (``label`` 1 and 0)."""
    def count(batches):
        for batch in batches:
            texts = [t or b"" for t in batch["text"].to_pylist()]
            label = batch["label"].to_numpy(zero_copy_only=False)
            words, beginnings, toxic = [], [], []
            for first, counts, word, beginning in _words(texts):
                words.append(word)
                beginnings.append(beginning)
                toxic.append(np.repeat(label[first:first + len(counts)], counts))
            if not words:
                continue
            different, at, which = np.unique(np.concatenate(words), return_index=True,
                                             return_inverse=True)
            toxic = np.bincount(which, np.concatenate(toxic), len(different)).astype(np.int64)
            total = np.bincount(which, minlength=len(different))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (different, np.concatenate(beginnings)[at], toxic,
                                       total - toxic)], ["word", "beginning", "toxic", "ordinary"])

    return (docs.mapInArrow(count, "word long, beginning long, toxic long, ordinary long")
            .groupBy("word", "beginning").agg(F.sum("toxic").alias("toxic"),
                                              F.sum("ordinary").alias("ordinary")))


def learn_evidence(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log-likelihood ratios (``ratio``) of all words, and of all beginnings."""
    counts = cut_lineage(count_words(docs), "word-counts")
    totals = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("toxic", "ordinary")),
                        F.count("*").alias("words")).first().asDict()

    def share(kind):
        return F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / float(max(1, totals[kind]))

    shared = F.col("words") * (SHARED_MASS / max(1, totals["words"]))
    beginnings = counts.groupBy("beginning").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"),
        F.count("*").alias("words")).select(
        "beginning", "words", (share("toxic") + shared).alias("toxic_rest"),
        (share("ordinary") + shared).alias("ordinary_rest"))
    rest = SHARED_MASS / F.col("words")
    frequent = ((F.col("toxic") >= max(2, RARE * totals["toxic"]))
                | (F.col("ordinary") >= max(2, RARE * totals["ordinary"])))
    words = counts.join(beginnings, "beginning").select(
        "word", frequent.alias("frequent"),
        F.log((share("toxic") + rest * F.col("toxic_rest"))
              / (share("ordinary") + rest * F.col("ordinary_rest"))).alias("ratio"))
    return (cut_lineage(words, "words"),
            beginnings.select("beginning", F.log(F.col("toxic_rest") / F.col("ordinary_rest"))
                              .alias("ratio")))


def _look_up(docs: DataFrame, frequent) -> DataFrame:
    """What the frequent words of each document say, and its other words."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (frequent["word"].to_numpy(np.int64), frequent["ratio"].to_numpy(float)))

    def look_up(batches):
        keys, values = shared.value
        for batch in batches:
            texts = [t or b"" for t in batch["text"].to_pylist()]
            size, total = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
            top = np.full((2, len(texts)), -np.inf)
            others, per_text = [], np.zeros(len(texts), dtype=np.int64)
            for first, counts, words, beginnings in _words(texts):
                size[first:first + len(counts)] = counts
                if not len(words):
                    continue
                row = np.repeat(np.arange(len(counts)), counts) + first
                known, ratio = np.zeros(len(words), dtype=bool), np.zeros(len(words))
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
                    known = keys[at] == words
                    ratio = np.where(known, values[at], 0)
                total += np.bincount(row, ratio, len(texts))
                order = np.lexsort((-ratio[known], row[known]))
                of, best = row[known][order], ratio[known][order]
                begin = np.flatnonzero(np.diff(of, prepend=-1))
                top[0, of[begin]] = best[begin]
                begin = begin[np.diff(np.r_[begin, len(of)]) > 1]
                top[1, of[begin]] = best[begin + 1]
                row, words, beginnings = row[~known], words[~known], beginnings[~known]
                order = np.lexsort((words, row))
                row, words, beginnings = row[order], words[order], beginnings[order]
                new = np.flatnonzero((np.diff(row, prepend=-1) != 0)
                                     | np.r_[False, words[1:] != words[:-1]][:len(row)])
                others.append((words[new], beginnings[new], np.diff(np.r_[new, len(row)])))
                per_text += np.bincount(row[new], minlength=len(texts))
            columns = [np.concatenate([np.empty(0, np.int64), *c]) for c in zip(*others)] \
                or [np.empty(0, np.int64)] * 3
            other = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["word", "beginning", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, (size, total, *top)),
                 pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(per_text)].astype(np.int32)), other)],
                ["doc_id", "words", "total", "first", "second", "others"])

    return docs.mapInArrow(look_up, "doc_id long, words long, total double, first double, second double, "
                                    "others array<struct<word: long, beginning: long, times: long>>")


def measure_evidence(docs: DataFrame, words: DataFrame, beginnings: DataFrame) -> DataFrame:
    """``doc_id`` and the INPUTS of each document's score."""
    frequent = words.where("frequent").select("word", "ratio").toPandas().sort_values("word")
    found = cut_lineage(_look_up(docs, frequent).withColumn("row", F.monotonically_increasing_id()),
                        "frequent-words")
    # A word that neither model has met is left to its beginning, if that is known.
    others = (found.select("row", F.inline("others"))
              .join(words.where("not frequent").select("word", "ratio"), "word", "left")
              .join(beginnings.withColumnRenamed("ratio", "rest"), "beginning", "left")
              .select("row", "times", F.coalesce("ratio", "rest", F.lit(0.0)).alias("ratio"))
              .groupBy("row").agg(F.sum(F.col("times") * F.col("ratio")).alias("other_total"),
                                  F.sort_array(F.collect_list(F.struct("ratio", "times")), False)
                                  .alias("best")))
    none = F.lit(float("-inf"))
    best, next_best = F.get("best", F.lit(0)), F.get("best", F.lit(1))
    top = F.sort_array(F.array(
        "first", "second", F.coalesce(best["ratio"], none),
        F.coalesce(F.when(best["times"] > 1, best["ratio"]).otherwise(next_best["ratio"]), none)), False)

    def or_nothing(ratio):
        return F.when(ratio > none, ratio).otherwise(0.0)

    return found.drop("others").join(others, "row", "left").select(
        "doc_id", ((F.col("total") + F.coalesce("other_total", F.lit(0.0)))
                   / F.greatest("words", F.lit(1))).alias("per_word"),
        or_nothing(top[0]).alias("first"), or_nothing(top[1]).alias("second"),
        F.log1p("words").alias("size"))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, steps: int = 40) -> np.ndarray:
    """Weights of an intercept and of each column, by Newton's method."""
    rows = np.column_stack([np.ones(len(rows)), rows])
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) + 0.01 * weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.01 * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` of each document: how likely it is toxic.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` and ``toxic`` of
    ``labels``; other columns are ignored. Two quarters of the documents teach the
    word models, a third one how to weigh them, and the last is held out: its
    labels are never read. Without labels of both kinds every score is 0. A text
    without words, or a null one, scores as having no evidence.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    known = learning_labels(labels, "toxic")
    # A merge join whatever the size, so that disk use grows evenly with the corpus.
    teaching = docs.where(fold("doc_id").isin(0, 1)).join(
        known.where(fold("doc_id") != 3).hint("merge"), "doc_id")
    measured = cut_lineage(measure_evidence(docs, *learn_evidence(teaching)), "evidence")
    sample = bounded_sample(measured.join(known.where(fold("doc_id") == 3), "doc_id"),
                            CALIBRATION_ROWS)
    score = F.lit(0.0)
    if sample["label"].nunique() == 2:
        weights = fit_logistic(sample[list(INPUTS)].to_numpy(float), sample["label"].to_numpy(float))
        odds = F.lit(float(weights[0]))
        for name, weight in zip(INPUTS, weights[1:]):
            odds = odds + F.col(name) * float(weight)
        score = 1 / (1 + F.exp(-odds))
    return measured.select("doc_id", F.coalesce(fold("doc_id") == 2, F.lit(False)).alias("held_out"),
                           score.alias("score"))


def toxicity_scores(spark, tables_dir: str) -> DataFrame:
    """Per document: its toxicity score, and the label it would get."""
    scored = score_toxicity(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                            spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
