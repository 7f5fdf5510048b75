"""Encoding, archives, notices, quality and toxicity."""

import base64
import hashlib
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tablewright.llm import quality_model, quality_rules, toxicity, web_archives
from tablewright.llm.license_texts import NOTICES
from tablewright.llm.licenses import find_notices
from tablewright.llm.pieces import PieceTable, encode_documents, read_model
from tablewright.llm.statistics import bounded_sample, learning_labels, text_statistics
from tablewright.session import work_path
from tests.llm.corpora import ODD_TEXTS, corpus, documents


def test_pieces_equal_the_library(spark):
    odd = ["a▁b", "x\n\ny\t z\r\n", "ab" * 300, " <s> </s> <0x41>", "▁▁ x", "\t \t", "a" * 65]
    rows = corpus(5) + [(1000 + i, t, 0) for i, t in enumerate(odd)]
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    for row in encode_documents(documents(spark, rows), read_model()).collect():
        text = next(t for i, t, _ in rows if i == row["doc_id"]) or ""
        assert row["ids"] == library.encode(text, add_eos=True)
        assert row["decoded"] == library.decode(row["ids"])


def test_encoding_needs_little_memory_beside_the_texts():
    table = PieceTable(read_model())
    # Made-up words; the texts have 8 MB together.
    words = np.array([f"word{i}" for i in range(5000)])
    texts = [" ".join(words[np.random.default_rng(i).integers(0, 5000, 1000)]) for i in range(900)]
    texts = pa.array(texts, type=pa.binary())
    tracemalloc.start()
    try:
        rows = sum(len(ids) for ids in table.encode(texts, 2))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 5 * texts.nbytes


def test_archives_round_trip(spark):
    pages = [(i, f"http://page.test/{i}", t) for i, t in enumerate(
        [*ODD_TEXTS, "same é" * 900, "same é" * 900, "WARC/1.1\r\n\r\n\r\n" * 30, None])]
    table = spark.createDataFrame(pages + pages[:2] + [(None, None, "no id")],
                                  "page_id long, url string, html string")
    path = work_path(spark, "archives")
    web_archives.write_archives(table, path, segment_bytes=101)
    found = {r["page_id"]: r for r in web_archives.read_archives(spark, path).collect()}
    assert found.pop(None)["record_type"] == "response"
    first = {}
    for i, _, html in pages:
        payload = (html or "").encode()
        origin = first.setdefault(payload, i)
        row = found[i]
        assert row["complete"] and row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == \
            (("response", None) if origin == i else ("revisit", origin))
    assert len(found) == len(pages)


def test_archive_with_a_lost_part_is_incomplete():
    records = web_archives.page_records(1, "u", b"x" * 500, None, segment_bytes=100)
    assert len(records) > 2
    assert b"WARC-Segment-Total-Length" in records[-1]
    with pytest.raises(ValueError):
        web_archives.decode_chunked(b"10\r\nabc")


def test_notices(spark):
    rows = [(1, "Intro words here.\nReleased under the MIT License.\nMore", 0), (2, None, 0),
            (3, "LICENSED under the Apache license version 2.0", 0), (4, "the license of a driver", 0),
            (5, "x " * 3000 + "This work is licensed under the GNU General Public License, version 3.", 0)]
    found = {r["doc_id"]: r for r in find_notices(documents(spark, rows)).collect()}
    assert {i: r["licenses"] for i, r in found.items()} == \
        {1: ["MIT"], 2: [], 3: ["Apache-2.0"], 4: [], 5: ["GPL-3.0"]}
    assert (found[1]["matches"][0]["start"], found[5]["matches"][0]["start"]) == (3, 3000)


def test_license_texts_and_short_notices(spark):
    texts = {name: [t] if isinstance(t, str) else t for name, t in NOTICES.items()}
    rows = [(name, f"Some words before it.\n{text}\nAnd more after it.") for name in texts for text in texts[name]]
    docs = documents(spark, [(i, text, 0) for i, (_, text) in enumerate(rows)])
    found = {r["doc_id"]: r["licenses"] for r in find_notices(docs).collect()}
    assert [found[i] for i in range(len(rows))] == [[name] for name, _ in rows]
    assert {"MIT", "BSD-3-Clause", "MPL-2.0", "LicenseRef-All-Rights-Reserved"} <= {*texts}


def test_statistics():
    text = "A b\nA b\n\n 12 c! d c! d c! d #"
    assert text_statistics(text) == (12, 16, 1, 1, 6, 3, 2, 2, 3, 6)
    assert text_statistics("") == (0,) * 10


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    return (spark.read.parquet(f"{folder}/documents.parquet"),
            spark.read.parquet(f"{folder}/labels.parquet"))


@pytest.mark.parametrize("score, label, limit", [
    (quality_model.score_quality, "quality", 0.7), (toxicity.score_toxicity, "toxic", 0.3)])
def test_held_out_accuracy(labelled, score, label, limit):
    docs, labels = labelled
    rows = score(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    assert ((rows["score"] >= limit) == (rows[label] == 1)).mean() > 0.97
    assert rows["score"].between(0, 1).all()


def test_rare_words_count_like_frequent_ones(spark, sf001, monkeypatch):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scores = []
    for rare in (toxicity.RARE, 1.0):
        monkeypatch.setattr(toxicity, "RARE", rare)
        scores.append({r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()})
    assert scores[1] == pytest.approx(scores[0]) and len({*scores[0].values()}) > 1


def test_quality_rules_keep_good_documents(labelled):
    docs, labels = labelled
    judged = quality_rules.judge_quality(docs, labels).join(labels, "doc_id").where("not base_failed")
    kept = {r["quality"]: r["kept"] for r in
            judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.3


def test_all_good_documents_set_the_limit_of_quality_rules(spark):
    # Invented statistics of 30,000 documents, all labelled as good.
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), *[
        F.when(F.lit(f) == "n_words", 100).when(F.lit(f) == "n_repeat_words", 0)
        .otherwise(F.pmod(F.xxhash64("id", F.lit(f)), F.lit(900))).cast("long").alias(f)
        for f in quality_rules.FIELDS])
    labels = rows.select("doc_id", F.lit(1).alias("quality"))
    forest, limit = quality_rules._anomaly_rule(rows, labels)
    good = rows.join(learning_labels(labels, "quality"), "doc_id").toPandas()
    assert len(good) > 20_000
    assert limit == pytest.approx(
        np.quantile(quality_rules._anomaly(forest, good), 1 - quality_rules.GOOD_REJECTED), abs=1e-12)


def test_all_documents_weigh_the_leaves_of_the_forest(spark):
    # Made-up statistics: more documents than the trees' splits are drawn from.
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), *[
        (F.lit(100) if f == "n_words" else F.lit(0) if f == "n_repeat_words" else F.pmod(F.xxhash64("id", F.lit(f)), F.lit(50))
         ).cast("long").alias(f) for f in quality_rules.FIELDS])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    forest, _ = quality_rules._anomaly_rule(rows, labels)
    reached = next(forest.leaves(quality_rules.ratios(rows.toPandas())[:, quality_rules.INPUTS]))
    leaves, counts = np.unique(reached, return_counts=True)
    lengths = np.array(forest.value)[leaves]
    assert len(leaves) > 10
    for leaf, length, count in zip(leaves, lengths, counts):
        depth, node = 0, leaf
        while node != forest.roots[0]:
            node = next(i for i, left in enumerate(forest.left) if left != i and node in (left, left + 1))
            depth += 1
        few = max(1, 64 * count / 30_000)
        low, high = (float(quality_rules._expected_path(n)) for n in (few // 1, few // 1 + 1))
        assert length == pytest.approx(depth + low + few % 1 * (high - low))


def test_quality_rules_filter_whole_rows(labelled):
    docs, labels = labelled
    docs = docs.withColumn("n_words", F.lit("clashes"))
    kept = quality_rules.judge_quality(docs, labels).where("kept").select("doc_id")
    left = quality_rules.keep_good_documents(docs, labels)
    assert left.schema == docs.schema
    assert (sorted(map(str, left.collect()))
            == sorted(map(str, docs.join(kept, "doc_id", "left_semi").select(docs.columns).collect())))


@pytest.mark.parametrize("work", [quality_model.score_quality, toxicity.score_toxicity,
                                  quality_rules.judge_quality])
def test_models_without_labels(spark, work):
    labels = spark.createDataFrame([(None, 1, 1), (0, None, None)],
                                   "doc_id long, quality int, toxic int")
    rows = corpus(6)
    assert work(documents(spark, rows), labels).count() == len(rows)
    assert work(documents(spark, []), labels).count() == 0


@pytest.mark.parametrize("work", [quality_model.score_quality, quality_rules.judge_quality])
def test_large_ids_next_to_a_missing_one(spark, work):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    ids = [None, 2**53 + 1, -2**63, 2**63 - 1, *range(20)]
    docs = spark.createDataFrame([(i, f"{i} words " * 60, 0) for i in ids], "doc_id long, text string, spans int")
    assert {r["doc_id"] for r in work(docs.coalesce(1), labels).collect()} == {*ids}


def test_samples_have_the_smallest_hashes(spark):
    rows = spark.range(30_000).withColumnRenamed("id", "doc_id")
    first = rows.orderBy(F.xxhash64("doc_id")).limit(900).toPandas()
    assert bounded_sample(rows, 900)["doc_id"].tolist() == first["doc_id"].tolist()
    assert len(bounded_sample(rows, 10**6)) == 30_000


def test_boosted_trees_learn_a_corner():
    rows = np.random.default_rng(1).random((2000, 3))
    labels = ((rows[:, 0] > 0.5) & (rows[:, 2] < 0.3)).astype(float)
    odds = quality_model.fit_boosted_trees(rows, labels, trees=20).predict(rows)
    assert ((odds > 0) == (labels == 1)).mean() > 0.98
