"""Deduplication and decontamination against plain enumerations of all windows."""

import random
import re

import pytest

from tablewright.llm import near_duplicates, suffix_dedup
from tablewright.llm.components import connected_components
from tablewright.llm.decontamination import find_benchmark_passages, remove_contaminated
from tablewright.llm.near_duplicates import group_near_duplicates, keep_one_of_each_group
from tablewright.llm.passage_graph import (cut_words, remove_repeated_passages,
                                           replace_repeated_passages)
from tests.llm.corpora import corpus, documents


def covered(sequences: dict, length: int) -> dict:
    """Per id, which items stand in a window that starts in a smaller id as well."""
    first = {}
    for i in sorted(sequences):
        for p in range(len(sequences[i]) - length + 1):
            first.setdefault(tuple(sequences[i][p:p + length]), i)
    marks = {}
    for i, items in sequences.items():
        marks[i] = [False] * len(items)
        for p in range(len(items) - length + 1):
            if first[tuple(items[p:p + length])] < i:
                marks[i][p:p + length] = [True] * length
    return marks


@pytest.mark.parametrize("group_bytes, shared_segments", [(8 << 20, 10_000), (20_000, 1)])
def test_repeated_bytes(spark, monkeypatch, group_bytes, shared_segments):
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(suffix_dedup, "SHARED_SEGMENTS", shared_segments)
    rows = corpus(1)
    texts = {i: (t or "").encode() for i, t, _ in rows}
    marks = covered(texts, 50)
    found = suffix_dedup.remove_repeated_bytes(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        mark = marks[row["doc_id"]]
        assert bytes(row["kept"]) == bytes(b for b, m in zip(texts[row["doc_id"]], mark) if not m)
        runs = [m.span() for m in re.finditer("1+", "".join("01"[m] for m in mark))]
        assert [(s["start"], s["end"]) for s in row["spans"]] == runs
    assert any(map(any, marks.values()))


def test_repeated_words(spark):
    rows = corpus(2)
    words = {i: (t or "").encode().split() for i, t, _ in rows}
    marks = covered(words, 50)
    found = remove_repeated_passages(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        own = words[row["doc_id"]]
        kept = [w for w, m in zip(own, marks[row["doc_id"]]) if not m]
        assert (row["n_words"], row["kept"]) == (len(own), b" ".join(kept).decode())
        for span in row["spans"]:
            source = words[span["source_id"]][span["source_start"]:]
            assert own[span["start"]:span["end"]] == source[:span["end"] - span["start"]]
    replaced = replace_repeated_passages(documents(spark, rows))
    assert replaced.columns == ["doc_id", "text", "spans"]
    for row in replaced.collect():
        kept = [w for w, m in zip(words[row["doc_id"]], marks[row["doc_id"]]) if not m]
        assert (row["text"] or "").encode().split() == kept


def test_passage_twice_in_the_later_document(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    before, after = (" ".join(f"{side}{i}" for i in range(60)) for side in "ba")
    around = " ".join(["start", before, passage, after, before, passage, after])
    rows = [(1, passage, 0), (2, around, 0), (3, passage + " end", 0)]
    found = remove_repeated_passages(documents(spark, rows)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {1: 0, 2: 120, 3: 60}


def test_passage_in_two_texts_of_the_later_document(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    around = "before " * 20 + passage + " after" * 20
    rows = [(1, passage, 0), (2, around, 0), (2, around + " more", 0)]
    found = remove_repeated_passages(documents(spark, rows)).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in found) == [(1, 0), (2, 60), (2, 60)]


def test_bytes_twice_in_the_later_document(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 100)
    monkeypatch.setattr(suffix_dedup, "SHARED_SEGMENTS", 1)
    pick = random.Random(7)
    rows = []
    for i in range(0, 20, 2):
        passage, *other = ("".join(pick.choices("abcdefgh", k=80)) for _ in range(6))
        rows += [(i, other[0] + passage + other[1], 0),
                 (i + 1, other[2] + passage + other[3] + passage + other[4], 0)]
    marks = covered({i: t.encode() for i, t, _ in rows}, 50)
    found = suffix_dedup.remove_repeated_bytes(documents(spark, rows)).collect()
    assert {r["doc_id"]: r["n_bytes"] - len(r["kept"]) for r in found} == \
        {i: sum(m) for i, m in marks.items()}


def test_frequent_phrase_twice_in_each_document(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 500_000)
    pick = random.Random(8)
    phrase, *other = ("".join(pick.choices("abcdefgh", k=60)) for _ in range(33_001))
    rows = [(i, phrase.join(other[3 * i:3 * i + 3]), 0) for i in range(11_000)]
    found = suffix_dedup.remove_repeated_bytes(documents(spark, rows)).collect()
    assert [r["doc_id"] for r in found if r["n_bytes"] - len(r["kept"]) < 120] == [0]


def test_cut_words_keeps_other_white_space():
    assert cut_words("a  b c\n\nd e ", [{"start": 1, "end": 3}]) == "a  d e "
    assert cut_words(" a b", [{"start": 0, "end": 2}]) == " "


def test_repeated_rows_and_missing_ids(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, passage, 0), (1, passage, 0), (None, passage, 0), (2, "new " + passage, 0)]
    for remove in (remove_repeated_passages, suffix_dedup.remove_repeated_bytes):
        left = sorted((r["doc_id"] or 99, len(r["kept"]) > 10) for r in
                      remove(documents(spark, rows)).collect())
        assert left == [(1, True), (1, True), (2, False), (99, False)]


@pytest.mark.parametrize("work", [
    suffix_dedup.remove_repeated_bytes, remove_repeated_passages, group_near_duplicates,
    lambda docs: find_benchmark_passages(docs, docs.selectExpr("doc_id AS item_id", "text"))])
def test_empty_table(spark, work):
    assert work(documents(spark, [])).count() == 0


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_documents", [3, near_duplicates.BLOCK_DOCUMENTS])
def test_near_duplicates(spark, monkeypatch, block_documents):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block_documents)
    monkeypatch.setattr(near_duplicates, "SHARED_DOCUMENTS", 1)
    rows = corpus(3, size=120)
    # A group of near copies, made up of one text with two words changed in each.
    words = max((t for _, t, _ in rows if t and len(t) < 1000), key=len).split()
    rows += [(5000 + i, " ".join([*words[:i], "new", *words[i + 1:-1], str(i % 5)]), 0) for i in range(40)]
    sets = {i: shingles(t) for i, t, _ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = group_near_duplicates(documents(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == \
        {i: (len(s), group[i]) for i, s in sets.items()}
    kept = keep_one_of_each_group(documents(spark, rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))
    assert kept.columns == ["doc_id", "text", "spans"]


@pytest.mark.parametrize("size", [500, 4000])
def test_texts_compared_grow_with_the_copies(spark, size):
    members = spark.range(size).selectExpr("id AS first_id", "explode(sequence(1L, 32L)) AS bucket", f"{size}L AS size")
    assert near_duplicates._at_home(members).count() < 1.5 * size
    groups = spark.range(size - 3).selectExpr("id AS node", "0L AS component")
    assert near_duplicates._across_groups(members, groups).count() < 1.5 * 32 * size


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (95, 95)], "x long, y long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_benchmark_passages(spark):
    rows = corpus(4)
    longest = max((t for _, t, _ in rows if t), key=len).split()
    items = [(1, " ".join(longest[30:52])), (2, "One!"), (2, "One!"), (3, None), (4, "..."),
             (5, " ".join(longest[40:55])), (None, "漢字")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")

    def words(text):
        return re.findall("[0-9a-z\x80-\U0010ffff]+",
                          re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        own = words(text)
        for p in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[p:p + 10]), set()).add("" if item is None else str(item))
    want = {}
    for i, text, _ in rows:
        own, found = words(text), set()
        mark = [0] * len(own)
        for size in {len(w) for w in windows}:
            for p in range(len(own) - size + 1):
                if (hit := windows.get(tuple(own[p:p + size]))):
                    found |= hit
                    mark[p:p + size] = [1] * size
        want[i] = (len(own), sum(mark), sorted(found))
    docs = documents(spark, rows)
    got = {r["doc_id"]: r for r in find_benchmark_passages(docs, benchmark).collect()}
    assert {i: (r["n_words"], r["n_hit"], r["items"]) for i, r in got.items()} == want
    assert max(m["words"] for r in got.values() for m in r["matches"] if m["item"] == "1") == 22
    clean = {r["doc_id"] for r in remove_contaminated(docs, benchmark).collect()}
    assert clean == {i for i, w in want.items() if not w[1]}


def test_long_words_of_two_letters_differ(spark):
    # Made-up words: sums of powers modulo 2**64 are equal for these two, whatever the base.
    one, other = "a", "b"
    for _ in range(12):
        one, other = one + other, other + one
    rows = [(1, " ".join([one] * 60), 0), (2, " ".join([other] * 60), 0)]
    docs = documents(spark, rows)
    assert {r["component_id"] for r in group_near_duplicates(docs).collect()} == {1, 2}
    assert {r["kept"] for r in remove_repeated_passages(docs).collect()} == {t for _, t, _ in rows}
    items = spark.createDataFrame([("x", rows[0][1])], "item_id string, text string")
    assert {r["doc_id"]: r["n_hit"] for r in find_benchmark_passages(docs, items).collect()} == {1: 60, 2: 0}
