"""The dataset manifest, fill-in-the-middle examples and language identification,
each against a plain enumeration."""

import itertools
import math
import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import fill_in_middle, languages, manifest
from tests.llm.corpora import ODD_TEXTS, corpus, documents


def digest(text):
    return sha256(text.encode()).hexdigest()


# ------------------------------------------------------------ examples

def test_examples_equal_a_plain_cut(spark):
    odd = ["a", "ab cd", "é", "éa b", "has <P> in it", "ends in <", "S>M> x <S", "a\x00b", "x" * 70_000, "漢a漢" * 900]
    rows = corpus(7) + [(5000 + i, t, 0) for i, t in enumerate(odd * 12)] + [(3, "again", 0)] * 2
    docs = documents(spark, [*rows, (None, "no id here", 0)])
    made = fill_in_middle.rearrange_documents(docs).withColumn(
        "restored", fill_in_middle.restore_text("output", "form")).collect()
    assert len(made) == len(rows) + 1
    texts = defaultdict(list)
    for i, text, _ in rows:
        texts[i].append(text or "")
    texts[None] = ["no id here"]
    forms = set()
    for row in made:
        name = "" if row["doc_id"] is None else row["doc_id"]
        draws = [int(digest(f"1:{name}")[8 * k:8 * k + 8], 16) for k in range(4)]
        expected = []
        for text in texts[row["doc_id"]]:
            units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
            a, b = sorted(d % (len(units) + 1) for d in draws[:2])
            p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
            if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
                expected.append((len(units), "plain", None, None, text, text))
            elif draws[3] % 100 < 20:
                expected.append((len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}", text))
            else:
                expected.append((len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}", text))
        assert tuple(row)[1:] in expected
        forms.add(row["form"])
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle.rearrange_documents(documents(spark, [])).count() == 0


def test_ranks_equal_counts():
    symbols = np.random.default_rng(3).integers(0, 4, 1000).astype(np.uint8)
    matrix = fill_in_middle.WaveletMatrix(symbols, 2)
    for symbol in range(4):
        before = np.r_[0, np.cumsum(symbols == symbol)]
        assert (matrix.rank(symbol, np.arange(1001)) == before).all()


# ------------------------------------------------------------ manifest

def _reduce(nodes, paths):
    """The root of a list of nodes; adds each one's siblings to ``paths``."""
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                sides = ("".join(nodes[i] for i in run if i < at), "".join(nodes[i] for i in run if i > at))
                for leaf in below[at]:
                    paths[leaf].append(sides)
        below = [list(itertools.chain(*(below[i] for i in run))) for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0]


def _plain_manifest(rows):
    """(leaf, subroot, root, proof, folded root) of each id; the text received differs
    from the text on record."""
    def leaf(row, text):
        fields = [*row[:4], text]
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))

    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        trees[row[1]].append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    paths, subroots = {}, []
    for source in order:
        own = [[] for _ in trees[source]]
        subroots.append(_reduce([leaf(r, r[4]) for r in trees[source]], own))
        paths[source] = own
    over = [[] for _ in order]
    root = _reduce(subroots, over)
    found = {}
    for source, subroot, above in zip(order, subroots, over):
        for row, path in zip(trees[source], paths[source]):
            folded = leaf(row, row[5])
            for left, right in path + above:
                folded = digest(left + folded + right)
            proof = digest("".join(itertools.chain(*(path + above))))
            found[row[0]] = (leaf(row, row[4]), subroot, root, proof, folded, folded == root)
    return found


@pytest.mark.parametrize("step_levels", [2, manifest.STEP_LEVELS])
def test_manifest_equals_a_plain_one(spark, monkeypatch, step_levels):
    monkeypatch.setattr(manifest, "STEP_LEVELS", step_levels)
    pick = random.Random(step_levels)
    ids = [-(1 << 63), -70, -1, 0, 63, 64, (1 << 63) - 1, *pick.sample(range(1 << 40), 60), *range(100, 260)]
    sources = [None, "", "a", "é", "z", "~"] + ["hot"] * 6
    rows = []
    for i in ids:
        text = pick.choice([*ODD_TEXTS, "a\nb", "tail\n"])
        source = "alone" if i == 63 else pick.choice(sources)
        rows.append((i, source, pick.choice([None, "en"]), pick.choice([None, 5]), text,
                     text if i % 2 or text is None else text.replace("\n", "")))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, tree string")
    found = {r[0]: tuple(r)[1:] for r in manifest.verify_documents(docs, "tree").collect()}
    assert found == _plain_manifest(rows)
    assert {r[-1] for r in found.values()} == {True, False}


def test_manifest_of_odd_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    assert manifest.verify_documents(spark.createDataFrame([], schema)).count() == 0
    single = manifest.verify_documents(spark.createDataFrame([(5, None, None, None, None)], schema)).collect()
    assert single[0]["leaf"] == single[0]["root"] == digest("1:5----") and single[0]["verified"]
    rows = [(None, "a", None, 1, "no id"), (1, "a", None, 1, "x"), (1, "a", None, 1, "x"), (1, "a", None, 1, "other")]
    found = manifest.verify_documents(spark.createDataFrame(rows, schema)).collect()
    # Copies share a leaf; of two versions of a document one is on record.
    assert sorted(r["verified"] for r in found if r["doc_id"]) in ([False, False, True], [False, True, True])
    assert [r["verified"] for r in found if r["doc_id"] is None] == [True]


# ------------------------------------------------------------ languages

def _splits(word):
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        yield [word[a:b] for a, b in zip(at, at[1:])]


def test_word_probabilities_sum_over_all_splits():
    pieces = [b" ", b"a", b"b", b"\xc3", b"\xa9", b"ab", b"\xc3\xa9", b" a", b"bab", b" abab"]
    weights = np.random.default_rng(4).random((len(pieces), 2))
    model = languages.PieceModel(pieces, np.log(weights / weights.sum(axis=0)))
    words = ["a", "abab", "bé", "ababab", "abab"]
    shares = np.exp(model.logs)
    sums, expected = np.zeros((len(words), 2)), np.zeros((len(pieces), 2))
    for row, word in enumerate(words):
        ways = [[pieces.index(p) for p in split] for split in _splits(b" " + word.encode()) if {*split} <= {*pieces}]
        for language in range(2):
            chances = [math.prod(shares[i, language] for i in way) for way in ways]
            sums[row, language] = sum(chances)
            if language == row % 2:
                for way, chance in zip(ways, chances):
                    for i in way:
                        expected[i, language] += (row + 1) * chance / sum(chances)
    assert np.allclose(np.exp(model.score(words)), sums)
    assert np.allclose(model.expected(words, np.arange(5) % 2, np.arange(5) + 1.0), expected)


def test_languages_of_odd_texts(spark):
    # Invented phrases in two invented languages.
    rows = [(i, t, lang, 0) for i, (t, lang) in enumerate(
        [("zug zwang zeit", "zz"), ("alo mola lamo", "ll"), ("ignored", None), (None, "zz"), ("12 ²", "dd")] * 3)]
    schema = "doc_id long, text string, lang string, score int"
    named, model = languages.learn_languages(spark.createDataFrame(rows, schema), languages.read_vocabulary())
    assert named == ["ll", "zz"]
    texts = ["ZUG", "mola!", None, "", "12 ² ٣", "́", "alo " * 40_000, "zug" * 2_000, "漢字", None]
    docs = spark.createDataFrame([(i if i < 9 else None, t, None, 0) for i, t in enumerate(texts)], schema)
    found = {r["doc_id"]: r for r in languages.tell_languages(docs, named, model).collect()}
    assert [found[i]["lang_pred"] for i in range(8)] == ["zz", "ll", "und", "und", "und", "und", "ll", "zz"]
    assert found[8]["lang_pred"] in named and found[None]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in found.values())
    named, model = languages.learn_languages(docs, languages.read_vocabulary())
    assert named == [] and {r["lang_pred"] for r in languages.tell_languages(docs, named, model).collect()} == {"und"}


def test_held_out_languages(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    told = languages.language_report(spark, sf01).where("held_out").join(docs.dropna(), "doc_id")
    right = told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
