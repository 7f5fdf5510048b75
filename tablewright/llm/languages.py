"""Tell the language of a text from the pieces that its words can be made of.

Each language has a probability for every piece of a fixed, public vocabulary. A
word's probability is the sum over all ways to split it into pieces, which a forward
pass adds up without listing them; a text's is the product over its words. The piece
probabilities are learned from labelled texts by expectation and maximisation, from
a table of how often each language uses each word.
"""

from __future__ import annotations

import base64
import os
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.statistics import fold
from tablewright.session import cut_lineage

UNKNOWN = "und"
ROUNDS = 3
# Occurrences with which all languages' shares weigh in each language's own.
SHARED_WEIGHT = 1_000.0
BLOCK_CHARACTERS = 4_000_000
KNOWN_WORDS = 500_000  # words whose scores a task remembers at a time
_WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def find_words(text: str) -> list[str]:
    """The runs of letters of a text, in lower case."""
    return _WORDS.findall(text.lower())


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> list[bytes]:
    """The pieces that lower-case words can hold, the most frequent first. ``folder``
    defaults to the environment's TOKENIZER_DIR. All single bytes are among them."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        pieces = [base64.b64decode(line.split()[0]) for line in file if line.strip()]
    inside = {32, *range(97, 123), *range(128, 256)}
    return [p for p in pieces if inside.issuperset(p) and p.rfind(b" ") < 1]


class PieceModel:
    """Log-probabilities of pieces, a column for each language.

    The pieces form a tree of their bytes. ``steps`` has, for each of its nodes but the
    first, the parent and the byte that lead to it, as one sorted number.
    """

    def __init__(self, pieces: list[bytes], logs: np.ndarray):
        self.pieces, self.logs = pieces, logs
        prefixes = sorted({p[:i] for p in pieces for i in range(len(p) + 1)})
        node = {p: i for i, p in enumerate(prefixes)}
        steps = np.array([node[p[:-1]] * 256 + p[-1] for p in prefixes[1:]])
        order = np.argsort(steps)
        self.steps, self.reached = np.r_[steps[order], np.iinfo(np.int64).max], order + 1
        self.piece = np.full(len(prefixes), -1)
        self.piece[[node[p] for p in pieces]] = np.arange(len(pieces))

    @classmethod
    def start(cls, pieces: list[bytes], languages: int) -> "PieceModel":
        """Shares that fall with a piece's rank in the vocabulary, in every language."""
        shares = 1 / (np.arange(len(pieces)) + 100.0)
        return cls(pieces, np.tile(np.log(shares / shares.sum())[:, None], languages))

    def fit(self, counts: np.ndarray) -> None:
        """Take shares from expected counts; pieces that a language lacks get a part of
        what all languages have, and unseen ones a little."""
        shared = counts.sum(axis=1) + 0.01
        counts = counts + SHARED_WEIGHT * (shared / shared.sum())[:, None]
        self.logs = np.log(counts / counts.sum(axis=0))

    def _pieces_from(self, letters: np.ndarray, start: int):
        """The pieces that begin at a place of each word: (end, words, pieces)."""
        rows, node = np.arange(len(letters)), np.zeros(len(letters), dtype=np.int64)
        for end in range(start + 1, letters.shape[1] + 1):
            step = node * 256 + letters[rows, end - 1]
            at = np.searchsorted(self.steps, step)
            known = self.steps[at] == step
            rows, node = rows[known], self.reached[at[known]]
            if not len(rows):
                return
            whole = self.piece[node] >= 0
            yield end, rows[whole], self.piece[node[whole]]

    def score(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, over all its splits."""
        found = np.empty((len(words), self.logs.shape[1]))
        for places, letters in _by_length(words):
            ways = np.full((letters.shape[1] + 1, len(letters), self.logs.shape[1]), -np.inf)
            ways[0] = 0
            for start in range(letters.shape[1]):
                for end, rows, piece in self._pieces_from(letters, start):
                    ways[end, rows] = np.logaddexp(ways[end, rows], ways[start, rows] + self.logs[piece])
            found[places] = ways[-1]
        return found

    def expected(self, words: list[str], language: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the splits of words that the given
        languages use so many times."""
        columns = self.logs.shape[1]
        counts = np.zeros(self.logs.size)
        for places, letters in _by_length(words):
            column, size = language[places], letters.shape[1]
            before, after = np.full((2, size + 1, len(letters)), -np.inf)
            before[0] = after[size] = 0
            for start in range(size):
                for end, rows, piece in self._pieces_from(letters, start):
                    before[end, rows] = np.logaddexp(before[end, rows],
                                                     before[start, rows] + self.logs[piece, column[rows]])
            for start in reversed(range(size)):
                for end, rows, piece in self._pieces_from(letters, start):
                    rest = self.logs[piece, column[rows]] + after[end, rows]
                    after[start, rows] = np.logaddexp(after[start, rows], rest)
                    share = np.exp(before[start, rows] + rest - before[size, rows])
                    np.add.at(counts, piece * columns + column[rows], times[places[rows]] * share)
        return counts.reshape(-1, columns)


def _by_length(words: list[str]):
    """Words of equal size, each after a space: (their places, a row of bytes for each)."""
    groups = defaultdict(list)
    coded = [b" " + w.encode() for w in words]
    for place, word in enumerate(coded):
        groups[len(word)].append(place)
    for size, places in groups.items():
        letters = np.frombuffer(b"".join([coded[p] for p in places]), dtype=np.uint8)
        yield np.array(places), letters.reshape(-1, size)


# ------------------------------------------------------------ learning

def count_words(docs: DataFrame) -> DataFrame:
    """How often each language uses each word: ``lang``, ``word``, ``n``."""
    def work(batches):
        for batch in batches:
            counts = defaultdict(Counter)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                counts[lang].update(find_words(text))
            for lang, words in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), type=pa.string()), pa.array(words.keys(), type=pa.string()),
                     pa.array(words.values(), type=pa.int64())], ["lang", "word", "n"])

    return (docs.select("lang", "text").dropna().mapInArrow(work, "lang string, word string, n long")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def _expect(words: DataFrame, languages: list[str], model: PieceModel) -> np.ndarray:
    """Expected counts of all pieces in all languages."""
    def work(batches):
        counts, column = np.zeros((len(model.pieces), len(languages))), {n: i for i, n in enumerate(languages)}
        for batch in batches:
            counts += model.expected(batch["word"].to_pylist(), np.array([column[x] for x in batch["lang"].to_pylist()]),
                                     batch["n"].to_numpy().astype(float))
        piece, language = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(counts[piece, language])],
                                         ["piece", "language", "n"])

    found = (words.mapInArrow(work, "piece long, language long, n double")
             .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((len(model.pieces), len(languages)))
    counts[found["piece"], found["language"]] = found["n"]
    return counts


def learn_languages(docs: DataFrame, pieces: list[bytes]) -> tuple[list[str], PieceModel]:
    """The languages named in ``lang`` and their piece probabilities, from all rows with a
    language and a text. The driver holds one number per piece and language."""
    words = cut_lineage(count_words(docs), "language-words")
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    model = PieceModel.start(pieces, len(languages))
    for _ in range(ROUNDS if languages else 0):
        model.fit(_expect(words, languages, model))
    return languages, model


# ------------------------------------------------------------ telling

class TextScorer:
    """Scores texts, and remembers the scores of their words."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.empty((0, self.model.logs.shape[1]))

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each text in each language, and how many words it has."""
        if len(self.places) > KNOWN_WORDS:
            self.forget()
        words = [find_words(t) if t else [] for t in texts]
        new = [w for w in set(chain.from_iterable(words)) if w not in self.places]
        self.places.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
        self.scores = np.concatenate([self.scores, self.model.score(new)])
        sizes = np.array([len(w) for w in words])
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        totals, some = np.zeros((len(texts), self.scores.shape[1])), sizes > 0
        if some.any():
            totals[some] = np.add.reduceat(self.scores[places], (np.cumsum(sizes) - sizes)[some])
        return totals, sizes


def tell_languages(docs: DataFrame, languages: list[str], model: PieceModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the predicted language's share of the
    text's probability. A text without a letter and a null text are ``und`` with score
    0, as is every text if no language was learned. Of equally likely languages the
    first by name is predicted."""
    names = np.array([*languages, UNKNOWN], dtype=object)

    def work(batches):
        scorer = TextScorer(model)
        for batch in batches:
            texts = batch["text"].to_pylist()
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            first = 0
            while first < len(texts) and languages:
                last, size = first, 0
                while last < len(texts) and size < BLOCK_CHARACTERS:
                    size += len(texts[last] or "")
                    last += 1
                totals, sizes = scorer.score(texts[first:last])
                shares = np.exp(totals - totals.max(axis=1, keepdims=True))
                best[first:last] = np.where(sizes > 0, shares.argmax(axis=1), -1)
                score[first:last] = np.where(sizes > 0, 1 / shares.sum(axis=1), 0)
                first = last
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], type=pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, lang_pred string, score double")


def language_report(spark, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them; ``held_out``
    tells the others."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    languages, model = learn_languages(docs.where(fold("doc_id") != 2), read_vocabulary())
    return tell_languages(docs, languages, model).select(
        "doc_id", (fold("doc_id") == 2).alias("held_out"), "lang_pred", "score")
