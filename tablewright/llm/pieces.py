"""Encode texts into the pieces of a merge-type vocabulary, and decode them.

An encoder splits a word into characters and keeps an agenda of neighbouring
pairs that form a piece. Taking the best-scored pair merges it and adds the
pairs that the new piece forms with its neighbours, until the agenda is empty.

No piece holds a space after another character, so words can be encoded apart:
each block of texts encodes its different words once, one agenda per row of an
array, and compares them with what the sentencepiece library says. Working arrays
only ever cover a small part of a block's texts or words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
NEVER = np.int32(2**31 - 1)
# Longer words get an agenda of their own; arrays of agendas are padded.
ROW_CHARACTERS = 64
# Texts that share their different words, texts whose ids are put together at once,
# and words that are encoded at once.
BLOCK_BYTES = 16 << 20
PART_BYTES = 1 << 20
PART_WORDS = 1 << 14


class PieceTable:
    """The pieces of a vocabulary file, with its encoder and decoder."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.size = self.library.vocab_size()
        self.ids: dict[str, int] = {}
        scores = np.zeros(n)
        texts = [b""] * n
        for i in range(n):
            piece = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                texts[i] = bytes([int(piece[3:5], 16)])
            elif not (self.library.is_control(i) or self.library.is_unknown(i)):
                self.ids[piece] = i
                scores[i] = -self.library.get_score(i)
                texts[i] = piece.replace(SPACE, " ").encode()
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("a piece holds a space after another character; "
                             "words of this vocabulary can't be encoded apart")
        self.texts = pa.array(texts, type=pa.binary())
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Line breaks and tabs that no longer piece holds stand alone as well.
        self.alone = np.zeros(256, dtype=bool)
        self.alone[[ord(c) for c in "\n\r\t"
                    if not any(c in p and len(p) > 1 for p in self.ids)]] = True
        # The rank of each piece in the order of merging, and every pair that forms it.
        self.rank = np.empty(n, dtype=np.int32)
        self.rank[np.argsort(scores, kind="stable")] = np.arange(n)
        self.by_rank = np.argsort(self.rank)
        pairs = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * n + right] = self.rank[i]
        self.pairs = pairs
        keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_keys = np.r_[keys, np.int64(2**62)]
        self.pair_ranks = np.array([*(pairs[k] for k in keys.tolist()), NEVER], dtype=np.int32)
        # Characters without a piece become symbols past the last id: they never merge.
        self.symbols = np.arange(0x110000, dtype=np.int64) + n
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merging rank of pairs of symbols; NEVER where they form no piece."""
        keys = left * self.size + right
        keys[(left >= self.size) | (right >= self.size)] = 2**61
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def _one_agenda(self, symbols: list[int]) -> list[int]:
        n, last = self.size, len(symbols) - 1
        before, after = list(range(-1, last)), list(range(1, last + 2))

        def pair(left, right):
            a, b = symbols[left], symbols[right]
            rank = self.pairs.get(a * n + b) if a < n and b < n else None
            return None if rank is None else (int(rank), left, right, a, b)

        agenda = [p for p in map(pair, range(last), range(1, last + 1)) if p]
        heapify(agenda)
        while agenda:
            rank, left, right, a, b = heappop(agenda)
            if symbols[left] != a or symbols[right] != b or after[left] != right:
                continue  # one side has merged with another neighbour
            symbols[left], symbols[right] = int(self.by_rank[rank]), -1
            after[left] = following = after[right]
            if following <= last:
                before[following] = left
                if found := pair(left, following):
                    heappush(agenda, found)
            if before[left] >= 0 and (found := pair(before[left], left)):
                heappush(agenda, found)
        return [s for s in symbols if s >= 0]

    def _agendas(self, symbols: np.ndarray) -> np.ndarray:
        """Merge rows of symbols, padded with -1, in place: one pair a row at a time."""
        rows, width = symbols.shape
        after = np.tile(np.arange(1, width + 1, dtype=np.int16), (rows, 1))
        before = after - 2
        agenda = np.full((rows, width), NEVER, dtype=np.int32)
        real = symbols[:, 1:] >= 0
        agenda[:, :-1][real] = self._ranks(symbols[:, :-1][real], symbols[:, 1:][real])
        live = np.arange(rows)
        while True:
            left = agenda[live].argmin(axis=1)  # the leftmost of equals
            rank = agenda[live, left]
            going = rank < NEVER
            live, left, rank = live[going], left[going], rank[going]
            if not len(live):
                return symbols
            right = after[live, left].astype(np.int64)
            following = after[live, right].astype(np.int64)
            merged = self.by_rank[rank]
            symbols[live, left], symbols[live, right] = merged, -1
            after[live, left] = following
            agenda[live, left] = agenda[live, right] = NEVER
            inside = following < width
            inside[inside] = symbols[live[inside], following[inside]] >= 0
            r, f = live[inside], following[inside]
            before[r, f] = left[inside]
            agenda[r, left[inside]] = self._ranks(merged[inside], symbols[r, f])
            previous = before[live, left].astype(np.int64)
            inside = previous >= 0
            r, p = live[inside], previous[inside]
            agenda[r, p] = self._ranks(symbols[r, p], merged[inside])

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        text = b"".join(words.to_pylist()).decode()
        symbols = self.symbols[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)]
        sizes = pc.utf8_length(words.cast(pa.string())).to_numpy(zero_copy_only=False)
        begins = np.cumsum(sizes) - sizes
        shortest = 0
        for width in (8, 16, 32, ROW_CHARACTERS):
            rows = np.flatnonzero((sizes > shortest) & (sizes <= width))
            shortest = width
            for rows in np.array_split(rows, len(rows) // 50_000 + 1):
                at = begins[rows, None] + np.arange(width)
                real = np.arange(width) < sizes[rows, None]
                table = np.where(real, symbols[np.minimum(at, len(symbols) - 1)], -1)
                symbols[at[real]] = self._agendas(table)[real]
        for row in np.flatnonzero(sizes > ROW_CHARACTERS):
            part = slice(begins[row], begins[row] + sizes[row])
            merged = self._one_agenda(symbols[part].tolist())
            symbols[part] = merged + [-1] * (int(sizes[row]) - len(merged))
        word = np.repeat(np.arange(len(sizes)), sizes)[symbols >= 0]
        symbols = symbols[symbols >= 0]
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):  # a character without a piece is written as its bytes
            spelt = [[self.byte_ids[b] for b in chr(s - self.size).encode()]
                     for s in symbols[unknown].tolist()]
            repeat = np.ones(len(symbols), dtype=np.int64)
            repeat[unknown] = [len(s) for s in spelt]
            ids, word = np.repeat(symbols, repeat), np.repeat(word, repeat)
            ids[ids >= self.size] = list(chain.from_iterable(spelt))
            symbols = ids
        return symbols.astype(np.int32), np.bincount(word, minlength=len(sizes))

    def check_words(self, words: pa.Array, ids: np.ndarray,
                    counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same ids where the library agrees, else the library's."""
        # The library puts a space before a text; a word without one follows a line break.
        break_ids = len(self.library.encode("\n"))
        texts = [w.decode() for w in words.to_pylist()]
        spaced = [len(t) > 1 and t[0] == " " for t in texts]
        said = self.library.encode([t[1:] if s else "\n" + t for t, s in zip(texts, spaced)],
                                   num_threads=1)
        said = [x if s else x[break_ids:] for x, s in zip(said, spaced)]
        flat = np.fromiter(chain.from_iterable(said), dtype=np.int32)
        sizes = np.fromiter(map(len, said), dtype=np.int64, count=len(said))
        if np.array_equal(flat, ids) and np.array_equal(sizes, counts):
            return ids, counts
        return flat, sizes

    def split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """All words of the texts, each with the spaces before it, and how many each has."""
        texts = [b" " + t.replace(SPACE.encode(), b" ") if t else b"" for t in texts]
        data = b"".join(texts)
        if not data:
            return pa.array([], type=pa.binary()), np.zeros(len(texts), dtype=np.int64)
        codes, lengths = np.frombuffer(data, dtype=np.uint8), np.array([len(t) for t in texts])
        space, alone = codes == 32, self.alone[codes]
        new = alone.copy()
        new[1:] |= (space[1:] & ~space[:-1]) | alone[:-1]
        new[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        begins = np.flatnonzero(new)
        offsets = np.r_[begins, len(data)].astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(begins),
                                      [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return words, np.diff(np.searchsorted(begins, np.r_[0, np.cumsum(lengths)]))

    def encode_different(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Checked ids of all words in a row, and how many each word has."""
        ids, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for first in range(0, len(words), PART_WORDS):
            part = words[first:first + PART_WORDS]
            for found, to in zip(self.check_words(part, *self.encode_words(part)), (ids, counts)):
                to.append(found)
        return np.concatenate(ids), np.concatenate(counts)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Iterator[pa.ListArray]:
        """Ids of each text, with the end id last if one is given; a part of the texts at a time."""
        coded, per_text = [], []
        for part in slices(texts, PART_BYTES):
            words, counts = self.split([t or b"" for t in part.to_pylist()])
            coded.append(words.dictionary_encode())
            per_text.append(counts)
        if not coded:
            return
        coded = pa.chunked_array(coded).unify_dictionaries().chunks
        ids, counts = self.encode_different(coded[0].dictionary)
        first = np.cumsum(counts) - counts
        for part, n_words in zip(coded, per_text):
            which = part.indices.to_numpy()
            begins, sizes = first[which], counts[which]
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            all_ids = ids[np.repeat(begins - ends + sizes, sizes) + np.arange(total)]
            bounds = np.r_[0, ends][np.r_[0, np.cumsum(n_words)]]
            if end_id is not None:
                all_ids = np.insert(all_ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
            yield pa.ListArray.from_arrays(pa.array(bounds, type=pa.int32()),
                                           pa.array(all_ids, type=pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, without the space put before its first word.
        Bytes that don't form a character become replacement characters."""
        spelt = pa.ListArray.from_arrays(ids.offsets, self.texts.take(ids.values))
        joined = pc.binary_join(spelt, b"").to_pylist()
        return pa.array([t.removeprefix(b" ").decode(errors="replace") for t in joined],
                        type=pa.string())


def slices(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Consecutive texts of about ``limit`` bytes together, a longer text alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts[first:last]
        first = last


@lru_cache(maxsize=2)
def _table(model: bytes) -> PieceTable:
    return PieceTable(model)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A vocabulary file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, end: bool = True) -> DataFrame:
    """Encode each ``text`` and decode it again.

    Returns ``doc_id``, ``ids`` (with the vocabulary's end id last if ``end``) and
    ``decoded`` for each input row; other columns are ignored. A null text is
    empty: it has no ids but the end id.
    """
    def encode(batches):
        table = _table(model)
        end_id = table.library.eos_id() if end else None
        for batch in batches:
            first = 0
            for texts in slices(batch["text"], BLOCK_BYTES):
                for ids in table.encode(texts, end_id):
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"][first:first + len(ids)], ids, table.decode(ids)],
                        ["doc_id", "ids", "decoded"])
                    first += len(ids)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def encoding_report(spark, tables_dir: str) -> DataFrame:
    """Per document: how many ids it has, and digests of its ids and of their text."""
    coded = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_model())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
                        .alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
