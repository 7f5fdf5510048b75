"""Remove text that an earlier document already holds, found with suffix arrays.

Every run of ``length`` bytes that also starts in a document with a smaller id
is removed. Sorting all suffixes of a corpus in one place isn't possible, so the
work is split such that equal runs always meet in one shard:

1. Documents are dealt into groups of a few megabytes. Each group cuts its texts
   into segments by anchor (see ``rolling.anchored_segments``) and sends their
   hashes, packed by shard.
2. A shard compares the segments of each anchor. Copies of a whole segment are
   settled there. Where an anchor has several different segments, one copy of
   each is asked for.
3. The groups send the bytes of those segments to the shard of their anchor. An
   anchor with very many different segments is split into single windows, dealt
   by their own content.
4. A shard sorts the suffixes of its segments by induced sorting, reads runs of
   equal windows from the common prefixes, and returns the spans to remove.

Documents are shuffled once; every step reads the same exchange.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.rolling import anchored_segments, mix, span_hashes
from tablewright.llm.suffixes import common_prefixes, join_pieces, suffix_array

ANCHOR = 20
# Text sizes that bound a task's memory: of a group, and of the blocks it is cut into.
GROUP_BYTES = 8 << 20
BLOCK_BYTES = 1 << 17
# Different segments of one anchor that one shard sorts together.
SHARED_SEGMENTS = 10_000

NOTHING, REPEATED, COMPARE, SPLIT = 0, 1, 2, 3

_BYTE_TOKENS = mix(np.arange(256), 7)
_ASKED = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("anchors", pa.binary()),
                    ("paths", pa.binary()), ("owners", pa.binary())])
_ANSWERED = pa.schema([("part", pa.int64()), ("shard", pa.int64()), ("codes", pa.binary())])
_PIECES = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("rows", pa.binary()),
                     ("starts", pa.binary()), ("sizes", pa.binary()), ("owners", pa.binary()),
                     ("bytes", pa.binary())])
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                     ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     ("kept", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _documents(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Ids and texts of a group, in an order that is the same whenever it is read."""
    ids, texts = table["doc_id"].to_pylist(), table["text"].to_pylist()
    rows = sorted(zip(ids, (t or b"" for t in texts)))
    return np.array([i for i, _ in rows], dtype=np.int64), [t for _, t in rows]


def _segments(texts: list[bytes], length: int, anchor: int):
    """Row, start in the text, number of windows, anchor and hash of all segments."""
    found, first = [], 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (not size or size + len(texts[last]) <= BLOCK_BYTES):
            size += len(texts[last])
            last += 1
        lengths = np.array([len(t) for t in texts[first:last]])
        tokens = _BYTE_TOKENS[np.frombuffer(b"".join(texts[first:last]), dtype=np.uint8)]
        start, count, anchors = anchored_segments(tokens, lengths, length, anchor)
        if len(start):
            offsets = np.cumsum(lengths) - lengths
            row = np.searchsorted(offsets + lengths, start, side="right")
            paths = span_hashes(tokens, start, start + count + length - 1, seed=1)
            found.append((row + first, start - offsets[row], count, anchors, paths))
        first = last
    if not found:
        none = np.empty(0, dtype=np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _runs(keys: np.ndarray) -> list[tuple[int, int, int]]:
    """Each run of equal sorted keys as (key, begin, end)."""
    begin = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else []
    return list(zip(keys[begin].tolist(), begin, [*begin[1:], len(keys)])) if len(keys) else []


def _ask(shards: int, length: int, anchor: int):
    def ask(key, table):
        ids, texts = _documents(table)
        row, _, _, anchors, paths = _segments(texts, length, anchor)
        shard = (anchors % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        rest = (anchors >> np.uint64(32)).astype(np.uint32)[order]
        paths, owners = paths[order], ids[row][order]
        return pa.Table.from_pylist([
            {"shard": s, "part": key[0].as_py(), "anchors": rest[a:b].tobytes(),
             "paths": paths[a:b].tobytes(), "owners": owners[a:b].tobytes()}
            for s, a, b in _runs(shard[order])], schema=_ASKED)
    return ask


def _answer(shared_segments: int):
    def answer(key, table):
        def joined(name, kind):
            return np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)

        anchors, paths, owners = (joined("anchors", np.uint32), joined("paths", np.uint64),
                                  joined("owners", np.int64))
        order = np.lexsort((owners, paths, anchors))
        a, p, o = anchors[order], paths[order], owners[order]
        new_anchor = np.r_[True, a[1:] != a[:-1]]
        new_path = new_anchor | np.r_[True, p[1:] != p[:-1]]
        at_anchor, at_path = np.flatnonzero(new_anchor), np.flatnonzero(new_path)
        of_anchor = np.cumsum(new_anchor) - 1
        different = np.add.reduceat(new_path.astype(np.int64), at_anchor)
        shared = np.minimum.reduceat(o, at_anchor) < np.maximum.reduceat(o, at_anchor)
        ask_for = np.where((different > 1) & shared,
                           np.where(different > shared_segments, SPLIT, COMPARE), NOTHING)
        repeated = o > o[at_path][np.cumsum(new_path) - 1]
        codes = np.empty(len(order), dtype=np.uint8)
        codes[order] = np.where(repeated, REPEATED, ask_for[of_anchor])
        sizes = np.array([len(x) // 4 for x in table["anchors"].to_pylist()])
        ends = np.cumsum(sizes)
        return pa.table({"part": table["part"], "shard": table["shard"],
                         "codes": pa.array([codes[e - n:e].tobytes() for n, e in zip(sizes, ends)],
                                           type=pa.binary())}, schema=_ANSWERED)
    return answer


def _pieces(shard: int, part: int, rows, starts, sizes, owners, data) -> dict:
    return {"shard": shard, "part": part, "rows": rows.astype(np.int32).tobytes(),
            "starts": starts.astype(np.int64).tobytes(),
            "sizes": sizes.astype(np.int64).tobytes(), "owners": owners.tobytes(), "bytes": data}


def _send(shards: int, length: int, anchor: int):
    def send(key, docs, answers):
        part = key[0].as_py()
        ids, texts = _documents(docs)
        row, start, count, anchors, _ = _segments(texts, length, anchor)
        shard = (anchors % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        answered = dict(zip(answers["shard"].to_pylist(), answers["codes"].to_pylist()))
        codes = np.empty(len(row), dtype=np.uint8)
        codes[order] = np.frombuffer(b"".join(answered[s] for s, _, _ in _runs(shard[order])),
                                     dtype=np.uint8)
        size = count + length - 1
        done = codes == REPEATED
        # Settled spans pass the sorting shards under a key of their own.
        out = [_pieces(-1 - part, part, row[done], start[done], size[done], ids[row[done]], None)]

        whole = np.flatnonzero(codes == COMPARE)
        many = np.flatnonzero(codes == SPLIT)
        each = np.repeat(many, count[many])
        step = np.arange(len(each)) - np.repeat(np.cumsum(count[many]) - count[many], count[many])
        starts = np.r_[start[whole], start[each] + step]
        rows = np.r_[row[whole], row[each]]
        sizes = np.r_[size[whole], np.full(len(each), length)]
        texts_of = [texts[r][s:s + n] for r, s, n in zip(rows.tolist(), starts.tolist(),
                                                         sizes.tolist())]
        if len(each):
            tokens = _BYTE_TOKENS[np.frombuffer(b"".join(texts_of[len(whole):]), dtype=np.uint8)]
            at = np.arange(len(each)) * length
            content = span_hashes(tokens, at, at + length, seed=2)
            # Documents come by rising id: the first of equal windows settles those of
            # later documents. Others in its own document share its verdict in the end.
            _, first, same = np.unique(content, return_index=True, return_inverse=True)
            later = ids[row[each]] > ids[row[each]][first][same]
            out.append(_pieces(-1 - part, part, row[each][later], starts[len(whole):][later],
                               np.full(int(later.sum()), length), ids[row[each][later]], None))
            chosen = np.r_[np.arange(len(whole)), len(whole) + first]
            target = np.r_[shard[whole],
                           (content[first] % np.uint64(shards)).astype(np.int64)]
        else:
            chosen, target = np.arange(len(whole)), shard[whole]
        order = np.argsort(target, kind="stable")
        chosen = chosen[order]
        for s, a, b in _runs(target[order]):
            these = chosen[a:b]
            out.append(_pieces(s, part, rows[these], starts[these], sizes[these], ids[rows[these]],
                               b"".join(texts_of[i] for i in these)))
        return pa.Table.from_pylist(out, schema=_PIECES)
    return send


def _sort(length: int):
    def sort(key, table):
        if key[0].as_py() < 0:
            return table
        parts = table["part"].to_pylist()
        read = {n: [np.frombuffer(x, dtype=k) for x in table[n].to_pylist()]
                for n, k in (("rows", np.int32), ("starts", np.int64), ("sizes", np.int64),
                             ("owners", np.int64))}
        sizes, owners = np.concatenate(read["sizes"]), np.concatenate(read["owners"])
        data, ends = b"".join(table["bytes"].to_pylist()), np.cumsum(sizes)
        text = join_pieces([data[e - n:e] for n, e in zip(sizes.tolist(), ends.tolist())])
        array = suffix_array(text)
        shared = common_prefixes(text, array)
        # A cut follows each piece, so a piece begins one position later per piece before it.
        begins = ends - sizes + np.arange(len(sizes))
        piece = np.repeat(np.arange(len(sizes)), sizes + 1)
        array = array[array < len(piece)]
        of = piece[array]
        is_window = array + length <= begins[of] + sizes[of]
        same = np.cumsum(shared[array] < length)[is_window]
        array, of = array[is_window], of[is_window]
        owner = owners[of]
        begin = np.flatnonzero(np.r_[True, same[1:] != same[:-1]])
        least = np.repeat(np.minimum.reduceat(owner, begin), np.diff(np.r_[begin, len(owner)]))
        hit = np.zeros(len(piece), dtype=bool)
        hit[array[owner > least]] = True
        first = np.flatnonzero(hit & ~np.r_[False, hit[:-1]])
        last = np.flatnonzero(hit & ~np.r_[hit[1:], False])
        of = piece[first]
        rows, starts = np.concatenate(read["rows"]), np.concatenate(read["starts"])
        source = np.repeat(np.arange(len(parts)), [len(x) for x in read["rows"]])[of]
        start, size = starts[of] + first - begins[of], last - first + length
        order = np.argsort(source, kind="stable")
        of, start, size = of[order], start[order], size[order]
        return pa.Table.from_pylist(
            [_pieces(0, parts[s], rows[of[a:b]], start[a:b], size[a:b], owners[of[a:b]], None)
             for s, a, b in _runs(source[order])], schema=_PIECES)
    return sort


def _equal_windows(ids, texts, row, start, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and start of every window that equals a given one of the same document."""
    order = np.argsort(row, kind="stable")
    row, start = row[order], start[order]
    rows, starts = [], []
    for i, a, b in _runs(ids[row]):
        first, last = np.searchsorted(ids, i), np.searchsorted(ids, i, side="right")
        lengths = np.array([len(t) for t in texts[first:last]])
        ends = np.cumsum(lengths)
        begins = ends - lengths
        tokens = _BYTE_TOKENS[np.frombuffer(b"".join(texts[first:last]), dtype=np.uint8)]
        at = np.arange(len(tokens) - length + 1)
        content = span_hashes(tokens, at, at + length, seed=2)
        at = at[np.isin(content, content[begins[row[a:b] - first] + start[a:b]])]
        of = np.searchsorted(ends, at, side="right")
        inside = at + length <= ends[of]
        rows.append(of[inside] + first)
        starts.append((at - begins[of])[inside])
    return np.concatenate(rows), np.concatenate(starts)


def _cut(length: int):
    def cut(key, docs, found):
        ids, texts = _documents(docs)
        rows = np.frombuffer(b"".join(found["rows"].to_pylist()), dtype=np.int32)
        starts = np.frombuffer(b"".join(found["starts"].to_pylist()), dtype=np.int64)
        sizes = np.frombuffer(b"".join(found["sizes"].to_pylist()), dtype=np.int64)
        alone = sizes == length
        if alone.any():
            # Of equal windows in a document, a split anchor has only one compared.
            row, start = _equal_windows(ids, texts, rows[alone], starts[alone], length)
            rows, starts = np.r_[rows[~alone], row], np.r_[starts[~alone], start]
            sizes = np.r_[sizes[~alone], np.full(len(row), length)]
        order = np.argsort(rows, kind="stable")
        of = {r: order[a:b] for r, a, b in _runs(rows[order])}
        spans, kept = [], []
        for row, text in enumerate(texts):
            if row not in of:
                spans.append([])
                kept.append(text)
                continue
            edge = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(edge, starts[of[row]], 1)
            np.add.at(edge, starts[of[row]] + sizes[of[row]], -1)
            gone = np.cumsum(edge)[:-1] > 0
            change = np.flatnonzero(np.diff(np.r_[False, gone, False]))
            spans.append([{"start": a, "end": b} for a, b in change.reshape(-1, 2).tolist()])
            kept.append(np.frombuffer(text, dtype=np.uint8)[~gone].tobytes())
        return pa.table({"doc_id": pa.array([None if i == _NO_ID else i for i in ids.tolist()],
                                            type=pa.int64()),
                         "n_bytes": pa.array([len(t) for t in texts], type=pa.int64()),
                         "spans": pa.array(spans, type=_RESULT.field("spans").type),
                         "kept": pa.array(kept, type=pa.binary())}, schema=_RESULT)
    return cut


_NO_ID = 2**63 - 1


def remove_repeated_bytes(docs: DataFrame, length: int = 50, anchor: int = ANCHOR) -> DataFrame:
    """Remove every byte covered by a run of ``length`` bytes that also starts in
    a document with a smaller ``doc_id``.

    Reads the columns ``doc_id`` and ``text``; others are ignored. Returns one row
    per input row: ``doc_id``, ``n_bytes`` (of the UTF-8 text), ``spans`` (the
    removed byte ranges, in order, not touching) and ``kept`` (the other bytes).
    A null text is empty. Rows with the same id count as one document and don't
    remove each other's text. Rows without an id come after all others.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
                       F.col("text").cast("binary").alias("text"))
    total = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = shards = max(1, math.ceil(total / GROUP_BYTES))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    by_part = rows.groupBy("part")

    answers = (by_part.applyInArrow(_ask(shards, length, anchor), _ddl(_ASKED))
               .groupBy("shard").applyInArrow(_answer(SHARED_SEGMENTS), _ddl(_ANSWERED)))
    spans = (by_part.cogroup(answers.groupBy("part"))
             .applyInArrow(_send(shards, length, anchor), _ddl(_PIECES))
             .groupBy("shard").applyInArrow(_sort(length), _ddl(_PIECES)))
    return by_part.cogroup(spans.groupBy("part")).applyInArrow(
        _cut(length),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def repeated_bytes_report(spark, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many an earlier document already holds, in how
    many spans, and a digest of what is left."""
    found = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes",
                        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
