"""Vectorised hashes over runs of tokens, and the anchors that split them.

All functions work on one block of text inside a task. A block is a flat array
of tokens (bytes or word hashes) of several documents; a run of tokens never
crosses from one document into the next.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64) + np.uint64((0xD1B54A32D192ED03 * (2 * seed + 1)) & (2**64 - 1))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=8)
def _powers(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    base = (_BASE * (2 * seed + 1)) % 2**64
    up = np.full(size, base, dtype=np.uint64)
    down = np.full(size, pow(base, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def span_hashes(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each tokens[start:end]; equal spans have equal hashes."""
    size = 1 << max(16, int(len(tokens)).bit_length())
    up, down = _powers(size, seed)
    sums = np.zeros(len(tokens) + 1, dtype=np.uint64)
    np.cumsum(tokens * up[:len(tokens)], out=sums[1:], dtype=np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64), seed)


def document_ends(lengths: np.ndarray) -> np.ndarray:
    """For each token, the index just past the last token of its document."""
    return np.repeat(np.cumsum(lengths), lengths)


def anchored_segments(tokens: np.ndarray, lengths: np.ndarray, window: int,
                      anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows of each document by their anchor.

    The anchor of a window is its run of ``anchor`` tokens with the smallest
    hash (the leftmost of equals), so equal windows have equal anchors wherever
    they stand. Neighbouring windows mostly share one; each such group is a
    segment. Returns, per segment, the first token of its first window, how many
    windows it has, and the anchor's hash. Documents shorter than a window have
    none.
    """
    none = np.empty(0, dtype=np.int64)
    n = len(tokens)
    if n < window:
        return none, none, none.astype(np.uint64)
    at = np.arange(n - anchor + 1)
    hashes = span_hashes(tokens, at, at + anchor)
    # The low bits carry the position, so that a minimum also tells where it is.
    bits = np.uint64(max(1, int(n).bit_length()))
    least = (hashes >> bits << bits) | at.astype(np.uint64)
    reach, width = 1, window - anchor + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    chosen = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.arange(len(chosen)) + window <= document_ends(lengths)[:len(chosen)]
    new = inside.copy()
    new[1:] &= (chosen[1:] != chosen[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    if not len(first):
        return none, none, none.astype(np.uint64)
    count = np.add.reduceat(inside.astype(np.int64), first)
    return first, count, hashes[chosen[first]]


# Bytes that stand in words: all but ASCII white space; and the letters and
# digits of ASCII with every byte of other characters.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
BYTES = np.arange(256, dtype=np.uint8)
LOWER = BYTES + np.where((BYTES >= 65) & (BYTES <= 90), 32, 0).astype(np.uint8)
# What remains of eight bytes where a word has only 0 to 8 of them left.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def blocks(texts: list[bytes], limit: int = 1 << 18):
    """Consecutive texts of about ``limit`` bytes together, a longer text alone:
    (index of the first, byte array, length of each)."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= limit):
            size += len(texts[last])
            last += 1
        yield (first, np.frombuffer(b"".join(texts[first:last]), dtype=np.uint8),
               np.array([len(t) for t in texts[first:last]]))
        first = last


def find_words(data: np.ndarray, lengths: np.ndarray,
               letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in a block, and how many each text has."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(lengths), np.int64)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = letters[data]
    opens = np.zeros(len(data) + 1, dtype=bool)
    ends = np.cumsum(lengths)
    opens[np.r_[0, ends[:-1]]] = True
    start = inside & (opens | ~np.r_[False, inside[:-1]])
    starts = np.flatnonzero(start)
    closes = np.zeros(len(data), dtype=bool)
    closes[:] = inside[:-1] & (~inside[1:] | opens[1:])
    closes[-1] = inside[-2]
    counts = np.diff(np.searchsorted(starts, np.r_[0, ends]))
    return starts, np.flatnonzero(closes) + 1, counts


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word data[start:end] of a byte array; words aren't empty.

    Eight bytes at a time are scrambled together with their place in the word. A sum
    of powers would do for short runs, but gives some long words of two letters the
    same hash whatever its base is.
    """
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    groups = (ends - starts + 7) // 8
    first = np.cumsum(groups) - groups
    place = np.arange(groups.sum()) - np.repeat(first, groups)
    at = np.repeat(starts, groups) + 8 * place
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))[at]
    eights &= _FIRST_BYTES[np.minimum(np.repeat(ends, groups) - at, 8)]
    scrambled = mix(mix(eights, 7) + place.astype(np.uint64))
    return mix(np.add.reduceat(scrambled, first) + (ends - starts).astype(np.uint64), 1)


def word_runs(data: np.ndarray, lengths: np.ndarray, words: int,
              letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of lower-cased words in a block's texts, the runs that
    each text has, and its words."""
    start, end, counts = find_words(data, lengths, letters)
    tokens = word_hashes(LOWER[data], start, end)
    runs = np.maximum(counts - words + 1, 0)
    shift = np.cumsum(counts) - counts - np.cumsum(runs) + runs
    begin = np.repeat(shift, runs) + np.arange(runs.sum())
    return span_hashes(tokens, begin, begin + words), runs, counts
