"""Suffix arrays of byte texts by induced sorting, with permuted common prefixes.

Works on one shard inside a task. The scan that induces the order handles a
whole character bucket per step, so it stays linear and runs in numpy.
"""

from __future__ import annotations

import numpy as np

from tablewright.llm.rolling import span_hashes

# Codes below every character: the end of the text, and a cut between pieces.
END, CUT = 0, 1


def join_pieces(pieces: list[bytes]) -> np.ndarray:
    """Codes of UTF-8 pieces with a cut after each and the end mark last.

    UTF-8 never uses the bytes above 0xF4, so every byte can move up by two.
    """
    data = np.frombuffer(b"\xff".join([*pieces, b"\xff"]), dtype=np.uint8)
    codes = np.where(data == 255, np.uint8(CUT), data + np.uint8(2))
    codes[-1] = END
    return codes


def _types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one that starts right after it."""
    n = len(text)
    smaller = np.empty(n, dtype=bool)
    smaller[-1] = True
    differs = np.flatnonzero(text[1:] != text[:-1])
    # A run of equal characters takes the type of its last one.
    run_of = np.searchsorted(differs, np.arange(n - 1))
    smaller[:-1] = (text[differs] < text[differs + 1])[run_of]
    return smaller


def _place(array, pointers, chars, positions, step) -> None:
    """Append positions to their characters' buckets, in order, moving by step."""
    order = np.argsort(chars, kind="stable")
    ranked = chars[order]
    counts = np.bincount(ranked, minlength=256)
    begin = np.cumsum(counts) - counts
    array[pointers[ranked] + step * (np.arange(len(ranked)) - begin[ranked])] = positions[order]
    pointers += step * counts


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from that of the leftmost-smaller ones."""
    n = len(text)
    sizes = np.bincount(text, minlength=256)
    heads = np.cumsum(sizes) - sizes
    array = np.full(n, -1, dtype=np.int32)

    by_char = np.argsort(text[leftmost], kind="stable")
    leftmost = leftmost[by_char]
    bounds = np.searchsorted(text[leftmost], np.arange(257))
    front = heads.copy()
    used = np.flatnonzero(sizes)

    def spread(found, wanted, pointers, step, char):
        """Place the predecessors of wanted type; return those in the same bucket."""
        before = found - 1
        before = before[before >= 0]
        before = before[smaller[before] == wanted]
        chars = text[before]
        _place(array, pointers, chars, before, step)
        return before[chars == char]

    for char in used:  # larger suffixes, from the smallest bucket up
        found = array[heads[char]:front[char]]
        while len(found):
            found = spread(found, False, front, 1, char)
        spread(leftmost[bounds[char]:bounds[char + 1]], False, front, 1, -1)

    back = heads + sizes - 1
    array[0] = n - 1  # the end mark alone is in the first bucket
    back[END] -= 1
    for char in used[::-1]:  # smaller suffixes, from the largest bucket down
        found = array[back[char] + 1:heads[char] + sizes[char]][::-1]
        while len(found):
            found = spread(found, True, back, -1, char)
        spread(array[heads[char]:front[char]][::-1], True, back, -1, -1)
    return array


def order_names(names: np.ndarray) -> np.ndarray:
    """The suffix order of a sequence of names, whose last one is unique and
    smallest. Each level of the recursion names pairs of the level before, and
    only names that still occur twice are sorted again."""
    n, reach = len(names), 1
    rank = names.astype(np.int64)
    counts = np.bincount(rank)
    # A name's rank is the number of positions with a smaller name.
    rank = (np.cumsum(counts) - counts)[rank]
    open_ = np.flatnonzero(counts[names] > 1)
    while len(open_):
        nxt = rank[np.minimum(open_ + reach, n - 1)]
        key = rank[open_] * np.int64(n) + nxt
        order = np.argsort(key)
        key, open_ = key[order], open_[order]
        group = rank[open_]
        new_group = np.r_[True, group[1:] != group[:-1]]
        new_key = np.r_[True, key[1:] != key[:-1]]
        at = np.arange(len(open_))
        start = np.maximum.accumulate(np.where(new_group, at, 0))
        first = np.maximum.accumulate(np.where(new_key, at, 0))
        rank[open_] = group + first - start
        alone = new_key & np.r_[new_key[1:], True]
        open_ = open_[~alone]
        reach *= 2
    order = np.empty(n, dtype=np.int64)
    order[rank] = np.arange(n)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; text ends with its only END."""
    if len(text) == 1:
        return np.zeros(1, dtype=np.int32)
    smaller = _types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    array = _induce(text, smaller, leftmost)
    # That sorted the pieces from one leftmost-smaller position to the next.
    is_leftmost = np.zeros(len(text), dtype=bool)
    is_leftmost[leftmost] = True
    ranked = array[is_leftmost[array]]
    stop = np.minimum(np.r_[leftmost[1:], len(text) - 1] + 1, len(text))
    piece = np.empty(len(text), dtype=np.uint64)
    piece[leftmost] = span_hashes(text.astype(np.uint64) + np.uint64(1), leftmost, stop)
    labels = piece[ranked]
    name_of = np.empty(len(text), dtype=np.int64)
    name_of[ranked] = np.cumsum(np.r_[False, labels[1:] != labels[:-1]])
    return _induce(text, smaller, leftmost[order_names(name_of[leftmost])])


def common_prefixes(text: np.ndarray, array: np.ndarray) -> np.ndarray:
    """For each text position, how many characters its suffix shares with the
    one before it in the order (0 for the first).

    Where the characters before both suffixes agree, the length is one less than
    at the position before; only the other positions are compared.
    """
    n = len(text)
    before = np.empty(n, dtype=np.int32)
    before[array[1:]] = array[:-1]
    before[array[0]] = n - 1
    at = np.arange(n)
    compare = (at == 0) | (before == 0)
    compare |= text[at - 1] != text[before - 1]
    compare[array[0]] = True
    left = np.flatnonzero(compare)
    right = before[left].astype(np.int64)
    padded = np.concatenate([text, np.zeros(16, dtype=np.uint8)])
    words = np.ndarray((n + 8,), dtype="<u8", buffer=padded, strides=(1,))
    length = np.zeros(len(left), dtype=np.int64)
    going = np.flatnonzero(left != right)
    while len(going):
        a = np.minimum(left[going] + length[going], n)
        b = np.minimum(right[going] + length[going], n)
        differ = words[a] ^ words[b]
        same = differ == 0
        lowest = differ & (~differ + np.uint64(1))
        length[going] += np.where(same, 8, (np.frexp(lowest.astype(np.float64))[1] - 1) // 8)
        going = going[same]
    latest = np.cumsum(compare) - 1
    return length[latest] - (at - left[latest])
