"""Suffix arrays by induced sorting, and their permuted common prefixes, in numpy.

A suffix is small if it is less than the one after it, else large.  Sorting the
leftmost small suffixes fixes all others: one pass over the buckets of first
letters places the large ones, one backwards the small ones.  Both passes handle
a whole bucket at a time; a run of equal letters within a bucket is laid out at
once, so their number depends on the letters in use, not on the text.
"""

from __future__ import annotations

import numpy as np

#: Letters above which the reduced text is sorted by doubling ranks: its letters
#: are then nearly as many as its places, and so would be the buckets.
FEW_LETTERS = 1 << 9


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places before each start that continue its run of equal letters: all
    nearest ones first, then all second ones, and so on."""
    item = np.repeat(np.arange(len(starts)), lengths)
    step = np.arange(len(item)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
    order = np.argsort(step, kind="stable")
    return starts[item[order]] - step[order]


def _place(array: np.ndarray, free: np.ndarray, letters: np.ndarray, items: np.ndarray, step: int) -> None:
    """Put items into the next free places of their letters' buckets, in order."""
    order = np.argsort(letters, kind="stable")
    used, first, count = np.unique(letters[order], return_index=True, return_counts=True)
    within = np.arange(len(items)) - np.repeat(first, count)
    array[np.repeat(free[used], count) + step * within] = items[order]
    free[used] += step * count


def _induce(text: np.ndarray, small: np.ndarray, run_start: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost small ones in theirs."""
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    heads = ends - counts
    array = np.full(len(text), -1)
    letters = np.flatnonzero(counts)
    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    seed_ends = np.cumsum(np.bincount(text[leftmost], minlength=len(counts)))

    free = heads.copy()
    for c in letters:
        base = array[heads[c] : free[c]]
        more = _runs(base, base - run_start[base])
        array[free[c] : free[c] + len(more)] = more
        free[c] += len(more)
        sources = np.concatenate([array[heads[c] : free[c]], seeds[seed_ends[c - 1] if c else 0 : seed_ends[c]]])
        before = sources[sources > 0] - 1
        before = before[text[before] > c]
        if len(before):
            _place(array, free, text[before], before, 1)

    large, free = free, ends - 1
    for c in letters[::-1]:
        base = array[free[c] + 1 : ends[c]][::-1]
        more = _runs(base, base - run_start[base])
        array[free[c] - len(more) + 1 : free[c] + 1] = more[::-1]
        free[c] -= len(more)
        sources = np.concatenate([array[free[c] + 1 : ends[c]][::-1], array[heads[c] : large[c]][::-1]])
        before = sources[sources > 0] - 1
        before = before[text[before] < c]
        if len(before):
            _place(array, free, text[before], before, -1)
    array[0] = len(text) - 1
    return array


def _by_ranks(names: np.ndarray) -> np.ndarray:
    """Suffixes in order, by ranks of ever longer prefixes."""
    rank, reach = names.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-reach] = rank[reach:] + 1
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key)
        rank = np.empty(len(rank), np.int64)
        rank[order] = np.cumsum(np.r_[0, key[order][1:] != key[order][:-1]])
        if rank[order[-1]] == len(rank) - 1 or reach >= len(rank):
            return order
        reach *= 2


def _names(text: np.ndarray, sorted_: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Numbers of the sorted substrings; equal ones share theirs."""
    a, b = sorted_[:-1], sorted_[1:]
    same = lengths[a] == lengths[b]
    left, offset = np.flatnonzero(same), 0
    while len(left):
        equal = text[a[left] + offset] == text[b[left] + offset]
        same[left[~equal]] = False
        offset += 1
        left = left[equal]
        left = left[lengths[a[left]] > offset]
    return np.cumsum(np.r_[0, ~same])


def suffix_array(letters: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a text of small whole numbers, in order."""
    if not len(letters):
        return np.empty(0, np.int64)
    text = np.r_[letters.astype(np.int64) + 1, 0]  # Ends in a letter below all others.
    places = np.arange(len(text))
    change = np.r_[text[1:] != text[:-1], True]
    next_change = np.minimum.accumulate(np.where(change, places, len(text))[::-1])[::-1]
    small = np.r_[text[1:] > text[:-1], True][next_change]
    run_start = np.maximum.accumulate(np.where(np.r_[True, change[:-1]], places, 0))
    leftmost = np.flatnonzero(small & np.r_[False, ~small[:-1]])

    # The substrings from one leftmost small suffix to the next, sorted by a first pass.
    found = _induce(text, small, run_start, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    sorted_ = found[is_leftmost[found]]
    lengths = np.zeros(len(text), np.int64)
    lengths[leftmost] = np.diff(leftmost, append=len(text) - 1) + 1
    names = np.zeros(len(text), np.int64)
    names[sorted_] = _names(text, sorted_, lengths)
    reduced = names[leftmost]
    if reduced.max() < len(reduced) - 1:
        order = suffix_array(reduced) if reduced.max() < FEW_LETTERS else _by_ranks(reduced)
        sorted_ = leftmost[order]
    return _induce(text, small, run_start, sorted_)[1:]


def common_prefixes(text: np.ndarray, array: np.ndarray) -> np.ndarray:
    """For each place of a byte text, how much its suffix shares with the one
    before it in the array.

    Where the letters before two neighbours are equal, their common prefix is one
    shorter than that of the places before them; only the others are compared."""
    previous = np.full(len(text), -1)
    previous[array[1:]] = array[:-1]
    places = np.arange(len(text))
    follows = (places > 0) & (previous > 0)
    follows[follows] = text[places[follows] - 1] == text[previous[follows] - 1]
    first = np.flatnonzero(~follows & (previous >= 0))
    shared = np.zeros(len(text), np.int64)
    words = np.lib.stride_tricks.sliding_window_view(np.r_[text, np.zeros(8, np.uint8)], 8)
    room = len(text) - np.maximum(first, previous[first])
    left, offset = np.arange(len(first)), 0
    while len(left):
        a, b = (np.ascontiguousarray(words[x[left] + offset]).view("<u8")[:, 0] for x in (first, previous[first]))
        apart = a ^ b
        lowest = apart & (~apart + np.uint64(1))
        equal = np.where(apart == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        shared[first[left]] += equal
        offset += 8
        left = left[(equal == 8) & (room[left] > offset)]
    shared[first] = np.minimum(shared[first], room)
    origin = np.maximum.accumulate(np.where(follows, 0, places))
    return np.where(follows, shared[origin] - (places - origin), shared)
