"""Suffix order of many short documents, built column by column.

Round j adds the suffix of length j of every document at once. The transform
known so far holds, for each suffix, the symbol before it; a stable sort of
these symbols gives the place of every new suffix. The length of the prefix
that each suffix shares with the one before it is updated at the new places
only. A symbol can be a block of bytes: a text then counts as one document per
offset in the block, which keeps every start position and shortens the rounds.
"""

from __future__ import annotations

import numpy as np


def suffix_order(values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes in sorted order, and the prefix each shares with the last.

    Document i is values[begins[i]:begins[i + 1]].
    Equal suffixes are in document order. Empty suffixes come first, as the
    position after their document's end.
    """
    _, symbols = np.unique(values, return_inverse=True)
    # NumPy sorts integers of up to 16 bits in linear time.
    kind = np.uint16 if len(symbols) == 0 or symbols.max() < 65_535 else np.uint32
    symbols = np.append(symbols + 1, 0).astype(kind)
    n, end = len(begins) - 1, begins[1:]
    before = np.where(end > begins[:-1], symbols[end - 1], 0).astype(kind)
    suffix, shared = end.astype(np.int64), np.zeros(n, np.int16)
    at = np.arange(n)                 # where each document's longest suffix so far stands
    alive = np.flatnonzero(end > begins[:-1])
    length = 0
    while len(alive):
        length += 1
        order = np.argsort(before, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        ended = len(order) - np.count_nonzero(before)
        here = at[alive]
        by_place = np.argsort(here)
        alive, here = alive[by_place], here[by_place]
        k = rank[here].astype(np.int64)
        symbol = before[here]
        # Neighbours with the same first symbol; their common prefix grows by that symbol.
        left = order[np.maximum(k - 1, 0)]
        has_left = (k > 0) & (before[left] == symbol)
        right = order[np.minimum(k + 1, len(order) - 1)]
        has_right = (k + 1 < len(order)) & (before[right] == symbol)
        padded = np.append(shared, np.int16(0))

        def common(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return np.minimum.reduceat(padded, np.stack((low + 1, high + 1), axis=1).ravel())[::2] + np.int16(1)

        new_place = k - ended + n
        kept = np.ones(len(order) - ended + n, bool)
        kept[new_place] = False
        start = end[alive] - length
        more = start > begins[alive]
        grown = np.empty(len(kept), kind), np.empty(len(kept), np.int64), np.empty(len(kept), np.int16)
        fresh = (np.where(more, symbols[start - 1], 0), start, np.int16(0))
        for out, old, added in zip(grown, (before, suffix, shared), fresh):
            out[kept] = old
            out[new_place] = added
        if has_left.any():
            grown[2][new_place[has_left]] = common(left[has_left], here[has_left])
        if has_right.any():
            grown[2][new_place[has_right] + 1] = common(here[has_right], right[has_right])
        follower = new_place[~has_right] + 1
        grown[2][follower[follower < len(kept)]] = 0
        # Earlier suffixes move up by the number of new ones before them.
        before, suffix, shared = grown
        at[alive] = new_place
        alive = alive[more]
    return suffix, shared


def repeated_windows(values: np.ndarray, begins: np.ndarray, window: int, keep_first: bool = False) -> np.ndarray:
    """Which windows of ``window`` bytes start elsewhere in the shard too (or earlier, if ``keep_first``)."""
    found = np.zeros(len(values), bool)
    block = next(b for b in (8, 4, 2, 1) if window % b == 0)
    if len(values) < window:
        return found
    codes = np.ndarray(len(values) - block + 1, f"<u{block}", np.ascontiguousarray(values), strides=(1,))
    row = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[:len(codes)]
    at = np.arange(len(codes))
    inside = at + block <= begins[row + 1]
    at, document = at[inside], (row * block + (at - begins[row]) % block)[inside]
    chained = np.argsort(document, kind="stable")
    at = at[chained]
    suffix, shared = suffix_order(codes[at], np.searchsorted(document[chained], np.arange((len(begins) - 1) * block + 1)))
    same = np.append(shared >= window // block, False)
    if keep_first:
        place = np.append(at, len(values))[suffix]
        heads = np.flatnonzero(~same[:-1])
        earliest = np.minimum.reduceat(place, heads)[np.cumsum(~same[:-1]) - 1]
        found[place[place > earliest]] = True
    else:
        found[at[suffix[same[:-1] | same[1:]]]] = True
    return found
