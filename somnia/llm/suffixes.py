"""Sort suffixes of a text by comparing hashes instead of characters.

Prefix sums of a polynomial hash give the hash of any stretch in constant time.
Two suffixes are compared by a binary search for the length they have in
common, so a comparison takes a logarithmic number of steps however long the
common part is.  All comparisons of a merge step run at once.
"""

from __future__ import annotations

import numpy as np

from somnia.llm.words import BASE, INVERSE, powers


class PrefixHashes:
    """Hashes of all stretches of one byte array."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = data
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.back[start]

    def common(self, a: np.ndarray, b: np.ndarray, longest: int) -> np.ndarray:
        """Length of the common beginning of the suffixes at a and b, up to ``longest``."""
        length = np.zeros(len(a), dtype=np.int64)
        step = 1 << (longest.bit_length() - 1)
        while step:
            fits = np.flatnonzero(length + step <= longest)
            x, y = a[fits] + length[fits], b[fits] + length[fits]
            length[fits[self.of(x, step) == self.of(y, step)]] += step
            step >>= 1
        return length

    def before(self, a: np.ndarray, b: np.ndarray, longest: int) -> np.ndarray:
        """Whether the suffix at a sorts before the one at b by its first ``longest`` bytes."""
        length = self.common(a, b, longest)
        differ = length < longest
        out = np.zeros(len(a), dtype=bool)
        out[differ] = self.data[a[differ] + length[differ]] < self.data[b[differ] + length[differ]]
        return out


def sort_suffixes(hashes: PrefixHashes, start: np.ndarray, group: np.ndarray, longest: int) -> np.ndarray:
    """Merge sort: the order of the suffixes at ``start`` by group, then by their first ``longest`` bytes.

    Suffixes in different groups are never compared.  In each round, runs of a
    group merge in pairs: a suffix moves by the number of those in the other
    run that go before it, which a binary search finds.
    """
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0]) if len(order) else np.zeros(0, int)
    size = np.diff(np.r_[first, len(order)])
    begin, size = np.repeat(first, size), np.repeat(size, size)
    run = 1
    while run < size.max(initial=0):
        at = np.flatnonzero(size > run)
        own = (at - begin[at]) // run
        other = begin[at] + (own ^ 1) * run
        low = np.minimum(other, begin[at] + size[at])
        high = np.minimum(other + run, begin[at] + size[at])
        item, left, low_start = start[order[at]], own % 2 == 0, low.copy()
        while (busy := np.flatnonzero(low < high)).size:
            middle = (low[busy] + high[busy]) // 2
            there, here, is_left = start[order[middle]], item[busy], left[busy]
            # Equal suffixes keep their order: those of the left run go first.
            goes_first = np.where(is_left, hashes.before(there, here, longest), ~hashes.before(here, there, longest))
            low[busy[goes_first]] = middle[goes_first] + 1
            high[busy[~goes_first]] = middle[~goes_first]
        rank = at - begin[at] - own * run
        target = begin[at] + (own // 2) * 2 * run + rank + low - low_start
        order[target] = order[at]
        run *= 2
    return order


def repeated(hashes: PrefixHashes, start: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at each start are also at another start of the same group."""
    order = sort_suffixes(hashes, start, group, length)
    a, b = order[:-1], order[1:]
    same = np.flatnonzero((group[a] == group[b]) & (hashes.of(start[a], length) == hashes.of(start[b], length)))
    out = np.zeros(len(start), dtype=bool)
    views = np.lib.stride_tricks.sliding_window_view(hashes.data, length) if len(same) else None
    for part in np.array_split(same, len(same) // 10_000 + 1):
        if len(part):  # equal hashes are checked on the bytes themselves
            equal = part[(views[start[a[part]]] == views[start[b[part]]]).all(axis=1)]
            out[a[equal]] = out[b[equal]] = True
    return out
