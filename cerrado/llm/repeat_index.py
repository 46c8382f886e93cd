"""Repeated byte strings of a small text, found on its Burrows-Wheeler transform.

Numpy only; runs inside Spark tasks on shards of at most a few megabytes.
"""

from __future__ import annotations

import numpy as np

#: Three ranks of a sorting step fit into 63 bits up to this many positions.
MAX_POSITIONS = 1 << 21


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` codes (or more) that start there; past the end counts lowest.

    ``codes`` lie below 511. The first key packs seven of them; after that, ranks of prefixes are
    combined three at a time, so the sorted depth triples each round.
    """
    n = len(codes)
    if n > MAX_POSITIONS:
        raise ValueError(f"a shard has {n} positions, more than {MAX_POSITIONS}")
    padded = np.r_[codes.astype(np.int64) + 1, np.zeros(6, np.int64)]
    key, known = np.zeros(n, np.int64), 7
    for i in range(known):
        key = key << 9 | padded[i : i + n]
    while True:
        order = np.argsort(key)
        if known >= depth:
            return order
        fresh = np.r_[False, key[order][1:] != key[order][:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh) + 1
        key = rank << 42
        key[: max(n - known, 0)] |= rank[known:] << 21
        key[: max(n - 2 * known, 0)] |= rank[2 * known :]
        known *= 3


def repeat_classes(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted positions, and for each whether it shares its first ``length`` codes with the one before.

    Interval expansion: beginning with the interval of all suffixes, each round extends every
    interval backward by each code that precedes it. The right border of an interval found for
    the first time in round ``l`` has a longest common prefix of ``l``, so the values come in
    increasing order and the search stops at ``length``. Borders not found by then separate
    suffixes that share at least ``length`` codes.
    """
    n = len(codes)
    order = suffix_order(codes, length)
    before = codes[order - 1].astype(np.uint16)
    by_code = np.argsort(before, kind="stable")
    step = np.empty(n, np.int64)
    step[by_code] = np.arange(n)
    same = before[by_code][1:] == before[by_code][:-1]
    following, previous = np.full(n, n), np.full(n, -1)
    following[by_code[:-1][same]] = by_code[1:][same]
    previous[by_code[1:][same]] = by_code[:-1][same]

    open_border = np.ones(n + 1, bool)
    open_border[[0, n]] = False
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        count = high - low
        if not len(count):
            break
        index = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        # The first and last row of an interval with a given code before it bound the extended interval.
        starts = np.sort(step[index[previous[index] < np.repeat(low, count)]])
        ends = np.sort(step[index[following[index] >= np.repeat(high, count)]]) + 1
        fresh = open_border[ends]
        low, high = starts[fresh], ends[fresh]
        open_border[high] = False
    return order, open_border[:n]
