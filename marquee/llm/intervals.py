"""Common prefixes from a Burrows-Wheeler transform, up to a threshold.

The suffixes of a text are sorted and its transform is the byte before each.
Intervals of the order that share a prefix are extended breadth-first by one
byte to the left; the end of an interval not seen before is a place where
neighbours have exactly one byte less in common than the interval's prefix.  So
common prefixes come out by increasing length, and the search stops at the
threshold: places still unmarked join suffixes that agree at least that far.
"""

from __future__ import annotations

import numpy as np

#: Ends every text; no UTF-8 text holds this byte.
END = 0xFF


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The order of all suffixes by at least their first ``depth`` bytes."""
    n = len(text)
    padded = np.concatenate([text, np.full(8, END, "uint8")])
    key = np.zeros(n, "uint64")
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + n]
    span = 8
    while True:
        order = np.argsort(key, kind="stable")
        if span >= depth:
            return order
        key = key[order]
        rank = np.empty(n, "uint32")
        rank[order] = np.cumsum(np.concatenate([[False], key[1:] != key[:-1]]), dtype="uint32")
        key = rank * np.uint64(n + 1)
        key[: max(0, n - span)] += rank[span:]
        key[max(0, n - span) :] += np.uint64(n)
        span *= 2


def _extended(places: np.ndarray, before: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where intervals end after they are extended by the byte ``before``."""
    wanted = before * np.int64(len(places) + 1)
    wanted += ends
    return np.searchsorted(places, wanted).astype("int32")


def shared_prefixes(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order and, per place in it, a number that suffixes share if they agree for ``least`` bytes.

    Only numbers of suffixes with ``least`` bytes before the next ``END`` mean anything.
    """
    n = len(text)
    order = suffix_order(text, least)
    transform = text[order - 1]
    places = transform * np.int64(n + 1)
    places += np.arange(n, dtype="int32")
    places.sort()  # first by byte, then by place: searching it maps an interval to its extension
    marked = np.zeros(n + 1, bool)
    marked[[0, n]] = True
    low, high = np.array([0], "int32"), np.array([n], "int32")
    kind = "uint32" if n < 1 << 24 else "int64"  # holds an interval's number and a byte
    for _ in range(least):
        size = high - low
        inside = np.repeat((low - np.cumsum(size) + size).astype("int32"), size)
        inside += np.arange(len(inside), dtype="int32")
        before = transform[inside]
        del inside
        pairs = np.repeat(np.arange(len(low), dtype=kind) << 8, size)
        pairs += before
        pairs = pairs[before != END]
        pairs.sort()
        pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)]]
        owner, before = pairs >> 8, (pairs & 255).astype("uint8")
        new_high = _extended(places, before, high[owner])
        fresh = ~marked[new_high]
        fresh[new_high == n] = True
        owner, before, new_high = owner[fresh], before[fresh], new_high[fresh]
        if not len(owner):
            break
        marked[new_high] = True
        low, high = _extended(places, before, low[owner]), new_high
    return order, np.cumsum(marked[:-1])
