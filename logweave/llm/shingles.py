"""Hashed word shingles of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_PART = 1 << 18  # bytes hashed together
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit integers with all bits stirred."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(text: np.ndarray, is_gap: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word in bytes of UTF-8; words are cut at white space, or at
    the bytes that ``is_gap`` marks."""
    edge = np.diff(np.concatenate(([True], is_gap[text], [True])).view(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    size = max(_PART * 2, 1 << (len(text) + 1).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[: len(text)], out=total[1:])
    return starts, ends, mixed((total[ends] - total[starts]) * down[starts])


def shingles(texts: list[str | None], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``words`` words, repeated ones included.

    A text with fewer words has one shingle of all of them, one without words has none.
    """
    data = [(t or "").encode("utf-8") for t in texts]
    hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    at = 0
    while at < len(data):
        upto, size = at, 0
        while upto < len(data) and (upto == at or size + len(data[upto]) < _PART):
            size += len(data[upto]) + 1
            upto += 1
        ends = np.cumsum([len(t) + 1 for t in data[at:upto]])
        starts, _, word = word_hashes(np.frombuffer(b" ".join(data[at:upto]), np.uint8))
        owner = np.searchsorted(ends, starts, "right")
        padded = np.concatenate((word, np.zeros(words, np.uint64)))
        owned = np.concatenate((owner, np.full(words, -1)))
        n = len(word)
        total = word.copy()
        for k in range(1, words):
            same = owned[k : n + k] == owner
            total = mixed(total + np.where(same, padded[k : n + k], np.uint64(0)))
        first = np.ones(n, bool)
        first[1:] = owner[1:] != owner[:-1]
        whole = owned[words - 1 : n + words - 1] == owner
        keep = whole | first
        hashes.append(total[keep])
        owners.append(owner[keep] + at)
        at = upto
    return np.concatenate(hashes), np.concatenate(owners)


def numbered(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text as a set: the n-th occurrence of a hash gets an id of its own."""
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(new)
    occurrence = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return mixed(hashes + occurrence.astype(np.uint64) * np.uint64(_BASE)), owners
