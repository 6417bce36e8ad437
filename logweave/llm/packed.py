"""Columns of integers packed into binaries, for shuffles of many small keys.

A row of a shuffle costs far more than the few bytes of a hashed key. Tasks therefore send one
row for each group of keys that travel together. The bytes of the values lie plane by plane
(all first bytes, all second bytes, ...), so that constant high bytes compress away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def pack(values: np.ndarray, n_bytes: int = 8) -> bytes:
    """The low ``n_bytes`` bytes of each 64-bit integer, plane by plane."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)
    return np.ascontiguousarray(planes[:, :n_bytes].T).tobytes()


def unpack(packed: list[bytes], n_bytes: int = 8, dtype: type = np.uint64) -> np.ndarray:
    """The values of several packed binaries, one after the other."""
    out = np.zeros((sum(map(len, packed)) // n_bytes, 8), np.uint8)
    at = 0
    for block in packed:
        n = len(block) // n_bytes
        out[at : at + n, :n_bytes] = np.frombuffer(block, np.uint8).reshape(n_bytes, n).T
        at += n
    return out.reshape(-1).view(dtype)


def split_by(groups: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, ...]]:
    """(group, column values, ...) for each distinct group."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    columns = tuple(c[order] for c in columns)
    cuts = np.flatnonzero(groups[1:] != groups[:-1]) + 1
    bounds = [0, *cuts.tolist(), len(groups)] if len(groups) else [0]
    for a, b in zip(bounds, bounds[1:]):
        yield int(groups[a]), *(c[a:b] for c in columns)


def first_of_runs(*keys: np.ndarray) -> np.ndarray:
    """Marks where a row of sorted keys differs from the row before."""
    new = np.ones(len(keys[0]), bool)
    if len(new) > 1:
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return new
