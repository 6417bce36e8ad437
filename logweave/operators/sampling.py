"""Exact-size uniform samples."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.ordering import number_rows

# The per-partition draw functions below travel with each task by value, so executors need
# numpy and pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_LONG = -(1 << 63)
_MAX_LONG = (1 << 63) - 1


def sample_exact(df: DataFrame, k: int, seed: int, key: str = "line_id", cols=None, oversample: float = 3.0) -> DataFrame:
    """Exactly ``k`` distinct keys drawn uniformly without replacement (all keys if fewer).

    Every key gets the pseudo-random rank xxhash64(seed, key), the same for all copies of a
    row and independent of partitioning; the sample is the k smallest ranks. A first count
    fixes a rank cut-off that keeps about ``oversample * k`` keys; only rows under it are
    de-duplicated and ranked. If fewer than k distinct keys pass, the cut-off widens and the
    check repeats, so the result is always exact. Ranks are numbered by a range sort, so that
    a sample of any size is spread over tasks.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    cols = list(cols or df.columns)
    if key not in cols:
        cols = [key] + cols
    rank = F.xxhash64(F.lit(int(seed)), F.col(key))
    n_rows = df.count()
    share = oversample * k / max(n_rows, 1)
    while True:
        if share >= 1.0:
            cand = df.select(*cols, rank.alias("_rank"))
        else:
            cutoff = _MIN_LONG + int(share * float(1 << 64))
            cand = df.where(rank < F.lit(min(cutoff, _MAX_LONG))).select(*cols, rank.alias("_rank"))
        cand = cand.dropDuplicates([key])
        if share >= 1.0 or cand.count() >= k:
            break
        share *= 4
    return number_rows(cand, ["_rank", key]).where(F.col("pos") <= k).select(*cols)


# Draws are planned in chunks of this many consecutive integers, so no task ever holds more
# than one chunk of a batch however large the batch's range or k.
DRAW_CHUNK = 1 << 20


def _seed_words(seed: int, *parts: int) -> list[int]:
    return [int(seed) % (1 << 64)] + [int(p) % (1 << 64) for p in parts]


def _shares(rng: np.random.Generator, widths: np.ndarray, k: int) -> np.ndarray:
    """How many of ``k`` distinct draws from all chunks together fall into each chunk.

    Places are drawn without replacement, some at a time, from what earlier ones have left.
    """
    total = int(widths.sum())
    if 2 * k > total:
        return widths - _shares(rng, widths, total - k)
    takes = np.zeros_like(widths)
    while k:
        upto = np.cumsum(widths - takes)
        n = min(k, DRAW_CHUNK, max(1, int(upto[-1]) // 64))
        places = rng.choice(int(upto[-1]), size=n, replace=False, shuffle=False)
        takes += np.bincount(np.searchsorted(upto, places, "right"), minlength=len(widths))
        k -= n
    return takes


def _plan_chunks(batches: pd.DataFrame, seed: int, chunk: int) -> pd.DataFrame:
    out = []
    for b, lo, hi, k in zip(batches["batch_id"], batches["range_lo"], batches["range_hi"], batches["k"]):
        lo, hi, k = int(lo), int(hi), int(k)
        size = hi - lo + 1
        if k <= 0:
            continue
        take_all = k > size
        span = k if take_all else size
        n_chunks = -(-span // chunk)
        widths = np.full(n_chunks, chunk, dtype=np.int64)
        widths[-1] = span - chunk * (n_chunks - 1)
        if take_all:
            takes = widths.copy()
        elif n_chunks == 1:
            takes = np.array([k], dtype=np.int64)
        else:
            rng = np.random.default_rng(_seed_words(seed, b, 0))
            takes = _shares(rng, widths, k)
        ids = np.arange(n_chunks, dtype=np.int64)
        keep = takes > 0
        out.append(pd.DataFrame({
            "batch_id": np.int64(b),
            "chunk": ids[keep],
            "chunk_lo": lo + ids[keep] * chunk,
            "width": widths[keep],
            "take": takes[keep],
        }))
    if not out:
        return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("batch_id", "chunk", "chunk_lo", "width", "take")})
    return pd.concat(out, ignore_index=True)


def _draw_chunks(chunks: pd.DataFrame, seed: int, chunk: int, carry: tuple = ()) -> pd.DataFrame:
    out = []
    for row, (b, c, lo, width, take) in enumerate(
        zip(chunks["batch_id"], chunks["chunk"], chunks["chunk_lo"], chunks["width"], chunks["take"])
    ):
        if take >= width:
            offs = np.arange(width, dtype=np.int64)
        else:
            rng = np.random.default_rng(_seed_words(seed, b, c + 1))
            offs = rng.choice(int(width), size=int(take), replace=False).astype(np.int64)
        values = int(lo) + offs
        # Times are 32-bit: a value past the top wraps around as 32-bit arithmetic does.
        values = ((values + (1 << 31)) % (1 << 32)) - (1 << 31)
        part = pd.DataFrame({
            "batch_id": np.int64(b),
            "seq": int(c) * chunk + np.arange(len(offs), dtype=np.int64),
            "t": values.astype(np.int32),
        })
        for name in carry:
            part[name] = chunks[name].iloc[row]
        out.append(part)
    if not out:
        empty = {"batch_id": pd.Series(dtype="int64"), "seq": pd.Series(dtype="int64"), "t": pd.Series(dtype="int32")}
        for name in carry:
            empty[name] = chunks[name].iloc[:0]
        return pd.DataFrame(empty)
    return pd.concat(out, ignore_index=True)


def draw_batches(batches: DataFrame, seed: int, chunk: int = DRAW_CHUNK, carry: tuple = ()) -> DataFrame:
    """For each batch draw its ``k`` distinct times uniformly from [range_lo, range_hi].

    When k exceeds the range, the batch gets range_lo .. range_lo + k - 1 instead. Output:
    ``batch_id, seq, t`` with ``seq`` the draw's place within its batch, plus the batch
    columns named in ``carry`` (carried along, so no join back to the batches is needed).

    The range is cut into chunks; how many of the k draws fall into each chunk follows the
    multivariate hypergeometric law (exactly as for one draw over the whole range), and each
    chunk then draws its share without replacement. Every step is seeded by (seed, batch,
    chunk), so results do not depend on partitioning, and chunks spread over tasks, so one
    huge batch never lands on one task.
    """
    if seed is None:
        raise ValueError("a seed is required")
    plan_schema = "batch_id bigint, chunk bigint, chunk_lo bigint, width bigint, take bigint"
    chunks = batches.select("batch_id", "range_lo", "range_hi", "k").mapInPandas(
        lambda it: (_plan_chunks(pdf, seed, chunk) for pdf in it), plan_schema
    )
    if carry:
        # One row per batch joins one row per chunk: the build side is the batch table.
        chunks = chunks.join(batches.select("batch_id", *carry), "batch_id")
    # Spread chunks by hash so a batch with many chunks is drawn by many tasks.
    spread = chunks.repartition("batch_id", "chunk")
    carried = [f"{c} {batches.schema[c].dataType.simpleString()}" for c in carry]
    draw_schema = ", ".join(["batch_id bigint", "seq bigint", "t int", *carried])
    return spread.mapInPandas(
        lambda it: (_draw_chunks(pdf, seed, chunk, carry) for pdf in it), draw_schema
    )
