"""Training rows of a fixed length, packed from tokenized documents.

Best-fit-decreasing: the longest segment goes first, each into the fullest row that still has
room for it. A segment tree over the possible capacities finds that row in log(row length)
steps. Documents longer than a row are cut into whole rows and a rest, so no token is lost.
A task packs its documents in batches of a few million tokens, without a shuffle.

Each row carries its ids (padded, little-endian, 16 bits wide if the vocabulary allows, else
32), the cumulative segment lengths for attention that stays within a document, the offsets at
which positions start again from 0, and which part of which document each segment is.
NULL and empty texts have no tokens and appear in no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logweave.llm.byte_bpe import default_ranks_path, worker_bpe

ROW_LENGTH = 2048
BATCH_TOKENS = 4 << 20

_SCHEMA = (
    "ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
    "doc_ids array<bigint>, doc_offsets array<bigint>"
)
_ARROW = pa.schema([
    ("ids", pa.binary()), ("n_tokens", pa.int32()), ("cu_seqlens", pa.list_(pa.int32())),
    ("position_resets", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("doc_offsets", pa.list_(pa.int64())),
])


class _Capacities:
    """Rows by free space; finds the least free space that is enough."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.tree = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, free: int, n: int) -> None:
        at = free + self.size
        while at:
            self.tree[at] += n
            at >>= 1

    def put(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._add(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """(free space, row) of the tightest row with room for ``need``; None if none has."""
        at = need + self.size
        while not self.tree[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.size:
            at *= 2
            if not self.tree[at]:
                at += 1
        free = at - self.size
        self._add(free, -1)
        return free, self.rows[free].pop()


def best_fit(lengths: list[int], row_length: int = ROW_LENGTH) -> list[list[int]]:
    """Segments of each row, by best-fit-decreasing; no length may exceed a row's."""
    free_rows, rows = _Capacities(row_length), []
    for segment in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = lengths[segment]
        free, row = free_rows.take(need) or (row_length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(segment)
        if free > need:
            free_rows.put(free - need, row)
    return rows


def _packed(docs: list[tuple[int, np.ndarray]], row_length: int, pad: int) -> pa.RecordBatch:
    segments = [(doc, at, ids[at : at + row_length]) for doc, ids in docs for at in range(0, len(ids), row_length)]
    out: list[list] = [[] for _ in _ARROW]
    for row in best_fit([len(s[2]) for s in segments], row_length):
        chosen = [segments[i] for i in row]
        ends = np.cumsum([0, *(len(s[2]) for s in chosen)]).tolist()
        ids = np.full(row_length, pad, chosen[0][2].dtype)
        ids[: ends[-1]] = np.concatenate([s[2] for s in chosen])
        for column, value in zip(out, (ids.tobytes(), ends[-1], ends, ends[:-1], [s[0] for s in chosen], [s[1] for s in chosen])):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, _ARROW)], schema=_ARROW)


def pack_documents(docs: DataFrame, ranks_path: str | None = None, row_length: int = ROW_LENGTH, pad: int = 0) -> DataFrame:
    """Rows of ``row_length`` token ids packed from the whole texts of ``docs``."""
    path = ranks_path or default_ranks_path()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(path)
        width = "<u2" if max(max(bpe.token), pad) < 1 << 16 else "<u4"
        waiting, tokens = [], 0
        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), bpe.encode(batch["text"].to_pylist())):
                if ids:
                    waiting.append((doc, np.frombuffer(ids, "<u4").astype(width)))
                    tokens += len(ids) // 4
                if tokens >= BATCH_TOKENS:
                    yield _packed(waiting, row_length, pad)
                    waiting, tokens = [], 0
        if waiting:
            yield _packed(waiting, row_length, pad)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(pack, _SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
