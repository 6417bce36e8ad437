"""Passages that repeat across documents, found and removed exactly to the byte.

A string of 50 bytes is redundant in a document if it also starts in one with a smaller id.
All suffixes of a corpus are put into buckets of equal beginnings, and only the buckets that
still hold several documents are refined, by the bucket identifiers found at later offsets:

1. The initial buckets are grams of 16 bytes. Of the grams inside a string of 50 bytes the one
   of smallest hash speaks for it, so neighbouring strings share a gram, and equal strings
   anywhere have the same one. About one position in eighteen remains.
2. A bucket is refined by the identifiers at the offsets that complete the stretch of text
   which its gram speaks for. Where whole stretches agree, all of their strings repeat.
3. Buckets whose stretches differ are refined by halves: a string of 50 bytes holds, besides
   its gram, the 16 bytes before or the 16 bytes after it. Stretches without a half that
   another block has too are done.
4. What is left is refined string by string: the identifier of 50 bytes is made of those of
   its grams at offsets 0, 16, 32 and 34.

Identifiers are hashes (16-byte grams 48 bits, stretches 40 more, strings 64), since ranks of
a whole corpus cannot be kept in one place. Documents are worked on in blocks of a few
megabytes. A block sends each bucket once, with the smallest of its ids, so a passage that
occurs in a third of all documents costs a bucket's task one entry per block.

Matches never cross documents. NULL texts are empty; rows with a NULL id count as the last
documents; rows of equal id do not affect each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from logweave.llm.packed import first_of_runs, pack, split_by, unpack
from logweave.llm.worker_memory import release_memory

LENGTH = 50
GRAM = 16
BLOCK_BYTES = 6 << 20
_SPAN = LENGTH - GRAM + 1  # grams in a string
_PART = 1 << 20  # positions looked at together
_GRAM_BYTES, _STRETCH_BYTES = 6, 5
_LAST_ID = np.iinfo(np.int64).max

# What a bucket's task tells a block: its strings repeat, look closer, this string repeats,
# this half is in other blocks too.
REPEATED, OPEN, STRING, HALF = _KINDS = range(4)
_ENTRIES = "part int, block int, key binary, stretch binary, doc binary"
_REPLIES = "block int, kind int, key binary"


def _mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def _gram_ids(words: np.ndarray, at: np.ndarray | slice) -> np.ndarray:
    """Identifiers of the 16-byte grams at some positions; words: 8 bytes from each position."""
    after = slice(at.start + 8, at.stop + 8) if isinstance(at, slice) else at + 8
    return _mixed(words[at] * np.uint64(0x9E3779B97F4A7C15) + words[after] * np.uint64(0xC2B2AE3D27D4EB4F))


def _string_ids(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Identifiers of 50 bytes, refined from those of the grams at later offsets."""
    h = _gram_ids(words, at)
    for offset in (GRAM, 2 * GRAM, LENGTH - GRAM):
        h = _mixed(h * np.uint64(0xD6E8FEB86659FD93) + _gram_ids(words, at + offset))
    return h


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of some ranges, and the range each belongs to."""
    n = last - first + 1
    owner = np.repeat(np.arange(len(n)), n)
    return np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + first[owner], owner


def _least_docs(ids: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids with their smallest document; the order that sorts the ids, and each one's run."""
    order = np.argsort(ids, kind="stable")
    new = first_of_runs(ids[order])
    starts = np.flatnonzero(new)
    least = np.minimum.reduceat(docs[order], starts) if len(ids) else docs
    return ids[order][starts], least, order, np.cumsum(new) - 1


class _Block:
    """The documents of a block and their stretches: ranges of string starts with one gram."""

    def __init__(self, table: pa.Table):
        release_memory()  # of the block before
        self.texts = [(t or "").encode("utf-8") if isinstance(t, str) or t is None else t for t in table["text"].to_pylist()]
        self.ids = np.array([_LAST_ID if i is None else i for i in table["doc_id"].to_pylist()], np.int64)
        self.ends = np.cumsum([len(t) for t in self.texts], dtype=np.int64)
        self.bytes = np.frombuffer(b"".join(self.texts) + bytes(2 * LENGTH), np.uint8)
        n = len(self.bytes) - 7
        self.words = np.ndarray((n,), "<u8", self.bytes, strides=(1,))
        self._find()
        self.doc = self.ids[self.row]
        order = np.lexsort((self.doc, self.stretch, self.key))
        new_stretch = first_of_runs(self.key[order], self.stretch[order])
        new_key = first_of_runs(self.key[order])
        group = np.cumsum(new_stretch) - 1
        least = np.empty(len(order), np.int64)
        least[order] = self.doc[order][new_stretch][group] if len(order) else 0
        # The smallest document of this block with the same stretch.
        self.least = least
        self.firsts = order[new_stretch]
        per_key = np.add.reduceat(new_stretch, np.flatnonzero(new_key)) if len(order) else np.empty(0, np.int64)
        self.keys = self.key[order][new_key]
        self.varied = per_key > 1
        self.key_first = order[new_key]

    def _find(self) -> None:
        rows, firsts, lasts, keys = [], [], [], []
        begins = self.ends - np.array([len(t) for t in self.texts], np.int64)
        total = int(self.ends[-1]) if len(self.ends) else 0
        for a in range(0, total, _PART):
            b = min(a + _PART, total)
            h = _gram_ids(self.words, slice(a, b + _SPAN - 1))
            # The smallest of _SPAN neighbours, by doubling.
            width = 1
            while 2 * width <= _SPAN:
                h = np.minimum(h[:-width], h[width:])
                width *= 2
            h = np.minimum(h[: b - a], h[_SPAN - width : _SPAN - width + b - a])
            valid = np.zeros(b - a + 1, np.int32)
            lo, hi = np.searchsorted(self.ends, a, "right"), np.searchsorted(begins, b, "left")
            stop = self.ends[lo:hi] - (LENGTH - 1)
            start = np.maximum(begins[lo:hi], a)
            some = (stop > start)
            np.add.at(valid, start[some] - a, 1)
            np.add.at(valid, np.minimum(stop[some], b) - a, -1)
            at = np.flatnonzero(np.cumsum(valid[:-1]))
            if not len(at):
                continue
            h = h[at]
            new = np.ones(len(at), bool)
            new[1:] = (h[1:] != h[:-1]) | (np.diff(at) != 1)
            first = np.flatnonzero(new)
            length = np.diff(np.append(first, len(at)))
            if length.max() > LENGTH:  # a text of short period: cut its long stretches
                new[[f + k for f, n in zip(first[length > LENGTH].tolist(), length[length > LENGTH].tolist()) for k in range(0, n, LENGTH)]] = True
                first = np.flatnonzero(new)
                length = np.diff(np.append(first, len(at)))
            firsts.append(at[first] + a)
            lasts.append(at[first] + a + length - 1)
            keys.append(h[first])
        empty = [np.empty(0, np.int64)]
        self.first, self.last = np.concatenate(firsts or empty), np.concatenate(lasts or empty)
        self.key = np.concatenate(keys or empty).astype(np.uint64) & np.uint64((1 << 8 * _GRAM_BYTES) - 1)
        self.row = np.searchsorted(self.ends, self.first, "right")
        ids = _string_ids(self.words, self.first) * np.uint64(31) + _string_ids(self.words, self.last)
        ids = _mixed(ids + (self.last - self.first).astype(np.uint64))
        self.stretch = ids & np.uint64((1 << 8 * _STRETCH_BYTES) - 1) | np.uint64(1)

    def strings(self, parts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, identifier and document of every string in parts of stretches (see halves)."""
        stretch, first, last = parts
        at, owner = _spread(first, last)
        return at, _string_ids(self.words, at), self.doc[stretch][owner]

    def halves(self, chosen: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Identifiers of the halves of some stretches, and the strings that hold each.

        The strings are given by their stretch, first and last start. Where a text of short
        period holds the gram several times, each time counts.
        """
        found = [(np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)]
        mask = np.uint64((1 << 8 * _GRAM_BYTES) - 1)
        for a in range(0, len(chosen), _PART >> 5):
            some = chosen[a : a + (_PART >> 5)]
            at, owner = _spread(self.first[some], self.last[some] + _SPAN - 1)
            grams = _gram_ids(self.words, at)
            here = np.flatnonzero(grams & mask == self.key[some][owner])
            at, stretch, grams = at[here], some[owner[here]], grams[here]
            first, last = self.first[stretch], self.last[stretch]
            before, after = np.minimum(last, at - GRAM), np.maximum(first, at + 2 * GRAM - LENGTH)
            for offset, start, stop in ((-GRAM, first, before), (GRAM, after, last)):
                held = start <= stop
                half = _gram_ids(self.words, at[held] + offset) * np.uint64(0xD6E8FEB86659FD93)
                ids = _mixed(half + grams[held] + np.uint64(offset + GRAM))
                found.append((ids, stretch[held], start[held], stop[held]))
        ids, *parts = map(np.concatenate, zip(*found))
        return ids, tuple(parts)

    def has_key(self, keys: np.ndarray) -> np.ndarray:
        return np.isin(self.key, keys)


def _entries(parts: int, block: int, key: np.ndarray, doc: np.ndarray, stretch: np.ndarray | None = None) -> pa.Table:
    to = (key % np.uint64(parts)).astype(np.int64)
    stretch = key if stretch is None else stretch
    rows = [
        (part, block, pack(k, 8 if stretch is key else _GRAM_BYTES), b"" if stretch is key else pack(s, _STRETCH_BYTES), pack(d))
        for part, k, s, d in split_by(to, key, stretch, doc)
    ]
    names = ["part", "block", "key", "stretch", "doc"]
    types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def _replies(blocks: np.ndarray, kinds: np.ndarray, keys: np.ndarray) -> pa.Table:
    n = len(_KINDS)
    rows = [(at // n, at % n, pack(k)) for at, k in split_by(blocks * n + kinds, keys)]
    types = [pa.int32(), pa.int32(), pa.binary()]
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["block", "kind", "key"])


def _columns(table: pa.Table, key_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    release_memory()  # of the buckets before
    keys, docs = table["key"].to_pylist(), table["doc"].to_pylist()
    block = np.repeat(table["block"].to_numpy().astype(np.int64), [len(d) // 8 for d in docs])
    return unpack(keys, key_bytes), unpack(docs, 8, np.int64), block


def _block_buckets(parts: int):
    """Each bucket of a block once: its stretch, or 0 if it has several, and smallest document."""

    def send(key: tuple, table: pa.Table) -> pa.Table:
        block = _Block(table)
        first = block.key_first
        stretch = np.where(block.varied, np.uint64(0), block.stretch[first]).astype(np.uint64)
        return _entries(parts, key[0].as_py(), block.keys, block.doc[first], stretch)

    return send


def _compare_buckets(key: tuple, table: pa.Table) -> pa.Table:
    """Buckets of several blocks: repeated where the same stretch has a smaller document."""
    keys, docs, blocks = _columns(table, _GRAM_BYTES)
    stretch = unpack(table["stretch"].to_pylist(), _STRETCH_BYTES)
    order = np.lexsort((docs, stretch, keys))
    keys, stretch, blocks = keys[order], stretch[order], blocks[order]
    new_key, least = first_of_runs(keys), first_of_runs(keys, stretch)
    least |= stretch == 0
    group = np.cumsum(new_key) - 1
    size = np.bincount(group)
    stretches = np.bincount(group, least)
    varied = (size > 1) & ((stretches > 1) | (stretch[new_key] == 0))
    kind = np.where(~least, REPEATED, np.where(varied[group], OPEN, -1))
    told = kind >= 0
    return _replies(blocks[told], kind[told], keys[told])


def _told(replies: pa.Table, kind: int) -> np.ndarray:
    return unpack(replies.filter(pc.equal(replies["kind"], kind))["key"].to_pylist())


def _open_stretches(block: _Block, replies: pa.Table) -> np.ndarray:
    """One of each different stretches of a block whose buckets need a closer look."""
    return block.firsts[np.isin(block.key[block.firsts], _told(replies, OPEN))]


def _block_halves(parts: int):
    """The halves of a block's open stretches, each once."""

    def send(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        if not texts.num_rows or not len(_told(replies, OPEN)):
            return _entries(parts, 0, np.empty(0, np.uint64), np.empty(0, np.int64))
        block = _Block(texts)
        halves = np.unique(block.halves(_open_stretches(block, replies))[0])
        return _entries(parts, key[0].as_py(), halves, np.zeros(len(halves), np.int64))

    return send


def _compare_halves(key: tuple, table: pa.Table) -> pa.Table:
    """Halves that several blocks hold."""
    halves, _, blocks = _columns(table, 8)
    order = np.argsort(halves, kind="stable")
    halves, blocks = halves[order], blocks[order]
    new = first_of_runs(halves)
    shared = ~new
    shared[:-1] |= ~new[1:]
    return _replies(blocks[shared], np.full(shared.sum(), HALF), halves[shared])


def _block_strings(parts: int):
    """The strings of a block's stretches with shared halves, each once with its smallest document."""

    def send(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        shared = _told(replies, HALF) if texts.num_rows else np.empty(0, np.uint64)
        if not len(shared):
            return _entries(parts, 0, np.empty(0, np.uint64), np.empty(0, np.int64))
        block = _Block(texts)
        opened = _open_stretches(block, replies)
        halves, strings = block.halves(opened)
        held = np.isin(halves, shared)
        _, ids, docs = block.strings(tuple(column[held] for column in strings))
        ids, docs, *_ = _least_docs(ids, docs)
        return _entries(parts, key[0].as_py(), ids, docs)

    return send


def _compare_strings(key: tuple, table: pa.Table) -> pa.Table:
    ids, docs, blocks = _columns(table, 8)
    order = np.lexsort((docs, ids))
    ids, blocks = ids[order], blocks[order]
    later = ~first_of_runs(ids)
    return _replies(blocks[later], np.full(later.sum(), STRING), ids[later])


def _cut(texts: pa.Table, replies: pa.Table) -> pa.Table:
    """The documents of a block without their redundant strings."""
    block = _Block(texts)
    repeated, opened = _told(replies, REPEATED), _told(replies, OPEN)
    whole = (block.doc > block.least) | block.has_key(repeated)
    near = ~whole & (block.has_key(opened) | block.has_key(block.keys[block.varied]))
    # Sources of a string are the smallest documents of its stretches in this block.
    source = np.zeros(len(near), bool)
    source[block.firsts] = True
    source &= block.has_key(block.key[near])
    halves, strings = block.halves(np.flatnonzero(near | source))
    known, which, n = np.unique(halves, return_inverse=True, return_counts=True)
    shared = ((n > 1) | np.isin(known, _told(replies, HALF)))[which]
    at, ids, docs = block.strings(tuple(column[shared] for column in strings))
    known, least, order, run = _least_docs(ids, docs)
    elsewhere = np.isin(known, _told(replies, STRING))[run] | (docs[order] > least[run])
    at = at[order][elsewhere]
    covered = np.zeros(len(block.bytes) + 1, np.int32)
    np.add.at(covered, block.first[whole], 1)
    np.add.at(covered, block.last[whole] + LENGTH, -1)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + LENGTH, -1)
    covered = np.cumsum(covered) > 0

    kept, spans = [], []
    begin = 0
    for text, end in zip(block.texts, block.ends.tolist()):
        gone = covered[begin:end]
        if gone.any():
            edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.view(np.int8), [0])))).reshape(-1, 2)
            spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
            kept.append(block.bytes[begin:end][~gone].tobytes())
        else:
            spans.append([])
            kept.append(text)
        begin = end
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table([texts["doc_id"], texts["other"], pa.array(kept, pa.binary()), pa.array(spans, span)], ["doc_id", "other", "kept", "spans"])


def _cut_characters(texts: pa.Table, replies: pa.Table) -> pa.Table:
    """As _cut, but ``kept`` is text: characters that a cut leaves incomplete go with it."""
    cut = _cut(texts, replies)
    kept = pa.array((k.as_py().decode("utf-8", "ignore") for k in cut["kept"]), pa.string())
    return cut.set_column(cut.column_names.index("kept"), "kept", kept)


def remove_repeats(docs: DataFrame, characters: bool = False) -> DataFrame:
    """Every row of ``docs`` without the bytes of redundant strings.

    Returns doc_id, other (a struct of the remaining columns), kept (the bytes left, which may
    begin or end inside a character) and spans (start and end of each removed run of bytes).
    With ``characters``, kept is a string of the characters that are left whole.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(F.lit(1).alias("_"), *others).alias("other"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"),
    )
    by_block = texts.groupBy("block")
    buckets = by_block.applyInArrow(_block_buckets(blocks), _ENTRIES)
    replies = buckets.groupBy("part").applyInArrow(_compare_buckets, _REPLIES)
    halves = by_block.cogroup(replies.groupBy("block")).applyInArrow(_block_halves(blocks), _ENTRIES)
    closer = replies.union(halves.groupBy("part").applyInArrow(_compare_halves, _REPLIES))
    strings = by_block.cogroup(closer.groupBy("block")).applyInArrow(_block_strings(blocks), _ENTRIES)
    told = closer.union(strings.groupBy("part").applyInArrow(_compare_strings, _REPLIES))
    cut = (
        StructType()
        .add("doc_id", "long")
        .add("other", texts.schema["other"].dataType)
        .add("kept", "string" if characters else "binary")
        .add("spans", ArrayType(StructType().add("start", "long").add("end", "long")))
    )
    return by_block.cogroup(told.groupBy("block")).applyInArrow(_cut_characters if characters else _cut, cut)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with redundant strings cut out of ``text``, and ``n_chars`` to match if present.

    Characters that a cut leaves incomplete are dropped with it. No document is dropped, even
    where nothing of it is left. Cutting and decoding share a Python worker per task.
    """
    cut = remove_repeats(docs, characters=True).withColumnRenamed("kept", "text")
    columns = {"doc_id": F.col("doc_id").cast(docs.schema["doc_id"].dataType), "text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*[columns.get(c, F.col(f"other.`{c}`")).alias(c) for c in docs.columns])


def repeats_summary(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every row of ``docs``."""
    cut = remove_repeats(docs.select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "kept", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans")).select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents once repeated passages are removed."""
    return repeats_summary(spark.read.parquet(f"{tables_dir}/documents.parquet"))
