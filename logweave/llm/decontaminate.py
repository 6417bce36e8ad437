"""Documents that contain items of a benchmark.

Test items are indexed by their words with BM25 weights. Every document is read in passages of
twice the longest item, each starting halfway through the one before, so an item that was
copied lies whole in one of them. Each passage is a query, and all items whose score reaches a
set share of the score that the item gives itself are retrieved as in block-max WAND: posting
lists are cut into blocks of items with a maximum each, and only where the maxima of a
passage's terms add up to the threshold are the blocks scored. Bounds are added up for many
passages at once; words that most items share enter them as one constant. A match
counts once both parts of the item, its question (the first two thirds of its words) and its
answer (the rest), are found word for word to a good part in the passage.

The index travels to the tasks in pieces of bounded size, so a benchmark of any size works;
documents are scanned once for each piece and never shuffled. Case and ASCII punctuation do
not count. Items and texts without words, or NULL, match nothing.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.shingles import mixed, word_hashes
from logweave.llm.worker_memory import release_memory

INDEX_BYTES = 1 << 20  # text of the items in one piece of the index
POSTINGS = 8  # items in a block of a posting list
GRAM = 3
_PART = 1 << 19
_TEXTS = 1 << 10  # held as Python objects at a time

_PLAIN = np.array([c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word."""
    data = [t.encode("utf-8") for t in texts]
    starts, _, hashes = word_hashes(_PLAIN[np.frombuffer(b" ".join(data), np.uint8)])
    return hashes, np.searchsorted(np.cumsum([len(t) + 1 for t in data]), starts, "right")


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    total = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        total = mixed(total + words[k : len(words) - n + 1 + k])
    return total


class ItemIndex:
    """Inverted index of a set of items, with scores as shares of an item's own score."""

    def __init__(self, items: list[tuple[int, str]], least: float, k1: float = 1.2, b: float = 0.75):
        self.least = least
        self.ids, self.parts, words = [], [], []
        for item, text in items:
            found = _words([text])[0]
            if len(found):
                self.ids.append(item)
                words.append(found)
                n = min(GRAM, max(1, len(found) // 3))
                cut = max(n, len(found) * 2 // 3)
                rest = found[cut:] if len(found) - cut >= n else found
                self.parts.append((n, _grams(found[:cut], n), _grams(rest, n)))
        self.longest = max(map(len, words), default=1)
        lengths = np.array([len(w) for w in words], np.int64)
        item = np.repeat(np.arange(len(words)), lengths)
        self.terms, term = np.unique(np.concatenate(words or [np.empty(0, np.uint64)]), return_inverse=True)
        pairs, tf = np.unique(term * max(len(words), 1) + item, return_counts=True)
        term, item = np.divmod(pairs, max(len(words), 1))
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log(1 + (len(words) - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * lengths[item] / max(lengths.mean(), 1))) if len(words) else np.empty(0)
        weight = weight / np.bincount(item, weight)[item] if len(words) else weight
        self.items, self.weights = item, weight
        self.starts = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.blocks = -(-max(len(words), 1) // POSTINGS)
        # Terms of many items whose joint share of any item stays under half the threshold:
        # a passage needs some of the other terms to reach it.
        share = np.zeros(len(words))
        self.telling = np.ones(len(self.terms), bool)
        for t in np.argsort(-df).tolist():
            at = slice(self.starts[t], self.starts[t + 1])
            share[item[at]] += weight[at]
            if share.max() > least / 2:
                share[item[at]] -= weight[at]
                break
            self.telling[t] = False
        self.common = float(share.max()) if len(words) else 0.0

        # Block maxima of the telling terms' postings.
        keep = self.telling[term] if len(words) else np.empty(0, bool)
        blocks = term[keep] * self.blocks + item[keep] // POSTINGS
        first = np.flatnonzero(np.concatenate(([True], blocks[1:] != blocks[:-1]))) if len(blocks) else np.empty(0, np.int64)
        self.block_of = blocks[first] % self.blocks
        self.block_max = np.maximum.reduceat(weight[keep], first) if len(first) else np.empty(0)
        self.block_starts = np.searchsorted(blocks[first] // self.blocks, np.arange(len(self.terms) + 1))

    def bounds(self, terms: np.ndarray, steps: np.ndarray, n_steps: int) -> np.ndarray:
        """Upper bound of what the terms of each step can give any item of each block."""
        a, n = self.block_starts[terms], self.block_starts[terms + 1] - self.block_starts[terms]
        owner = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + a[owner]
        sums = np.bincount(steps[owner] * self.blocks + self.block_of[at], self.block_max[at], n_steps * self.blocks)
        return sums.reshape(n_steps, self.blocks)

    def scores(self, terms: np.ndarray, blocks: np.ndarray) -> list[tuple[int, float]]:
        """Items of some blocks that reach the threshold for a passage with these (distinct) terms."""
        a, n = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(a, n)
        total = np.bincount(self.items[at], self.weights[at], len(self.ids))
        found = np.flatnonzero(total >= self.least - 1e-9)
        return [(i, float(total[i])) for i in found.tolist() if i // POSTINGS in blocks]

    def matches(self, texts: list[str | None], overlap: float) -> list[list[dict]]:
        """For each text, the items found in it with their best score and overlaps."""
        found: list[dict[int, dict]] = [{} for _ in texts]
        at = 0
        while at < len(texts) and len(self.terms):
            upto, size = at, 0
            while upto < len(texts) and (upto == at or size < _PART):
                size += len(texts[upto] or "")
                upto += 1
            self._match([t or "" for t in texts[at:upto]], overlap, found[at:upto])
            at = upto
        return [list(f.values()) for f in found]

    def _match(self, texts: list[str], overlap: float, found: list[dict[int, dict]]) -> None:
        words, owner = _words(texts)
        if not len(words):
            return
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        term[self.terms[term] != words] = -1
        new = np.ones(len(words), bool)
        new[1:] = owner[1:] != owner[:-1]
        start = np.flatnonzero(new)
        place = np.arange(len(words)) - np.repeat(start, np.diff(np.append(start, len(words))))
        # Passage p holds steps p and p + 1 of its text; steps are numbered through all texts.
        step = np.cumsum(new | (place % self.longest == 0)) - 1
        telling = np.flatnonzero((term >= 0) & self.telling[term])
        bounds = self.bounds(term[telling], step[telling], int(step[-1]) + 2)
        hopeful = bounds[:-1] + bounds[1:] >= self.least - self.common - 1e-9
        begins = np.append(np.flatnonzero(np.concatenate(([True], step[1:] != step[:-1]))), len(words))
        for p in np.flatnonzero(hopeful.any(axis=1)).tolist():
            a, b = int(begins[p]), int(begins[min(p + 2, len(begins) - 1)])
            b = a + int(np.searchsorted(owner[a:b], owner[a], "right"))
            known = np.unique(term[a:b])
            passages = found[owner[a]]
            for item, score in self.scores(known[known >= 0], set(np.flatnonzero(hopeful[p]).tolist())):
                n, question, answer = self.parts[item]
                grams = _grams(words[a:b], n) if b - a >= n else words[:0]
                shares = [float(np.isin(part, grams).mean()) for part in (question, answer)]
                if min(shares) >= overlap and score > passages.get(item, {"score": -1.0})["score"]:
                    passages[item] = {"item_id": self.ids[item], "score": score, "question_overlap": shares[0], "answer_overlap": shares[1]}


_MATCHES = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"
_MATCH = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))


def contained_items(docs: DataFrame, items: DataFrame, least: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """``docs`` with a column of the items each text contains, for every piece of the index.

    Returns a row (doc_id, item_id, score, question_overlap, answer_overlap) for each document
    and item. least: share of an item's own BM25 score to reach; overlap: share of the word
    triples to be found, for question and answer alike.
    """
    found = []
    for index in _indexes(items, least):
        column = _found(index, overlap)
        found.append(docs.select("doc_id", F.explode(column(F.col("text"))).alias("m")).select("doc_id", "m.*"))
    return reduce(DataFrame.union, found)


def _found(index: ItemIndex, overlap: float):
    @F.arrow_udf(_MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        found = []
        for a in range(0, len(texts), _TEXTS):
            found += index.matches(texts[a : a + _TEXTS].to_pylist(), overlap)
        release_memory()
        return pa.array(found, _MATCH)

    return matches


def _indexes(items: DataFrame, least: float) -> list[ItemIndex]:
    """The index in pieces; the driver holds the items of one piece at a time."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = size // INDEX_BYTES + 1
    piece = F.pmod(F.xxhash64("item_id", "text"), F.lit(pieces))
    known = items.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    return [ItemIndex([tuple(r) for r in known.where(piece == i).collect()], least) for i in range(pieces)]


def without_items(docs: DataFrame, items: DataFrame, least: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """``docs`` without the documents that contain an item."""
    for index in _indexes(items, least):
        docs = docs.where(F.size(_found(index, overlap)(F.col("text"))) == 0)
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return contained_items(read("documents"), read("benchmark"))
