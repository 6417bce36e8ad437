"""N-gram language-model scores with a trie that is split over the cluster.

The model holds every word and every pair of neighbouring words of the training texts, so it
grows with them and no machine has to hold it. Texts are first turned into chunks of word
numbers, which are kept on shared storage. Each chunk then asks for its distinct words and
pairs, one row for each part of the model, along with how often they occur in its training
texts. The task of a part adds those up, lays the pairs out as a trie (words, monotone pointers
to the range of their successors, and a quantised count for each successor) and answers every
question by a search within the range of the pair's first word. However frequent a word or pair
is, a chunk asks for it once, and the successors of a word are dealt over all parts.

A word's probability after another is (n(pair) + W * p(word)) / (n(first) + W): the counts of
the pair, filled up with W = 100 words drawn from the whole corpus. p is the share of a word among
all tokens after absolute discounting; unseen words share what the discount leaves.

Tokens: the words of a text, A-Z in lower case, and one end token. A text begins after an end
token. NULL and empty texts have only the end token.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.packed import pack, split_by, unpack
from logweave.llm.shingles import mixed, word_hashes
from logweave.llm.storage import stored

END = np.uint64(0x9A3C70E7D0F7E471)
PRIOR = 100.0  # words of the whole corpus that every context is filled up with
_CHUNK = 1 << 22  # bytes of text whose words and pairs are asked for together
_HASHED = 1 << 17  # bytes of text hashed at once
_PART = 1_000_000  # tokens for each part of the model
_SCALE = 4096.0  # steps of a quantised log10 count
_WORDS, _PAIRS = 1, 2

_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def _hashed(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Hashes and text numbers of all tokens in order, and bytes, for small groups of texts."""
    at = 0
    while at < len(texts):
        data, size = [], 0
        while at + len(data) < len(texts) and (not data or size < _HASHED):
            data.append((texts[at + len(data)] or "").encode("utf-8"))
            size += len(data[-1]) + 1
        n = len(data)
        starts, _, words = word_hashes(_LOWER[np.frombuffer(b" ".join(data), np.uint8)])
        owner = np.searchsorted(np.cumsum([len(t) + 1 for t in data]), starts, "right")
        ends = np.searchsorted(owner, np.arange(n), "right")
        yield np.insert(words, ends, END), np.insert(owner, ends, np.arange(n)) + at, size
        at += n


def tokens(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and text numbers of all tokens in order, for chunks of whole texts."""
    words, owners, total = [], [], 0
    for word, owner, size in _hashed(texts):
        words.append(word)
        owners.append(owner)
        total += size
        if total >= _CHUNK:
            yield np.concatenate(words), np.concatenate(owners)
            words, owners, total = [], [], 0
    if words:
        yield np.concatenate(words), np.concatenate(owners)


def _width(n: int) -> int:
    """Bytes that hold the numbers below ``n``."""
    return max(1, (n.bit_length() + 7) // 8)


def _chunks(docs: DataFrame) -> DataFrame:
    """Texts (doc_id, held_out, text) as numbers of the distinct words of their chunk."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"chunk string, doc_ids array<{kind}>, held_out array<boolean>, lengths array<bigint>, words binary, sequence binary, trained bigint"

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, owner in tokens(batch["text"].to_pylist()):
                first, upto = int(owner[0]), int(owner[-1]) + 1
                distinct, at = np.unique(words, return_inverse=True)
                lengths = np.bincount(owner - first)
                held_out = batch["held_out"][first:upto]
                row = {
                    "chunk": pa.array([uuid.uuid4().hex]),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, upto - first], pa.int32()), batch["doc_id"][first:upto]),
                    "held_out": pa.ListArray.from_arrays(pa.array([0, upto - first], pa.int32()), held_out),
                    "lengths": pa.array([lengths], pa.list_(pa.int64())),
                    "words": pa.array([pack(distinct)]),
                    "sequence": pa.array([pack(at.astype(np.uint64), _width(len(distinct)))]),
                    "trained": pa.array([int(lengths[~np.array(held_out.to_pylist(), bool)].sum())]),
                }
                yield pa.RecordBatch.from_pydict(row)

    return docs.select("doc_id", "held_out", "text").mapInArrow(number, schema)


class _Chunk:
    """The tokens of a chunk, its distinct words and its distinct pairs."""

    def __init__(self, row: dict):
        self.words = unpack([row["words"]])
        self.at = unpack([row["sequence"]], _width(len(self.words))).astype(np.int64)
        self.lengths = np.array(row["lengths"], np.int64)
        self.trained = np.repeat(~np.array(row["held_out"], bool), self.lengths)
        self.before = np.roll(self.at, 1)
        self.before[np.cumsum(self.lengths) - self.lengths] = np.searchsorted(self.words, END)
        short = self.words >> np.uint64(32)
        self.pairs, self.pair_at = np.unique(short[self.before] << np.uint64(32) | short[self.at], return_inverse=True)

    def levels(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(level, distinct keys, key of each token)."""
        yield _WORDS, self.words, self.at
        yield _PAIRS, self.pairs, self.pair_at


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(keys) % np.uint64(parts)).astype(np.int64)


def _questions(chunks: DataFrame, parts: int) -> DataFrame:
    """The distinct keys of each chunk by part, with their counts in its training texts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                chunk = _Chunk(row)
                for level, keys, at in chunk.levels():
                    counts = np.bincount(at, chunk.trained, len(keys)).astype(np.uint64)
                    found = [(pack(k), pack(n, 4)) for _, k, n in split_by(_part_of(keys, parts), keys, counts)]
                    yield pa.RecordBatch.from_pydict({
                        "level": pa.array([level] * len(found), pa.int32()),
                        "part": pa.array(np.unique(_part_of(keys, parts)), pa.int64()),
                        "chunk": pa.array([row["chunk"]] * len(found)),
                        "keys": pa.array([k for k, _ in found], pa.binary()),
                        "counts": pa.array([n for _, n in found], pa.binary()),
                    })

    columns = ("chunk", "held_out", "lengths", "words", "sequence")
    return chunks.select(*columns).mapInArrow(ask, "level int, part bigint, chunk string, keys binary, counts binary")


class Successors:
    """A part of the trie: first words, pointers to their successors, and quantised counts."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray):
        """``pairs``: sorted, the first word in the high half; ``counts``: above 0."""
        self.first, starts = np.unique(pairs >> np.uint64(32), return_index=True)
        self.pointers = np.append(starts, len(pairs))
        self.words = pairs.astype(np.uint32)
        self.codes = (np.round(np.log10(counts) * _SCALE) + 1).astype("<u2")

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """Code of each pair's count; 0 if it is not in the trie."""
        if not len(self.words):
            return np.zeros(len(pairs), "<u2")
        first, word = pairs >> np.uint64(32), pairs.astype(np.uint32)
        at = np.minimum(np.searchsorted(self.first, first), len(self.first) - 1)
        low = self.pointers[at]
        end = np.where(self.first[at] == first, self.pointers[at + 1], low)
        high = end.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            less = (low < high) & (self.words[np.minimum(middle, len(self.words) - 1)] < word)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        place = np.minimum(low, len(self.words) - 1)
        return np.where((low < end) & (self.words[place] == word), self.codes[place], 0).astype("<u2")


def counts_of(codes: np.ndarray) -> np.ndarray:
    """The counts that codes stand for, to 0.03 %."""
    return np.where(codes > 0, 10 ** ((codes.astype(np.float64) - 1) / _SCALE), 0.0)


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """Answers of one part to all chunks; a row without a chunk tells how many keys occur in
    training texts, and how many of them once and twice."""
    level, asked = key[0].as_py(), table["keys"].to_pylist()
    keys, at = np.unique(unpack(asked), return_inverse=True)
    counts = np.bincount(at, unpack(table["counts"].to_pylist(), 4)).astype(np.int64)
    known = counts > 0
    if level == _PAIRS:
        found, size = Successors(keys[known], counts[known]).find(keys).astype(np.uint64)[at], 2
    else:
        found, size = counts[at].astype(np.uint64), 8
    cuts = np.cumsum([len(k) // 8 for k in asked])[:-1]
    n = len(asked)
    return pa.table({
        "level": pa.array([level] * (n + 1), pa.int32()),
        "part": pa.array([key[1].as_py()] * (n + 1), pa.int64()),
        "chunk": pa.array([*table["chunk"].to_pylist(), None], pa.string()),
        "found": pa.array([*(pack(f, size) for f in np.split(found, cuts)), None], pa.binary()),
        **{name: pa.array([None] * n + [int(hit.sum())], pa.int64()) for name, hit in (("known", known), ("once", counts == 1), ("twice", counts == 2))},
    })


def single_probability(counts: np.ndarray, n_tokens: int, n_words: int, discount: float) -> np.ndarray:
    """Probability of words that occur ``counts`` times; 0 stands for all unseen words together."""
    if not n_tokens:
        return np.ones(len(counts))
    return np.where(counts > 0, counts - discount, discount * n_words) / n_tokens


def _scores(parts: int, n_tokens: int, n_words: int, discount: float):
    """Scores of the texts of a chunk from the answers of all parts."""

    def score(chunk_rows: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk_rows.to_pylist()[0]
        chunk = _Chunk(row)
        answers = {(r["level"], r["part"]): r["found"] for r in answers.to_pylist()}
        found = {}
        for level, keys, _ in chunk.levels():
            found[level] = np.zeros(len(keys), np.uint64)
            for part, places in split_by(_part_of(keys, parts), np.arange(len(keys))):
                found[level][places] = unpack([answers[level, part]], 8 if level == _WORDS else 2)
        counts = found[_WORDS].astype(np.float64)
        base = np.log10((counts + 1) / (n_tokens + n_words + 1))
        single = single_probability(counts, n_tokens, n_words, discount)
        both = counts_of(found[_PAIRS])[chunk.pair_at]
        after = (both + PRIOR * single[chunk.at]) / (counts[chunk.before] + PRIOR)
        owner = np.repeat(np.arange(len(chunk.lengths)), chunk.lengths)
        total = lambda values: np.bincount(owner, values, len(chunk.lengths))
        return pa.table({
            "doc_id": chunk_rows["doc_ids"].combine_chunks().flatten(),
            "held_out": pa.array(row["held_out"], pa.bool_()),
            "n_tokens": chunk.lengths,
            "n_known": total(counts[chunk.at] > 0).astype(np.int64),
            "train_tokens": np.full(len(chunk.lengths), n_tokens),
            "base_score": total(base[chunk.at]),
            "score": total(np.log10(np.minimum(after, 1.0))),
        })

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on the rows of (doc_id, held_out, text) that are not held out, and score all rows.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one word probabilities) and score (the model's log10 probability). Repeated
    rows and rows with a NULL id are scored like all others.
    """
    chunks = stored(_chunks(docs), "lm_chunks")
    n_tokens = chunks.agg(F.coalesce(F.sum("trained"), F.lit(0))).first()[0]
    parts = n_tokens // _PART + 1
    answered = _questions(chunks, parts).groupBy("level", "part").applyInArrow(
        _answer, "level int, part bigint, chunk string, found binary, known bigint, once bigint, twice bigint"
    )
    answers = stored(answered, "lm_answers")
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("known", "once", "twice")]
    n_words, once, twice = answers.where(F.col("level") == _WORDS).agg(*sums).first()
    discount = (once + 1) / (once + 2 * twice + 2)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    found = answers.where("chunk IS NOT NULL").select("chunk", "level", "part", "found")
    return chunks.drop("trained").groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(_scores(parts, n_tokens, n_words, discount), schema)


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on six sevenths of the documents, by a checksum of their ids, and score all."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
