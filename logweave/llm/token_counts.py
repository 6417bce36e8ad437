"""Token counts of whole texts, for budgets and length limits, without keeping the tokens.

The splitter of the vocabulary is compiled into a deterministic transducer over character
classes: five states, and on each transition whether a pre-token starts there. A block of
texts is cut into equal chunks; every chunk is run from all five states at once, which gives
its state map, and the maps are composed by a parallel prefix scan. After the scan each
chunk knows its entry state, so all starts are read off together, however long a text is.
Each pre-token then adds the number of BPE tokens that the merge list leaves of it; a worker
keeps these emission counts for the pre-tokens it has met.

The counts equal those of the vocabulary's own library: canonical composition, runs of white
space and case are normalized, and the strings of special tokens count as one token each.
A NULL or empty text has 0 tokens.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "word_bpe_49k.json"

# Character classes: white space, letter, digit, other, and an apostrophe that opens a
# contraction of one or two letters.
SPACE, LETTER, DIGIT, OTHER, SHORT, LONG = range(6)
# States: between pre-tokens, in letters, in other characters, and one or two letters of a
# contraction still to come.
BETWEEN, WORD, SIGNS, ONE_LEFT, TWO_LEFT = range(5)

_FRESH = [BETWEEN, WORD, BETWEEN, SIGNS, ONE_LEFT, TWO_LEFT]
NEXT_STATE = np.array([
    _FRESH,
    _FRESH,
    [BETWEEN, WORD, BETWEEN, SIGNS, SIGNS, SIGNS],
    [BETWEEN] * 6,
    [ONE_LEFT] * 6,
], np.uint8)
STARTS = np.array([
    [0, 1, 1, 1, 1, 1],
    [0, 0, 1, 1, 1, 1],
    [0, 1, 1, 0, 0, 0],
    [0] * 6,
    [0] * 6,
], bool)
_STATES = len(NEXT_STATE)

CHUNK = 256
# Characters run through the transducer at once; bounds the memory of a task.
BLOCK_CHARS = 1 << 21
_REMEMBERED = 600_000
_LONGEST_REMEMBERED = 64


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point, from the Unicode general categories."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\p{White_Space}+", SPACE)):
        for run in regex.finditer(pattern, every):
            first = ord(run[0][0])
            classes[[ord(c) for c in run[0]] if ord(run[0][-1]) - first >= len(run[0]) else slice(first, first + len(run[0]))] = kind
    return classes


def classify(codes: np.ndarray) -> np.ndarray:
    """Classes of a block of code points; contractions are recognised by the letters ahead."""
    classes = character_classes()[codes]
    marks = np.flatnonzero(codes == ord("'"))
    if len(marks):
        ahead = np.append(codes, [0, 0])
        one, two = ahead[marks + 1], ahead[marks + 2]
        classes[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        classes[marks[np.any(pairs, axis=0)]] = LONG
    return classes


def pretoken_starts(classes: np.ndarray) -> np.ndarray:
    """Positions at which a pre-token starts, by composing the state maps of chunks."""
    n = len(classes)
    chunks = -(-n // CHUNK)
    padded = np.full(chunks * CHUNK, SPACE, np.uint8)
    padded[:n] = classes
    columns = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)
    table = NEXT_STATE.T.ravel()

    maps = np.tile(np.arange(_STATES, dtype=np.uint8), (chunks, 1))
    for column in columns:
        maps = table[column[:, None] * np.uint8(_STATES) + maps]
    step = 1
    while step < chunks:
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
        step *= 2

    state = np.full(chunks, BETWEEN, np.uint8)
    state[1:] = maps[:-1, BETWEEN]
    starts = np.empty_like(columns)
    emits = STARTS.T.ravel()
    for i, column in enumerate(columns):
        at = column * np.uint8(_STATES) + state
        starts[i] = emits[at]
        state = table[at]
    return np.flatnonzero(starts.T.ravel()[:n])


class _EmittedTokens(dict):
    """How many tokens a pre-token emits once its merges are done."""

    def __init__(self, merges: dict[tuple[str, str], int], letters: dict[int, str], suffix: str):
        super().__init__()
        self.merges, self.letters, self.suffix = merges, letters, suffix

    def __missing__(self, word: str) -> int:
        parts = [self.letters[b] for b in word.encode("utf-8")]
        parts[-1] += self.suffix
        n = self._merged(parts) if len(parts) > 1 else 1
        if len(word) <= _LONGEST_REMEMBERED:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = n
        return n

    def _merged(self, parts: list[str]) -> int:
        """Merge the pair of lowest rank, the leftmost of equals, until none is left."""
        none = len(self.merges)
        rank = self.merges.get
        if len(parts) > 200:
            return self._merged_long(parts)
        ranks = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best == none:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), none)
        return len(parts)

    def _merged_long(self, parts: list[str]) -> int:
        from heapq import heapify, heappop, heappush

        n, rank = len(parts), self.merges.get
        after, before, alive = [*range(1, n + 1)], [*range(-1, n - 1)], n
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1) if (r := rank((parts[i], parts[i + 1]))) is not None]
        heapify(heap)
        while heap:
            _, i, left, right = heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = left + right, ""
            k = after[i] = after[j]
            alive -= 1
            if k < n:
                before[k] = i
                if (r := rank((parts[i], parts[k]))) is not None:
                    heappush(heap, (r, i, parts[i], parts[k]))
            if (h := before[i]) >= 0 and (r := rank((parts[h], parts[i]))) is not None:
                heappush(heap, (r, h, parts[h], parts[i]))
        return alive


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class CountingTransducer:
    """Token counts under one vocabulary file (BPE with word ends)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = {tuple(m): rank for rank, m in enumerate(model["merges"])}
        self.emitted = _EmittedTokens(merges, _byte_letters(), model["end_of_word_suffix"] or "")
        special = [t["content"] for t in spec["added_tokens"] if t["special"]]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def _normalized(self, text: str) -> tuple[str, int]:
        """The normalized text with special tokens cut out, and how many there were."""
        parts = self.special.split(text) if "<|" in text else [text]
        joined = " ".join(p if p.isascii() else unicodedata.normalize("NFC", p) for p in parts)
        return joined.replace("Σ", "σ").lower(), len(parts) - 1

    def count(self, texts: list[str | None]) -> list[int]:
        """Token counts of a batch of texts, run through the transducer in blocks."""
        counts = [0] * len(texts)
        block: list[str] = []
        owners: list[int] = []
        size = 0
        for i, text in enumerate(texts):
            if text:
                normal, counts[i] = self._normalized(text)
                block.append(normal)
                owners.append(i)
                size += len(normal)
                if size >= BLOCK_CHARS:
                    self._run(block, owners, counts)
                    block, owners, size = [], [], 0
        if block:
            self._run(block, owners, counts)
        return counts

    def _run(self, block: list[str], owners: list[int], counts: list[int]) -> None:
        whole = " ".join(block)
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), "<u4")
        classes = classify(codes)
        starts = pretoken_starts(classes)
        if not len(starts):
            return
        spaces = np.append(np.flatnonzero(classes == SPACE), len(codes))
        ends = np.minimum(np.append(starts[1:], len(codes)), spaces[np.searchsorted(spaces, starts)])
        emitted = self.emitted
        tokens = np.fromiter((emitted[whole[a:b]] for a, b in zip(starts.tolist(), ends.tolist())), np.int64, len(starts))
        total = np.concatenate(([0], np.cumsum(tokens)))
        limits = np.cumsum([len(t) + 1 for t in block])
        upto = total[np.searchsorted(starts, limits)]
        for i, n in zip(owners, np.diff(upto, prepend=0).tolist()):
            counts[i] += n


@lru_cache(maxsize=2)
def worker_transducer(path: str) -> CountingTransducer:
    return CountingTransducer(path)


def token_count(text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of each text of a column."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(worker_transducer(vocabulary_path).count(texts.to_pylist()), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and whether a text is over ``limit`` tokens.

    One row per row of ``docs``, repeated rows included; NULL texts count as empty.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))
