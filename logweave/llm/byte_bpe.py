"""Byte-level BPE: texts to token ids and back.

Each match of the split pattern is merged on its own. Short pieces of one length form a table that
loses a column with every merge, since each of them merges one pair at a time; pieces that have no
pair left leave it. The tokens of all longer pieces form a linked list, and the positions of mergeable pairs lie in one bucket per merge rank. Three levels of
64-bit words mark the buckets in use, so the next rank is found by three find-first-set
steps whatever the length of a piece; entries that a merge has outdated are skipped when
they surface. A large bucket is merged by array operations, as far as its pairs are in pieces of
their own; a small one, and pairs that share a piece, are merged one by one from the left. A
piece of a million bytes therefore costs n log n.

NULL texts count as empty. Lone texts of any length are handled whole.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.worker_memory import release_memory

# The split pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Words whose ids a Python worker remembers before it drops those not in use, about 60 MB.
_REMEMBERED = 300_000
# Characters whose new pieces are merged together.
_BLOCK_CHARS = 1 << 22
# Texts whose ids and decoded bytes are held as Python objects at a time.
_TEXTS = 1 << 10
# Pairs of one rank that are merged by array operations.
_MANY = 32
# Bytes of a piece that is merged in a table with others of its length.
_SHORT = 32
_PLACE_BITS = 20


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """Which two tokens merge into which, for one set of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values(), default=0) + 1
        self.of_byte = np.array([ranks.get(bytes([b]), 0) for b in range(256)], np.int64)
        found = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    found[left * self.size + right] = rank
        self.rank_of = found.get
        self.pairs = np.array(sorted(found) or [-1], np.int64)
        self.ranks = np.array([found.get(pair, -1) for pair in self.pairs.tolist()], np.int64)
        # Most pairs have a place of their own here; only those that share one are searched for.
        places = self._place(self.pairs)
        self.at, self.shared = np.zeros(1 << _PLACE_BITS, np.int32), np.bincount(places, minlength=1 << _PLACE_BITS) > 1
        self.at[places] = np.arange(len(places))
        left, right = np.repeat(self.of_byte, 256), np.tile(self.of_byte, 256)
        self.of_bytes = self.look_up(left, right, np.ones(1 << 16, bool))

    def look_up(self, left: np.ndarray, right: np.ndarray, within: np.ndarray | bool) -> np.ndarray:
        """Rank of each pair of tokens ``within`` one piece; -1 where they do not merge."""
        pair = left * self.size + right
        place = self._place(pair)
        at = self.at[place]
        shared = np.flatnonzero(self.shared[place])
        at[shared] = np.minimum(np.searchsorted(self.pairs, pair[shared]), len(self.pairs) - 1)
        return np.where(within & (self.pairs[at] == pair), self.ranks[at], -1)

    @staticmethod
    def _place(pair: np.ndarray) -> np.ndarray:
        return (pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _PLACE_BITS)).view(np.int64)


class RankQueue:
    """Positions of mergeable pairs, in one bucket per rank; gives the lowest rank in use."""

    def __init__(self, size: int):
        self.buckets: list[list[int]] = [[] for _ in range(size)]
        self.low, self.middle, self.top = [0] * ((size >> 6) + 1), [0] * ((size >> 12) + 1), 0

    def _mark(self, rank: int) -> None:
        word = rank >> 6
        self.low[word] |= 1 << (rank & 63)
        self.middle[word >> 6] |= 1 << (word & 63)
        self.top |= 1 << (word >> 6)

    def fill(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Put many positions into an empty queue."""
        order = np.argsort(ranks, kind="stable")
        used, starts = np.unique(ranks[order], return_index=True)
        positions = positions[order].tolist()
        starts = [*starts.tolist(), len(positions)]
        for rank, a, b in zip(used.tolist(), starts, starts[1:]):
            self.buckets[rank] = positions[a:b]
            self._mark(rank)

    def put(self, ranks: list[int], positions: list[int]) -> None:
        buckets = self.buckets
        for rank, position in zip(ranks, positions):
            bucket = buckets[rank]
            if not bucket:
                self._mark(rank)
            bucket.append(position)

    def take(self) -> tuple[int, list[int]]:
        """The lowest rank with its positions, which leave the queue; nothing is left if none."""
        if not self.top:
            return -1, []
        group = (self.top & -self.top).bit_length() - 1
        bits = self.middle[group]
        word = group << 6 | (bits & -bits).bit_length() - 1
        bits = self.low[word]
        rank = word << 6 | (bits & -bits).bit_length() - 1
        self.low[word] ^= 1 << (rank & 63)
        if not self.low[word]:
            self.middle[group] ^= 1 << (word & 63)
            if not self.middle[group]:
                self.top ^= 1 << group
        positions, self.buckets[rank] = self.buckets[rank], []
        return rank, positions


def merge_pieces(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """The ids of each piece, as 32-bit integers.

    The lowest-ranked pair of a piece merges first, the leftmost of equals.
    """
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    merged = np.full(len(pieces), b"", object)
    for length in np.unique(lengths[lengths > 0]).tolist():
        if length <= _SHORT:
            which = np.flatnonzero(lengths == length)
            text = np.frombuffer(b"".join([pieces[i] for i in which.tolist()]), np.uint8)
            for done, ids in _merge_short(text.reshape(-1, length), merges):
                merged[which[done]] = ids
    long = np.flatnonzero(lengths > _SHORT)
    merged[long] = _merge_long([pieces[i] for i in long.tolist()], merges)
    return merged.tolist()


def _merge_short(text: np.ndarray, merges: Merges) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Rows of ``text``, pieces of equal length, with their ids, as soon as no pair of theirs merges."""
    tokens = merges.of_byte[text]
    ranks = merges.of_bytes[text[:, :-1].astype(np.int64) << 8 | text[:, 1:]]
    rows = np.arange(len(text))
    while len(rows):
        length = tokens.shape[1]
        lowest = ranks.view(np.uint64).argmin(axis=1) if length > 1 else None  # -1 becomes the highest
        open_ = ranks[np.arange(len(rows)), lowest] >= 0 if length > 1 else np.zeros(len(rows), bool)
        if not open_.all():
            yield rows[~open_], tokens[~open_].astype("<u4").view(f"V{4 * length}").ravel().tolist()
            rows, tokens, ranks = rows[open_], tokens[open_], ranks[open_]
            if not len(rows):
                break
            lowest = lowest[open_]
        n = np.arange(len(rows))
        new = ranks[n, lowest]
        kept = np.ones(tokens.shape, bool)
        kept[n, lowest + 1] = False
        tokens = tokens[kept].reshape(len(rows), length - 1)
        tokens[n, lowest] = new
        kept = np.ones(ranks.shape, bool)
        kept[n, lowest] = False
        ranks = ranks[kept].reshape(len(rows), length - 2)
        before, after = np.flatnonzero(lowest > 0), np.flatnonzero(lowest < length - 2)
        at = np.concatenate((lowest[before] - 1, lowest[after]))
        row = np.concatenate((before, after))
        ranks[row, at] = merges.look_up(tokens[row, at], tokens[row, at + 1], True)


def _merge_long(pieces: list[bytes], merges: Merges) -> list[bytes]:
    text = np.frombuffer(b"".join(pieces), np.uint8)
    n = len(text)
    if not n:
        return [b""] * len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    # Both loops below work on the same memory. The last place stands for what is beyond the text.
    tokens, pairs, after, before, owners = (array("q", bytes(8 * n + 8)) for _ in range(5))
    token, pair, next_, previous, piece = (np.frombuffer(a, np.int64) for a in (tokens, pairs, after, before, owners))
    token[:n] = merges.of_byte[text]
    next_[:] = np.minimum(np.arange(1, n + 2), n)
    previous[:] = np.arange(-1, n)
    previous[0] = n
    piece[:n], piece[n] = np.repeat(np.arange(len(pieces)), lengths), -1
    alive = np.ones(n, bool)
    pair[:] = -1
    pair[: n - 1] = np.where(piece[: n - 1] == piece[1:n], merges.of_bytes[text[:-1].astype(np.int64) << 8 | text[1:]], -1)
    queue = RankQueue(merges.size)
    start = np.flatnonzero(pair >= 0)
    queue.fill(pair[start], start)
    size, rank_of = merges.size, merges.rank_of

    while True:
        rank, positions = queue.take()
        if rank < 0:
            break
        if len(positions) > _MANY:
            at = np.sort(np.array(positions, np.int64))
            valid = pair[at] == rank
            valid[1:] &= at[1:] != at[:-1]
            at = at[valid]
            own = piece[at]
            shared = np.zeros(len(at), bool)
            shared[1:] = own[1:] == own[:-1]
            shared[:-1] |= shared[1:]
            positions, at, own = at[shared].tolist(), at[~shared], own[~shared]
            gone, left = next_[at], previous[at]
            end = next_[gone]
            next_[at], previous[end] = end, at
            token[at], pair[gone], alive[gone] = rank, -1, False
            new = merges.look_up(
                np.concatenate((token[at], token[left])), np.concatenate((token[end], token[at])),
                np.concatenate((piece[end], piece[left])) == np.concatenate((own, own)),
            )
            changed = np.concatenate((at, left))
            pair[changed] = new
            found = new >= 0
            queue.put(new[found].tolist(), changed[found].tolist())
        else:
            positions.sort()
        if not positions:
            continue
        for i, at in enumerate(positions):
            if pairs[at] != rank:
                continue
            gone, left, own = after[at], before[at], owners[at]
            end = after[gone]
            after[at], before[end] = end, at
            tokens[at], pairs[gone], alive[gone] = rank, -1, False
            right_rank = rank_of(rank * size + tokens[end], -1) if owners[end] == own else -1
            left_rank = rank_of(tokens[left] * size + rank, -1) if owners[left] == own else -1
            pairs[at] = right_rank
            if right_rank >= 0:
                queue.put((right_rank,), (at,))
            if owners[left] == own:
                pairs[left] = left_rank
                if left_rank >= 0:
                    queue.put((left_rank,), (left,))
            if 0 <= right_rank < rank or 0 <= left_rank < rank:
                rest = positions[i + 1 :]
                queue.put([rank] * len(rest), rest)
                break

    ids = token[:n][alive].astype("<u4").tobytes()
    ends = np.concatenate(([0], np.cumsum(alive)))[np.concatenate(([0], np.cumsum(lengths)))] * 4
    return [ids[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]


# A space beside other white space; elsewhere a space always opens a piece.
_UNEVEN_SPACE = re.compile(r" (?:\s|(?<=\s ))")


class ByteBpe:
    """Encoder and decoder of one rank file; the ids of words met before are kept."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        self.ranks = load_ranks(path)
        self.merges = Merges(self.ranks)
        self.split = regex.compile(pattern).findall
        self.cut_at_spaces = pattern == SPLIT_PATTERN
        self.words: dict[str, bytes] = {}
        self.token = {rank: token for token, rank in self.ranks.items()}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        encoded: list[bytes] = []
        block: list[list[str]] = []
        size = 0
        for text in texts:
            block.append(self._words(text) if text else [])
            size += len(text or "")
            if size >= _BLOCK_CHARS:
                encoded += self._encode_block(block)
                block, size = [], 0
        return encoded + self._encode_block(block)

    def _words(self, text: str) -> list[str]:
        """Parts of a text that the split pattern never joins: words with their space."""
        if not self.cut_at_spaces or _UNEVEN_SPACE.search(text):
            return self.split(text)
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else self.split(text)

    def _pieces(self, word: str) -> list[str]:
        """Matches of the split pattern; a space with letters and the marks after them are one each."""
        stem = word.rstrip(punctuation)
        if self.cut_at_spaces and stem[:1] == " " and stem[1:].isalpha() and stem != word:
            return [stem, word[len(stem) :]]
        return self.split(word)

    def _encode_block(self, block: list[list[str]]) -> list[bytes]:
        used = set().union(*block)
        if len(self.words) >= _REMEMBERED:
            self.words = {word: self.words[word] for word in used & self.words.keys()}
        new = used.difference(self.words)
        # A space and letters are one match of the split pattern.
        whole = {word for word in new if word[:1] == " " and word[1:].isalpha()} if self.cut_at_spaces else set()
        parts = {word: self._pieces(word) for word in new - whole}
        pieces = [*whole.union(*parts.values()).difference(self.words)]
        self.words.update(zip(pieces, merge_pieces([piece.encode("utf-8") for piece in pieces], self.merges)))
        ids = self.words.__getitem__
        self.words.update([(word, b"".join(map(ids, found))) for word, found in parts.items()])
        return [b"".join(map(ids, words)) for words in block]

    def forget(self) -> None:
        """Drop the words met so far, so that an idle Python worker holds no memory for them."""
        self.words = {}
        release_memory()

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist())) if ids else b""


@lru_cache(maxsize=4)
def worker_bpe(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The tables of a rank file, loaded once per Python worker."""
    return ByteBpe(path, pattern)


def encode(text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column as one binary of little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        bpe = worker_bpe(ranks_path, pattern)
        return pa.array(bpe.encode(text.as_py() for text in texts), pa.binary())

    return ids(text)


def decode(ids: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that a column of encoded ids stands for; NULL ids give no bytes."""

    @F.arrow_udf("binary")
    def text(encoded: pa.Array) -> pa.Array:
        bpe = worker_bpe(ranks_path, pattern)  # the tables that encoding has loaded
        return pa.array((bpe.decode(i.as_py()) for i in encoded), pa.binary())

    return text(ids)


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` as (doc_id, ids): every row, in one pass without a shuffle."""
    return docs.select("doc_id", encode(F.col("text"), ranks_path or default_ranks_path()).alias("ids"))


def round_trip(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode every text, decode its ids and give digests of both.

    Returns doc_id, ids, n_tokens, ids_sha256, decoded_sha256 for every row, repeated rows
    included; ids are little-endian unsigned 32-bit integers. A NULL or empty text has no tokens and the digests of no bytes.
    """
    path = ranks_path or default_ranks_path()

    @F.arrow_udf("ids binary, decoded binary")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = worker_bpe(path)

        def both(texts: pa.Array) -> pa.Array:
            ids = bpe.encode(text.as_py() for text in texts)
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())], ["ids", "decoded"])

        for texts in batches:
            yield pa.concat_arrays([both(texts[a : a + _TEXTS]) for a in range(0, max(len(texts), 1), _TEXTS)])
        texts = None
        bpe.forget()

    return docs.select("doc_id", there_and_back("text").alias("both")).select("doc_id", "both.*").select(
        "doc_id",
        "ids",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of all documents, checked by decoding them again."""
    return round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("ids")
