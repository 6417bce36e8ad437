"""Phrases of two and three words that belong together (collocations), by language.

Most phrases are rare, and counting them all as text is costly. So the corpus is cut into a few
shards, and each shard is mined completely: a phrase that occurs ``least`` times in all occurs at
least ``least / shards`` times in one of them. For this, phrases are counted in cells of a fixed
table that their hashes choose; phrases that share a cell can only add up too much, never too
little. What is frequent in some shard, and often enough in all of them together, is marked in
one bitmap of fixed size. Then all marked phrases are counted as text, over the whole corpus.
Where many phrases share a bit, more are counted than needed; the result is the same.

A-Z are lower-cased. Texts fall into pieces at ``.,;:!?`` and line breaks, pieces into words at
spaces and tabs; a phrase lies within one piece. NULL languages count as ``und``. NULL and
empty texts have no words. Repeated rows all count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.packed import pack, split_by, unpack
from logweave.llm.shingles import mixed, word_hashes
from logweave.llm.storage import stored
from logweave.operators.lookup import lookup_by_key

LEAST = 10
SHARDS = 4
BITMAP_BITS = 28
TOP = 2_000
COVERED_PERCENT = 50
UNKNOWN = "und"

LONGEST = 3  # words of a phrase
_BLOCK = 1 << 22  # bytes whose phrases are counted together
_PART = 1 << 18  # bytes hashed together
_GROUP_BITS, _CELL_BITS = 10, 22  # the first bits of a hash: its group, and its cell there
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK_BYTES = b".,;:!?\n\x0b\x0c\r"
_BREAKS = np.zeros(256, bool)
_BREAKS[list(_BREAK_BYTES)] = True
_GAPS = _BREAKS.copy()
_GAPS[list(b" \t")] = True


class Phrases:
    """All phrases of 1 to LONGEST words in a block of texts, told apart by 64-bit hashes."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        self.text = _LOWER[np.frombuffer(b"\n".join(texts), np.uint8)]
        gaps = np.flatnonzero(_GAPS[self.text])
        near = np.searchsorted(gaps, np.arange(_PART, len(self.text), _PART))
        cuts = [0, *np.unique(gaps[near[near < len(gaps)]]).tolist(), len(self.text)]
        parts = [(a, *word_hashes(self.text[a:b], _GAPS)) for a, b in zip(cuts, cuts[1:])]
        self.starts = np.concatenate([a + starts for a, starts, _, _ in parts])
        self.ends = np.concatenate([a + ends for a, _, ends, _ in parts])
        word = np.concatenate([hashes for *_, hashes in parts])
        self.owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.starts, "right")
        self.langs = langs
        # A phrase of another language is another phrase.
        salt = {lang: sum(b * 257**i for i, b in enumerate(lang.encode("utf-8"), 1)) % (1 << 64) for lang in set(langs)}
        total = mixed(word + np.array([salt[lang] for lang in langs], np.uint64)[self.owner])
        piece = np.cumsum(_BREAKS[self.text], dtype=np.int32)[self.starts]
        self.hashes, self.whole = [total], [np.ones(len(word), bool)]
        for k in range(1, LONGEST):
            n = max(len(word) - k, 0)
            total = mixed(total[:n] * _BASE + word[k:])
            self.hashes.append(total)
            self.whole.append(piece[k:] == piece[:n])

    def cells(self) -> tuple[np.ndarray, np.ndarray]:
        """The cells of all phrases, in order, and how many phrases are in each."""
        hashes = np.concatenate([h[whole] for h, whole in zip(self.hashes, self.whole)])
        return np.unique((hashes >> np.uint64(64 - _GROUP_BITS - _CELL_BITS)).astype(np.uint32), return_counts=True)

    def marked(self, bitmap: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Number of words, first occurrences and counts of the phrases that the bitmap marks.

        A phrase is left out if a part of it is not marked.
        """
        for k, (hashes, whole) in enumerate(zip(self.hashes, self.whole)):
            bit = hashes >> np.uint64(64 - bits)
            found = whole & (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            if k:
                found &= shorter[: len(found)] & shorter[1 : len(found) + 1]
            shorter, at = found, np.flatnonzero(found)
            _, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
            yield k + 1, at[first], n

    def texts(self, first: np.ndarray, words: int) -> list[bytes]:
        """The phrases of so many words that start there, joined by single spaces."""
        data = self.text.tobytes()
        wide = np.cumsum(np.concatenate(([0], (self.starts[1:] - self.ends[:-1] > 1) | (self.text[self.ends[:-1]] != 32))))
        last = first + words - 1
        spans = zip(self.starts[first].tolist(), self.ends[last].tolist(), (wide[last] > wide[first]).tolist())
        return [b" ".join(data[a:b].split()) if uneven else data[a:b] for a, b, uneven in spans]


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text cut at breaks, which no phrase crosses, into parts of about a block at most."""
    at = 0
    while len(text) - at > _BLOCK:
        cut = max(text.rfind(b, at, at + _BLOCK) for b in (bytes([c]) for c in _BREAK_BYTES))
        if cut <= at:
            later = [i for i in (text.find(bytes([c]), at + _BLOCK) for c in _BREAK_BYTES) if i >= 0]
            cut = min(later, default=len(text))
        yield text[at:cut]
        at = cut
    yield text[at:]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    texts, langs, size = [], [], 0
    for batch in batches:
        for text, lang in zip(batch.column("text").cast(pa.binary()), batch.column("lang")):
            for piece in _pieces(text.as_py() or b""):
                if texts and size + len(piece) > _BLOCK:
                    yield Phrases(texts, langs)
                    texts, langs, size = [], [], 0
                texts.append(piece)
                langs.append(lang.as_py())
                size += len(piece)
    if texts:
        yield Phrases(texts, langs)


def _bytes_for(count: int) -> int:
    return (count.bit_length() + 7) // 8


def _local_counts(least: int, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The cells of each block with their counts, packed into one row per group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for block in _blocks(batches):
            cells, n = block.cells()
            groups = split_by(cells >> np.uint32(_CELL_BITS), cells.astype(np.int64) % (1 << _CELL_BITS), np.minimum(n, least))
            rows = [(group, shard, pack(c, 3), pack(k, _bytes_for(least))) for group, c, k in groups]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["group", "shard", "cells", "n"])

    return count


def _frequent_cells(least: int, shards: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bitmap of each group from its packed counts, which come in order of group and shard."""
    bits_of_group = max(bits - _GROUP_BITS, 0)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # No count goes beyond ``least``, so small integers do.
        kind = np.min_scalar_type(2 * least)
        within, total = np.zeros(1 << _CELL_BITS, kind), np.zeros(1 << _CELL_BITS, kind)
        frequent = np.zeros(1 << _CELL_BITS, bool)
        at = None

        def end_shard() -> None:
            np.logical_or(frequent, within >= -(-least // shards), out=frequent)
            np.minimum(total + within, least, out=total)
            within[:] = 0

        def end_group() -> pa.RecordBatch:
            end_shard()
            marked = (frequent & (total >= least)).reshape(1 << bits_of_group, -1).any(axis=1)
            total[:], frequent[:] = 0, False
            return pa.RecordBatch.from_pydict({"group": [at[0]], "bits": [np.packbits(marked, bitorder="little").tobytes()]})

        for batch in batches:
            for group, shard, cells, n in zip(*(column.to_pylist() for column in batch.columns)):
                if at is not None and group != at[0]:
                    yield end_group()
                elif at is not None and shard != at[1]:
                    end_shard()
                at = group, shard
                cell, more = unpack([cells], 3), unpack([n], _bytes_for(least)).astype(kind)
                within[cell] = np.minimum(within[cell] + more, least)
        if at is not None:
            yield end_group()

    return mark


def frequent_bits(texts: DataFrame, least: int, shards: int, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` address bits (10 to 32) that marks every phrase frequent in some shard.

    ``texts``: text, lang. Shards are groups of input partitions. 2^bits / 8 bytes come to the
    driver. A task that counts holds one group's tables, whatever the size of the corpus.
    """
    counted = texts.mapInArrow(_local_counts(least, shards), "group bigint, shard bigint, cells binary, n binary")
    ordered = counted.repartition("group").sortWithinPartitions("group", "shard")
    bitmap = np.zeros(((1 << _GROUP_BITS), max((1 << bits - _GROUP_BITS) // 8, 1)), np.uint8)
    for row in ordered.mapInArrow(_frequent_cells(least, shards, bits), "group bigint, bits binary").collect():
        bitmap[row.group] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def phrase_counts(texts: DataFrame, least: int = LEAST, shards: int = SHARDS, bits: int = BITMAP_BITS) -> DataFrame:
    """lang, words, phrase, n: every phrase of 1 to 3 words that occurs ``least`` times.

    The row without a phrase holds the number of all words of a language.
    """
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    bitmap = texts.sparkSession.sparkContext.broadcast(frequent_bits(texts, least, shards, bits))
    schema = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            langs, lang_of = np.unique(block.langs, return_inverse=True)
            words = np.bincount(lang_of[block.owner], minlength=len(langs))
            yield rows(langs, 0, pa.nulls(len(langs), pa.string()), words)
            for length, first, n in block.marked(bitmap.value, bits):
                phrase = pa.array(block.texts(first, length), pa.binary()).cast(pa.string())
                yield rows(langs[lang_of[block.owner[first]]], length, phrase, n)

    def rows(langs: np.ndarray, words: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        columns = langs.tolist(), np.full(len(n), words), phrases, n
        return pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, schema.types)], schema=schema)

    found = texts.mapInArrow(count, "lang string, words int, phrase string, n bigint")
    counts = found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | F.col("phrase").isNull())


def scored_phrases(counts: DataFrame) -> DataFrame:
    """lang, phrase, words, a, l, r, score: candidates with their weakest cut into two parts.

    The score of a cut is floor(1,000,000 * a * a / (l * r)), in exact arithmetic. Of equal ones
    the earlier cut counts.
    """
    known = counts.where(F.col("phrase").isNotNull())
    word = F.split("phrase", " ")
    cut = lambda k: F.struct(
        k.alias("k"), F.array(F.array_join(F.slice(word, F.lit(1), k), " "), F.array_join(F.slice(word, k + 1, F.col("words") - k), " ")).alias("parts")
    )
    cuts = known.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - 1), cut)).alias("cut"))
    parts = cuts.select("lang", "phrase", "words", "a", "cut.k", F.posexplode("cut.parts").alias("side", "part"))
    parts = parts.withColumn("key", F.struct("lang", "part")).drop("part")
    asked = parts.groupBy("key").agg(F.count("*").alias("asked"))
    answers = known.select(F.struct("lang", F.col("phrase").alias("part")).alias("key"), "n").join(asked, "key")
    counted = lookup_by_key(parts, stored(answers, "phrase_parts"), "key", "asked")
    sides = counted.groupBy("lang", "phrase", "words", "a", "k").agg(
        F.max(F.when(F.col("side") == 0, F.col("n"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("n"))).alias("r")
    )
    exact = {name: f"CAST({name} AS DECIMAL(15, 0))" for name in "alr"}
    score = F.expr(f"(CAST(1000000 AS DECIMAL(7, 0)) * {exact['a']} * {exact['a']}) DIV ({exact['l']} * {exact['r']})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return sides.groupBy("lang", "phrase", "words", "a").agg(weakest.alias("cut")).select(
        "lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score"
    )


def collocations(
    texts: DataFrame, least: int = LEAST, top: int = TOP, covered_percent: int = COVERED_PERCENT,
    shards: int = SHARDS, bits: int = BITMAP_BITS,
) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the ``top`` phrases of each language.

    ``texts``: text, lang. a, l and r count the phrase and its two parts, n all words of the
    language. A phrase is left out if a longer one that holds it makes up ``covered_percent`` of
    its occurrences. Ranks go by score, then a, then the phrase's UTF-8 bytes.
    """
    counts = stored(phrase_counts(texts, least, shards, bits), "phrase_counts")
    scored = stored(scored_phrases(counts), "phrases")
    word = F.split("phrase", " ")
    inner = lambda i: F.array_join(F.slice(word, i, F.col("words") - 1), " ")
    longer = scored.where("words > 2").select("lang", "a", F.explode(F.array(inner(F.lit(1)), inner(F.lit(2)))).alias("phrase"))
    covers = longer.groupBy("lang", "phrase").agg(F.max("a").alias("covered"))
    left = scored.join(covers, ["lang", "phrase"], "left").where(
        F.col("covered").isNull() | (100 * F.col("covered") < covered_percent * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where(F.col("phrase").isNull()).select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
