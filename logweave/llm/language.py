"""The language of texts, told by a small convolutional network over their bytes.

Filters of two, three and four bytes slide over windows of fixed length. Of each filter only the
strongest answer in a window counts, and a softmax over these answers gives the language. The
network is trained with numpy on windows of labelled texts; a text's language is that of all its
windows together, so every byte of it is read.

The training sample is bounded (``sample_rows``) and takes languages in turn, so that a rare one
has its share. NULL texts and texts without any letter are ``und``, with score 0. So is every
text if no labelled text is left to learn from. Repeated rows are scored each.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLE_ROWS = 8_000
WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16  # per width
_BLOCK = 256  # windows that are scored together


def windows(texts: list[bytes], length: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each text in rows of ``length``, filled up with zeros, and rows per text."""
    rows = np.array([max(1, -(-len(t) // length)) for t in texts], np.int64)
    padded = b"".join(t.ljust(n * length, b"\0") for t, n in zip(texts, rows.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, length), rows


@dataclass(frozen=True)
class LanguageModel:
    """``filters[k, byte]`` is what a byte at offset k adds to the answer of each filter."""

    languages: list[str]
    filters: np.ndarray  # offset, byte, filter
    bias: np.ndarray
    weights: np.ndarray  # filter, language
    prior: np.ndarray

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The filters for two bytes at a time: their first and their second half."""
        first, second, third, fourth = self.filters
        both = lambda a, b: (a[:, None] + b[None]).reshape(1 << 16, -1)
        return both(first, second) + self.bias, both(third, fourth)

    def answers(self, rows: np.ndarray) -> np.ndarray:
        """The strongest answer of every filter in each window, at least 0."""
        start, rest = self.pairs
        wide = np.zeros((len(rows), rows.shape[1] + 3), np.intp)
        wide[:, : rows.shape[1]] = rows
        pair = wide[:, :-1] << 8 | wide[:, 1:]
        found = start.take(pair[:, :-2], axis=0)
        found += rest.take(pair[:, 2:], axis=0)
        return np.maximum(found.max(axis=1), 0)

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number and probability of each text's likeliest language."""
        rows, per_text = windows(texts)
        logits = np.empty((len(rows), len(self.languages)))
        for at in range(0, len(rows), _BLOCK):
            logits[at : at + _BLOCK] = self.answers(rows[at : at + _BLOCK]) @ self.weights + self.prior
        # A window weighs as much as it has bytes.
        size = np.maximum(np.count_nonzero(rows, axis=1), 1)[:, None]
        starts = np.cumsum(per_text) - per_text
        mean = np.add.reduceat(log_softmax(logits) * size, starts) / np.add.reduceat(size, starts)
        likely = np.exp(log_softmax(mean))
        return likely.argmax(axis=1), likely.max(axis=1)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit(texts: list[bytes], labels: list[str], epochs: int = 12, batch: int = 128, rate: float = 0.01, seed: int = 1) -> LanguageModel:
    """Train the network on one window per text, by gradient steps with running moments."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    rows = np.zeros((len(texts), WINDOW + 3), np.int64)
    for i, text in enumerate(texts):
        rows[i, : min(len(text), WINDOW)] = np.frombuffer(text[:WINDOW], np.uint8)
    rng = np.random.default_rng(seed)
    n = FILTERS * len(WIDTHS)
    reach = np.repeat(WIDTHS, FILTERS)  # how many bytes each filter sees
    sees = np.arange(max(WIDTHS))[:, None, None] < reach
    filters = rng.normal(0, 0.3, (max(WIDTHS), 256, n)).astype(np.float32) * sees
    params = [filters.astype(np.float32), np.zeros(n, np.float32), rng.normal(0, 0.1, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            x = rows[chosen]
            filters, bias, weights, prior = params
            found = sum(filters[k].take(x[:, k : k + WINDOW], axis=0) for k in range(max(WIDTHS)))
            best = found.argmax(axis=1)
            strongest = np.take_along_axis(found, best[:, None], axis=1)[:, 0] + bias
            hidden = np.maximum(strongest, 0)
            wrong = np.exp(log_softmax(hidden @ weights + prior))
            wrong[np.arange(len(chosen)), target[chosen]] -= 1
            wrong /= len(chosen)
            back = (wrong @ weights.T) * (strongest > 0)
            # Only the bytes under a filter's strongest answer have shaped it.
            shaped = np.zeros_like(filters)
            for k in range(max(WIDTHS)):
                seen = np.take_along_axis(x, best + k, axis=1)
                np.add.at(shaped[k], (seen, np.arange(n)[None]), back)
            gradients = [shaped * sees, back.sum(axis=0), hidden.T @ wrong + 1e-4 * weights, wrong.sum(axis=0)]
            step += 1
            for p, g, (mean, square) in zip(params, gradients, moments):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(languages, *params)


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn from the texts of ``docs`` whose ``lang`` is not NULL, at most ``sample_rows`` of them.

    Of each text in the sample, one window is learned from, at a place that its hash chooses.
    """
    known = docs.where(F.col("lang").isNotNull() & has_letter("text"))
    drawn = F.xxhash64("text")
    place = F.pmod(drawn, F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    cuts = known.select("lang", drawn.alias("drawn"), F.substr("text", place, F.lit(WINDOW)).alias("cut"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "cut"))
    chosen = cuts.withColumn("turn", turn).where(F.col("turn") <= sample_rows).orderBy("turn", "lang").limit(sample_rows)
    rows = chosen.select("cut", "lang").collect()
    return fit([r.cut.encode("utf-8") for r in rows], [r.lang for r in rows]) if rows else None


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of each text's likeliest language ``lang`` and its probability ``score``."""

    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        data = texts.cast(pa.binary()).to_pylist()
        number, score = model.predict([t or b"" for t in data]) if data else ([], [])
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in number], pa.string()), pa.array(score, pa.float64())], ["lang", "score"]
        )

    return predicted(text)


def predict_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every row of ``docs``.

    A quarter of the ids, by checksum, is held out: their languages are never learned from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out), sample_rows)
    if model is None:
        found = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    else:
        found = language(F.col("text"), model)
    scored = docs.select("doc_id", held_out.alias("held_out"), has_letter("text").alias("readable"), found.alias("found"))
    return scored.select(
        "doc_id",
        "held_out",
        F.when(F.col("readable"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("readable"), F.col("found.score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, told from its text."""
    return predict_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
