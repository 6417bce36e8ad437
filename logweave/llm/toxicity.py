"""Toxicity scores from weak supervision.

Words, and openings of words, that tell toxic texts from others in a labelled sample become
voters; each votes if it occurs in a text. A generative label model then estimates, without
trusting any single label, how accurate each voter is and which voters are correlated (a word
and its own opening, say), so that correlated voters share one vote's weight. The labels enter
as one more voter of estimated accuracy. A linear classifier trained on the posterior labels
gives the score, from the text alone.

The labelled sample is bounded (``sample_rows``) and so fits the driver; the votes and scores
of the corpus are computed where the texts are. NULL and empty texts get the score of a text
on which no voter votes. NULL labels are left out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
VOTERS = 600
OPENINGS = (4, 5, 6)
THRESHOLD = 0.3
_WORD = r"[^\s\d.,;:!?\"'()\[\]{}<>|*#%&$=+/\\@_-]+"
_find_words = re.compile(_WORD).findall


@dataclass(frozen=True)
class ToxicityModel:
    """Voters (words, and openings marked with a trailing ``*``) and their weights."""

    voters: dict[str, int]
    weights: np.ndarray
    bias: float

    def votes(self, text: str | None) -> list[int]:
        return votes(text, self.voters)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.bias - self.weights[self.votes(text)].sum())))


def votes(text: str | None, voters: dict[str, int]) -> list[int]:
    """Numbers of the voters that occur in a text."""
    words = set(_find_words((text or "").lower()))
    found = {voters[w] for w in words & voters.keys()}
    for n in OPENINGS:
        openings = {w[:n] + "*" for w in words if len(w) >= n}
        found |= {voters[o] for o in openings & voters.keys()}
    return sorted(found)


def _candidates(sample: DataFrame, least: int = 6) -> list[str]:
    """The most telling words and openings of the sample, by log-likelihood of toxic texts."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))
    openings = [F.transform(F.filter("words", lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in OPENINGS]
    features = F.array_distinct(F.concat("words", *openings))
    counted = sample.select("toxic", words.alias("words")).select("toxic", F.explode(features).alias("voter"))
    counted = counted.groupBy("voter").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
    telling = counted.where((F.col("hits") >= least) & (F.col("hits") >= 0.6 * F.col("n")))
    gain = F.col("hits") * F.log((F.col("hits") + 1) / (F.col("n") - F.col("hits") + 1))
    return [r.voter for r in telling.orderBy(gain.desc(), "voter").limit(VOTERS).collect()]


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, given noisy votes and noisy labels (0 or 1).

    Expectation-maximisation over the accuracies of all voters. Correlated voters, found by the
    correlation of their votes among texts of one label, divide their weight.
    """
    v = votes.astype(np.float64)
    toxic = labels == 1
    together = np.zeros((v.shape[1], v.shape[1]))
    for group in (toxic, ~toxic):
        if group.sum() > 1:
            centred = v[group] - v[group].mean(axis=0)
            spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
            together = np.maximum(together, (centred.T @ centred) / np.outer(spread, spread))
    share = 1 / np.maximum(1, np.where(together > 0.3, together, 0).sum(axis=0))
    posterior = np.where(toxic, 0.9, 0.05)
    for _ in range(rounds):
        p = posterior[:, None]
        hit = ((p * v).sum(axis=0) + 0.5) / (posterior.sum() + 1)
        false = (((1 - p) * v).sum(axis=0) + 0.05) / ((1 - posterior).sum() + 1)
        right = np.clip((posterior @ toxic + 5) / (posterior.sum() + 6), 0.6, 0.99)
        wrong = np.clip(((1 - posterior) @ toxic + 1) / ((1 - posterior).sum() + 6), 0.005, 0.4)
        odds = np.log(posterior.mean() / (1 - posterior.mean()))
        odds = odds + v @ (share * np.log(hit / false)) + (1 - v) @ (share * np.log((1 - hit) / (1 - false)))
        odds += np.where(toxic, np.log(right / wrong), np.log((1 - right) / (1 - wrong)))
        posterior = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-4, 1 - 1e-4)
    return posterior


def fit_linear(votes: np.ndarray, targets: np.ndarray, penalty: float = 1.0, rounds: int = 15) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by Newton steps."""
    x = np.hstack([votes.astype(np.float64), np.ones((len(votes), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = np.maximum(p * (1 - p), 1e-4)
        w -= np.linalg.solve((x * curve[:, None]).T @ x + np.diag(ridge), x.T @ (p - targets) + ridge * w)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn a model from texts and labels (doc_id, toxic), at most ``sample_rows`` of them."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Copies would make any rare word look telling, so each text is a witness once.
    sample = sample.groupBy(F.sha2("text", 256).alias("digest")).agg(
        F.min_by(F.struct("text", "toxic"), "doc_id").alias("s")
    ).select("s.*").persist()
    voters = {v: i for i, v in enumerate(_candidates(sample))}

    @F.arrow_udf("array<int>")
    def cast_votes(texts: pa.Array) -> pa.Array:
        return pa.array([votes(t, voters) for t in texts.to_pylist()], pa.list_(pa.int32()))

    rows = sample.select(cast_votes("text").alias("votes"), "toxic").collect()
    sample.unpersist()
    if not rows:
        return ToxicityModel({}, np.empty(0), -3.0)
    cast = np.zeros((len(rows), len(voters)), bool)
    for i, row in enumerate(rows):
        cast[i, row.votes] = True
    weights, bias = fit_linear(cast, label_posteriors(cast, np.array([r.toxic for r in rows])))
    return ToxicityModel(voters, weights, bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text from 0 to 1; higher is likelier toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts.to_pylist()], pa.float64())

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``.

    A quarter of the ids, by checksum, is held out: their labels are never learned from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return score_documents(read("documents"), read("labels"))
