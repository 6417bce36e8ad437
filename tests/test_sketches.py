"""One-pass estimates against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from logweave.operators.tokens import word_count
from logweave.plans import logs, wordcount


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_estimates_within_two_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    exact_t = logs.time_summary(spark, tables).first().n_distinct
    est_t = logs.approx_distinct_times(spark, tables).first().n_distinct
    assert abs(est_t - exact_t) <= 0.02 * exact_t
    exact_w = wordcount.word_count_from_tables(spark, tables).count()
    est_w = wordcount.approx_distinct_words(spark, tables).first().n_distinct
    assert abs(est_w - exact_w) <= 0.02 * exact_w


def test_empty_input_estimates(spark):
    empty = spark.createDataFrame([], "t int")
    assert approx_distinct(empty, "t").first().n_distinct == 0.0
    rows = approx_quantiles(empty, "t", [0.5, 0.9]).collect()
    assert [(r.p, r.t) for r in rows] == [(0.5, None), (0.9, None)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    times = logs.clean_times(spark, tables).select("t")
    n = times.count()
    present = {r.t for r in times.distinct().collect()}
    for r in logs.approx_time_quantiles(spark, tables).collect():
        assert r.t in present
        below = times.where(F.col("t") < r.t).count()
        at_most = times.where(F.col("t") <= r.t).count()
        assert below <= r.p * n + 0.001 * n and at_most >= r.p * n - 0.001 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_words_guarantees(spark, request, which):
    tables = request.getfixturevalue(which)
    prose = spark.read.parquet(f"{tables}/prose_lines.parquet")
    exact = {r.word: r.n for r in word_count(prose).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_est for r in wordcount.approx_heavy_words(spark, tables).collect()}
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0005 * total
        assert exact[w] - 0.0005 * total <= est <= exact[w] + 0.0005 * total


def test_heavy_hitters_with_tiny_summaries(spark):
    # Force summaries much smaller than the vocabulary: the bounds must still hold.
    items = [("hot",)] * 400 + [(f"w{i}",) for i in range(600)]
    df = spark.createDataFrame(items, "word string").repartition(5)
    got = {r.word: r.n_est for r in heavy_hitters(df, "word", support=0.2, error=0.1).collect()}
    assert "hot" in got and 400 - 100 <= got["hot"] <= 400
    assert all(w == "hot" for w in got)
