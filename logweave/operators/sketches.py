"""One-pass estimates with small, bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, lg_k: int = 16) -> DataFrame:
    """One row ``n_distinct DOUBLE``: HyperLogLog estimate of distinct non-NULL values.

    Each task builds a DataSketches HLL sketch of 2**lg_k registers (64 KB at lg_k 16, a
    relative standard error of about 0.4%); sketches are merged as binary unions. Repeats do
    not change the estimate; empty input gives 0.
    """
    return df.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double").alias("n_distinct")
    )


def approx_quantiles(df: DataFrame, col: str, probabilities, accuracy: int = 10_000) -> DataFrame:
    """Rows ``p, <col>``: a value of ``col`` at each probability, rank error at most 1/accuracy.

    Uses Spark's Greenwald-Khanna summary; returned values occur in the input. With no
    non-NULL input every value is NULL.
    """
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    q = F.percentile_approx(col, ps, accuracy)
    pairs = F.transform(
        ps, lambda p, i: F.struct(p.alias("p"), F.element_at(q, i + 1).alias(col))
    )
    return df.agg(pairs.alias("_pairs")).select(F.inline("_pairs"))


def heavy_hitters(items: DataFrame, col: str, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Frequent values with estimated counts: ``<col>, n_est``.

    Each task keeps a frequent-items sketch with a bounded number of counters; sketches are
    merged, so neither memory nor the shuffle grows with the number of distinct values. With N
    non-NULL items, an estimate is off by less than error*N. Values whose estimate reaches
    (support - error/2)*N are reported: every value with n >= support*N is among
    them and none with n < (support - error)*N.
    """
    # A sketch of m counters is off by at most 3.5/m of all items; an eighth of the error is
    # allowed for, so that no estimate crosses the middle of the band between the two limits.
    tracked = 1 << math.ceil(math.log2(8 * 3.5 / min(error, support)))
    most = math.ceil(2 / support)
    found = items.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k({col}, {most}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_n")
    )
    least = F.lit(support - error / 2) * F.col("_n")
    return found.select("_n", F.inline("_top").alias(col, "n_est")).where(F.col("n_est") >= least).select(
        col, F.col("n_est").cast("bigint")
    )
