"""Tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import report_field, tokens


def tokenize(df: DataFrame, col: str = "value", keep=("line_id",)) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``pos`` (1-based INT) and ``word``.

    NULL, empty and delimiter-only lines give no row.
    """
    return df.select(*keep, F.posexplode(tokens(col)).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def words(df: DataFrame, col: str = "value", keep=()) -> DataFrame:
    """One row per token occurrence, without positions."""
    return df.select(*keep, F.explode(tokens(col)).alias("word"))


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """``word, n``: occurrences of each distinct token. Partial counts are combined map-side."""
    return words(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by(df: DataFrame, by: str, col: str = "value") -> DataFrame:
    """``by, word, n``: occurrences of each token per value of ``by`` (e.g. per file)."""
    return words(df, col, keep=(by,)).groupBy(by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_counts(counts: DataFrame, key: str = "word", n_col: str = "n", top: int = 100) -> DataFrame:
    """Rows whose rank is at most ``top``, ties at the boundary kept.

    rank = 1 + number of rows with a strictly larger count. The ``top``-th largest count is
    found by a distributed top-k (each task keeps ``top`` rows), every row with at least that
    count is selected, and ranks are taken within that small set. The counts are materialized
    first, as the cut-off, the rank offset and the result all read them.
    """
    from pyspark.sql import Window

    from logweave.operators.stable import materialize

    counts = materialize(counts)
    cutoff = counts.orderBy(F.col(n_col).desc()).limit(top).agg(F.min(n_col)).scalar()
    chosen = counts.where(F.col(n_col) >= cutoff)
    above = chosen.where(F.col(n_col) > cutoff)
    # Fewer than `top` rows lie strictly above the cutoff, so this window is small.
    ranked_above = above.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col(n_col).desc())).cast("bigint")
    )
    n_above = above.agg(F.count(F.lit(1))).scalar()
    at_cutoff = chosen.where(F.col(n_col) == cutoff).withColumn("rank", (n_above + 1).cast("bigint"))
    return ranked_above.unionByName(at_cutoff).select(key, n_col, "rank")


def extract_report_field(df: DataFrame, col: str = "value", index: int = 5) -> DataFrame:
    """``field``: field ``index`` (0-based) of each report line split at runs of white space.

    Field 5 of a group report line is its time.
    """
    return df.select(report_field(col, index).alias("field"))
