"""Counts over typed times and raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.times import is_time, parse_time, time_of_valid


def count_by_time(times: DataFrame, t: str = "t") -> DataFrame:
    """``t, n``: one row per distinct time with its number of items (rows, repeats included)."""
    return times.groupBy(t).agg(F.count(F.lit(1)).alias("n"))


def count_by(times: DataFrame, *keys: str) -> DataFrame:
    """``keys..., n``: rows per distinct key combination."""
    return times.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def distinct_time_summary(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row: all rows, valid rows, distinct valid times, smallest and largest valid time."""
    t = parse_time(col)
    return lines.select(t.alias("t")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("t").alias("n_valid"),
        F.count_distinct("t").alias("n_distinct"),
        F.min("t").alias("min_t"),
        F.max("t").alias("max_t"),
    )


def redelivered_lines(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """Lines that landed more than once: ``line_id, file_name, line_no, copies``.

    Equal ``line_id`` means an equal row, so grouping on the identifying columns together is
    the same grouping as on ``line_id`` alone and needs no pick of one copy.
    """
    return (
        lines.groupBy(key, "file_name", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def batch_range_check(batches: DataFrame, lines: DataFrame, col: str = "value") -> DataFrame:
    """Per append batch: what it asked for against the valid times its lines hold.

    Lines are first reduced to (batch_id, t, count) with map-side combining, so a hot time
    never reaches the join as raw rows. Each batch's range is then attached by a lookup that
    salts batches holding a large share of those (batch, time) rows, so a hot batch is spread
    over many tasks. Batches without valid lines get zeros.
    """
    from logweave.operators.lookup import lookup_by_key
    from logweave.operators.stable import materialize

    per_time = materialize(
        lines.where(F.col(col).isNotNull() & is_time(col))
        .select("batch_id", time_of_valid(col).alias("t"))
        .groupBy("batch_id", "t")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    sizes = per_time.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    ranges = materialize(sizes.join(batches.select("batch_id", "range_lo", "range_hi"), "batch_id"))
    timed = lookup_by_key(per_time, ranges, "batch_id", count_col="n")
    out_of_range = (F.col("t") < F.col("range_lo")) | (F.col("t") > F.col("range_hi"))
    per_batch = timed.groupBy("batch_id").agg(
        F.sum("c").alias("n_valid"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.when(out_of_range, F.col("c")).otherwise(F.lit(0))).alias("n_out_of_range"),
    )
    size = F.col("range_hi").cast("bigint") - F.col("range_lo").cast("bigint") + 1
    zero = F.lit(0).cast("bigint")
    return batches.select("batch_id", "k", size.alias("range_size")).join(
        per_batch, "batch_id", "left"
    ).select(
        "batch_id",
        "k",
        "range_size",
        (F.col("k").cast("bigint") > F.col("range_size")).alias("over_request"),
        F.coalesce("n_valid", zero).alias("n_valid"),
        F.coalesce("n_distinct", zero).alias("n_distinct"),
        F.coalesce("n_out_of_range", zero).alias("n_out_of_range"),
    )
