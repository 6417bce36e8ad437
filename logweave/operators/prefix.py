"""Running totals in a global order without a single-partition window.

A window with an ORDER BY but no PARTITION BY sends every row to one task. Here the order key
is cut into range buckets that are monotone in the key (for a 32-bit time, its high bits): each
bucket is ranked by its own task, the buckets' totals form a table that is small and bounded,
an exclusive running total over that table gives each bucket its offset, and the offsets are
added back. The result equals the plain window; the bucket width only affects balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.times import time_bucket


def ordered_prefix(
    df: DataFrame,
    order: list,
    bucket: Column,
    by: tuple | list = (),
    weight: Column | str | None = None,
    bounded_buckets: bool = False,
    rank_col: str = "rank_before",
    running_col: str = "running",
) -> DataFrame:
    """Add ``rank_col`` and, with a weight, ``running_col`` to every row.

    rank_col: number of rows of the same ``by`` group that come before the row in ``order``.
    running_col: sum of ``weight`` over the rows of the group up to and including the row.

    ``order`` must be unique within ``by`` (ties would make ranks arbitrary). ``bucket`` must
    not decrease as ``order`` grows within a group. Weights must not be negative (a bucket's
    total is its last running sum). Set ``bounded_buckets`` when the number of
    (group, bucket) pairs has a known small bound, so the offsets are broadcast. The plan
    reads ``df`` on two branches; pass a materialized frame when ``df`` is costly to compute.
    """
    by = list(by)
    b = "_bucket"
    in_bucket = Window.partitionBy(*by, b).orderBy(*order)
    local = df.withColumn(b, bucket).withColumn("_rank_in", F.row_number().over(in_bucket) - 1)
    if weight is not None:
        w = F.col(weight) if isinstance(weight, str) else weight
        local = local.withColumn(
            "_run_in",
            F.sum(w).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    # Bucket totals come from the ranked rows, which are already partitioned by bucket: the
    # aggregate needs no shuffle of its own, and both sides of the join below share the one
    # shuffle of the input by bucket.
    # Both totals read the window's own columns, so the optimizer keeps the two sides alike.
    aggs = [(F.max("_rank_in") + 1).cast("bigint").alias("_rows")]
    if weight is not None:
        aggs.append(F.max("_run_in").alias("_wsum"))
    totals = local.groupBy(*by, b).agg(*aggs)
    earlier = (Window.partitionBy(*by) if by else Window).orderBy(b).rowsBetween(
        Window.unboundedPreceding, -1
    )
    zero = F.lit(0).cast("bigint")
    offset_cols = [F.coalesce(F.sum("_rows").over(earlier), zero).alias("_rows_off")]
    if weight is not None:
        offset_cols.append(F.coalesce(F.sum("_wsum").over(earlier), zero).alias("_w_off"))
    offsets = totals.select(*by, b, *offset_cols)
    if bounded_buckets:
        offsets = F.broadcast(offsets)
    out = local.join(offsets, [*by, b]).withColumn(
        rank_col, (F.col("_rows_off") + F.col("_rank_in")).cast("bigint")
    )
    drop = [b, "_rank_in", "_rows_off"]
    if weight is not None:
        out = out.withColumn(running_col, (F.col("_w_off") + F.col("_run_in")).cast("bigint"))
        drop += ["_run_in", "_w_off"]
    return out.drop(*drop)


def index_times(hist: DataFrame, t: str = "t", n: str = "n", by: tuple = ()) -> DataFrame:
    """For a table of distinct times with counts: ``idx`` (0-based dense index in ascending t)
    and ``cum`` (items at or before t), within each ``by`` group.

    Time buckets are the high 16 bits of t, so there are at most 65,536 of them per group and
    each holds at most 65,536 distinct times.
    """
    return ordered_prefix(
        hist,
        order=[F.col(t)],
        bucket=time_bucket(F.col(t)),
        by=by,
        weight=n,
        bounded_buckets=True,
        rank_col="idx",
        running_col="cum",
    )


def cumulative_count(hist: DataFrame, t: str = "t", n: str = "n") -> DataFrame:
    """``t, cum``: items at or before each time, from a table of distinct times with counts."""
    return index_times(hist, t=t, n=n).select(t, "cum")
