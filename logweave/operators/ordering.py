"""Positions in a total order, global sorts, position-wise comparison and running distincts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.prefix import ordered_prefix
from logweave.operators.stable import materialize
from logweave.session import ensure_checkpoint_dir


def sort_stable(df: DataFrame, order: list) -> DataFrame:
    """Range-sort ``df`` and checkpoint it to the shared checkpoint folder.

    After the checkpoint, which rows a partition holds and their order are fixed, so partition
    ids and row numbers read from it agree across every later use.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.orderBy(*order).checkpoint(eager=True)


def number_rows(df: DataFrame, order: list, pos_col: str = "pos") -> DataFrame:
    """Add ``pos_col``: the 1-based position of each row in ``order``.

    Rows are range-sorted (a hot value is split across tasks when ``order`` breaks its ties),
    the sorted partitions are checkpointed, and number_sorted numbers them. No task sees more
    than its own partition.
    """
    return number_sorted(sort_stable(df, order), pos_col)


def number_sorted(stable: DataFrame, pos_col: str = "pos") -> DataFrame:
    """Add ``pos_col`` to a checkpointed frame whose partitions are in order (see sort_stable).

    Each partition is counted, and an exclusive running total over those counts (one row per
    partition, a bounded table that is broadcast) gives each partition its first position;
    rows add their place within the partition.
    """
    tagged = stable.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("bigint"),
        ).alias("_start"),
    )
    in_part = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(starts), "_part")
        .withColumn(pos_col, (F.col("_start") + in_part + 1).cast("bigint"))
        .drop("_part", "_mono", "_start")
    )


def sort_global(df: DataFrame, col: str, tiebreak: list | None = None) -> DataFrame:
    """``pos`` and all columns of ``df`` in one ascending total order of ``col``.

    Signed numeric order for numbers and code-point order for strings; ``tiebreak`` columns
    let the range sort split a hot value across tasks.
    """
    return number_rows(df, [col] + list(tiebreak or []))


def compare_by_position(
    actual: DataFrame,
    expected: DataFrame,
    col: str,
    actual_order: list,
    expected_order: list,
) -> DataFrame:
    """Where two ordered lists differ: ``pos, actual, expected``, NULL on the missing side.

    Both sides are numbered from 1 in their order and joined on position (a unique key, so the
    join is balanced). Equal positions give no row.
    """
    a = number_rows(actual.select(*_cols(col, actual_order)), actual_order)
    e = number_rows(expected.select(*_cols(col, expected_order)), expected_order)
    return compare_numbered(a, e, col)


def compare_numbered(actual: DataFrame, expected: DataFrame, col: str, pos: str = "pos") -> DataFrame:
    """As compare_by_position, for two sides that already carry their positions."""
    a = actual.select(F.col(pos).alias("pos"), F.col(col).alias("actual"))
    e = expected.select(F.col(pos).alias("pos"), F.col(col).alias("expected"))
    return a.join(e, "pos", "full").where(~F.col("actual").eqNullSafe(F.col("expected")))


def _cols(col: str, order: list) -> list:
    names = [col]
    for c in order:
        if isinstance(c, str) and c not in names:
            names.append(c)
    return names


def running_distinct(
    rows: DataFrame,
    col: str,
    by: str,
    order: str,
    bucket_bits: int = 16,
) -> DataFrame:
    """Add ``n_distinct``: distinct values of ``col`` seen so far within ``by`` in ``order``.

    ``order`` must be an integer column unique within ``by``. A value is counted at its first
    row in the group: the first rows are found with a map-side-combined aggregation, merged
    with the rows as events of weight 1 and 0, and a bucketed running total (buckets of
    2**bucket_bits consecutive ``order`` values per group) counts the first rows at or before
    each row. A large group is spread over its buckets instead of one task.
    """
    firsts = rows.groupBy(by, col).agg(F.min(order).alias(order))
    events = firsts.select(
        by, order, F.lit(1).alias("_w"), *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns if c not in (by, order)]
    ).unionByName(rows.select(*rows.columns, F.lit(0).alias("_w")))
    counted = ordered_prefix(
        materialize(events),
        order=[F.col(order), F.col("_w").desc()],
        bucket=F.shiftright(F.col(order), bucket_bits),
        by=(by,),
        weight="_w",
        rank_col="_r",
        running_col="n_distinct",
    )
    return counted.where(F.col("_w") == 0).drop("_w", "_r")
