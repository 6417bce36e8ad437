"""Hash shards of times, shard offsets and group numbering.

Group numbers are dense ranks of distinct times, computed on the (small) table of distinct
times and attached to rows by key, so no rank window ever runs over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.reports import group_line
from logweave.functions.times import shard_of
from logweave.operators.counting import count_by_time
from logweave.operators.lookup import lookup_by_key
from logweave.operators.ordering import number_sorted, sort_stable
from logweave.operators.prefix import index_times
from logweave.operators.stable import materialize


def with_shard(times: DataFrame, t: str = "t", num_shards: int = 4) -> DataFrame:
    """Add ``shard`` = (t AND 0x7FFFFFFF) mod num_shards."""
    return times.withColumn("shard", shard_of(t, num_shards))


def count_by_shard(times: DataFrame, t: str = "t", num_shards: int = 4) -> DataFrame:
    """``shard, n``: rows (not distinct times) per non-empty shard."""
    return with_shard(times, t, num_shards).groupBy("shard").agg(F.count(F.lit(1)).alias("n"))


def shard_offsets(shard_counts: DataFrame, by: str = "shard", n: str = "n") -> DataFrame:
    """``shard, start_index``: 1 + rows in all lower shards (exclusive running total).

    The input has one row per shard, so the unpartitioned window is over a bounded table.
    """
    earlier = Window.orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return shard_counts.select(
        by,
        (F.lit(1) + F.coalesce(F.sum(n).over(earlier), F.lit(0))).cast("bigint").alias("start_index"),
    )


def attach_offsets(df: DataFrame, offsets: DataFrame, on: str = "shard") -> DataFrame:
    """Add ``start_index`` by a broadcast lookup (one row per shard); a missing offset fails."""
    joined = df.join(F.broadcast(offsets), on, "left")
    return joined.withColumn(
        "start_index",
        F.coalesce(
            F.col("start_index"),
            F.raise_error(F.concat(F.lit("no offset for non-empty shard "), F.col(on).cast("string"))),
        ).cast("bigint"),
    )


def shard_group_table(times: DataFrame, t: str = "t", num_shards: int = 4) -> DataFrame:
    """Per distinct time: ``t, n, shard, group_id``.

    group_id = start index of the time's shard + distinct times of that shard below t. Offsets
    count rows while ids count distinct times, so ids leave gaps between shards.
    """
    hist = materialize(with_shard(count_by_time(times, t), t, num_shards))
    offsets = shard_offsets(hist.groupBy("shard").agg(F.sum("n").alias("n")))
    ranked = index_times(hist, t=t, n="n", by=("shard",))
    return attach_offsets(ranked, offsets).select(
        t, "n", "shard", (F.col("start_index") + F.col("idx")).alias("group_id")
    )


def global_group_table(times: DataFrame, t: str = "t") -> DataFrame:
    """Per distinct time: ``t, n, group_id`` = 1 + distinct times below t (dense rank from 1)."""
    ranked = index_times(materialize(count_by_time(times, t)), t=t, n="n")
    return ranked.select(t, "n", (F.col("idx") + 1).alias("group_id"))


def shard_group_ids(times: DataFrame, t: str = "t", num_shards: int = 4) -> DataFrame:
    """Add ``shard`` and ``group_id`` to every row (see shard_group_table)."""
    table = materialize(shard_group_table(times, t, num_shards))
    return lookup_by_key(times, table, t, count_col="n").drop("n")


def global_group_ids(times: DataFrame, t: str = "t") -> DataFrame:
    """Add ``group_id`` (global dense rank of t from 1) to every row."""
    table = materialize(global_group_table(times, t))
    return lookup_by_key(times, table, t, count_col="n").drop("n")


def group_report(times: DataFrame, t: str = "t", num_shards: int | None = 4) -> DataFrame:
    """Per row: the group sentence. ``num_shards=None`` numbers globally."""
    if num_shards is None:
        grouped = global_group_ids(times, t)
    else:
        grouped = shard_group_ids(times, t, num_shards)
    return grouped.withColumn("line", group_line("group_id", t))


def shard_and_sort(times: DataFrame, t: str = "t", num_shards: int = 4, tiebreak: str = "line_id") -> DataFrame:
    """``shard, pos, t`` (+ tiebreak): each row's 1-based place in its shard in ascending t.

    One global range sort on (shard, t, tiebreak) numbers all rows; subtracting the rows of
    lower shards, counted in the sorted rows, gives the place within the shard. A hot time is
    split across tasks by the tiebreak column.
    """
    sharded = with_shard(times.select(t, tiebreak), t, num_shards)
    ordered = sort_stable(sharded, ["shard", t, tiebreak])
    offsets = shard_offsets(ordered.groupBy("shard").agg(F.count(F.lit(1)).alias("n")))
    return attach_offsets(number_sorted(ordered), offsets).select(
        "shard", (F.col("pos") - F.col("start_index") + 1).alias("pos"), t, tiebreak
    )
