"""Carrying the last earlier value of a column along an order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(
    df: DataFrame,
    value: str,
    order: list[str],
    bucket: Column,
    by: tuple | list = (),
    inclusive: bool = False,
    bounded_buckets: bool = False,
    out: str = "last_before",
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` of the rows before this one in ``order``.

    With ``inclusive`` the row's own value comes first. Rows are looked at within their ``by``
    group. ``order`` names ascending columns and ``bucket`` must not decrease along them: each
    bucket is searched by its own task, and hands its last value on through a table with one
    row per bucket. Set ``bounded_buckets`` when their number has a known small bound, so that
    the table is broadcast; else it is joined on the bucket, which needs no further shuffle of
    the rows. The plan reads ``df`` on two branches; pass a materialized frame when it is
    costly to compute.
    """
    keys = [*by, "_bucket"]
    rows = df.withColumn("_bucket", bucket)
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    newest = F.max(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_newest"))))
    ends = rows.groupBy(*keys).agg(newest["_newest"].alias("_end"))
    earlier = (Window.partitionBy(*by) if by else Window).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = ends.select(*keys, F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    if bounded_buckets:
        carried = F.broadcast(carried)
    local = rows.withColumn("_local", F.last(value, ignorenulls=True).over(so_far))
    return local.join(carried, keys).withColumn(out, F.coalesce("_local", "_carried")).drop(
        "_bucket", "_local", "_carried"
    )
