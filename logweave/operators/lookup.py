"""Attaching per-key results to rows when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A shuffle group never holds more than about 1/MAX_SHARE_INVERSE of all rows.
MAX_SHARE_INVERSE = 1024


def lookup_by_key(
    rows: DataFrame, table: DataFrame, key: str, count_col: str, max_hot: int = MAX_SHARE_INVERSE
) -> DataFrame:
    """Inner-join ``table`` (unique on ``key``) onto ``rows`` in one pass, salting hot keys.

    ``table[count_col]`` must be the number of ``rows`` carrying each key. A key holding the
    share f of all rows is split into ceil(f * max_hot) salts, so no (key, salt) group holds
    more than about 1/max_hot of the rows; the table side repeats each hot key once per salt.
    Only keys with more than 1/max_hot of the rows get salts, so at most ``max_hot`` keys do:
    that small table is broadcast (a proven bound), and the table side grows by at most
    2 * max_hot rows. Rows of one key are spread by a hash of the whole row. ``table`` is read
    three times (total, hot keys, salted copy), so pass a materialized table.
    """
    total = table.agg(F.sum(count_col)).scalar()
    salts = F.greatest(F.lit(1), F.ceil(F.col(count_col) * F.lit(max_hot) / total)).cast("int")
    salted_table = table.withColumn("_salts", salts)
    hot = salted_table.where(F.col("_salts") > 1).select(key, "_salts")
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.col("_salts")).cast("int")
    salted_rows = rows.join(F.broadcast(hot), key, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(spread)
    ).drop("_salts")
    repeated = salted_table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")
    return salted_rows.join(repeated, [key, "_salt"]).drop("_salt")
