"""Cleaning raw log lines into typed times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.times import is_time, parse_time, parse_time_or_fail, time_of_valid


def parse_times_lenient(df: DataFrame, col: str = "value", out: str = "t", keep=("line_id",)) -> DataFrame:
    """Keep rows whose whole line is a 32-bit integer, typed as INT ``out``; drop the rest silently.

    Repeated rows are kept. ``keep`` names the columns carried along. The filter runs the
    spelling checks on the raw line; the projection then only converts.
    """
    return df.where(F.col(col).isNotNull() & is_time(col)).select(*keep, time_of_valid(col).alias(out))


def parse_times_strict(df: DataFrame, col: str = "value", out: str = "t", keep=("line_id",)) -> DataFrame:
    """Type a trusted log table: every line must parse, otherwise the whole query fails.

    The check is a filter, so it also runs where a query does not read the parsed column.
    """
    return df.where(parse_time_or_fail(col).isNotNull()).select(*keep, time_of_valid(col).alias(out))


def classify_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Add ``t`` (the parsed time or NULL) and ``outcome``: 'valid', 'rejected' or 'null'."""
    t = parse_time(col)
    return df.withColumn("t", t).withColumn(
        "outcome",
        F.when(F.col(col).isNull(), F.lit("null"))
        .when(F.col("t").isNull(), F.lit("rejected"))
        .otherwise(F.lit("valid")),
    )


def line_validation_by_file(lines: DataFrame, col: str = "value", by: str = "file_name") -> DataFrame:
    """Per file: all lines, lines that parse, non-NULL lines that do not, NULL lines."""
    t = parse_time(col)
    v = F.col(col)
    return lines.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(t).alias("n_valid"),
        F.count(F.when(v.isNotNull() & t.isNull(), F.lit(1))).alias("n_rejected"),
        F.count(F.when(v.isNull(), F.lit(1))).alias("n_null"),
    )
