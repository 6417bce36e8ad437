"""Plain-text readers.

Lines end at a line feed, a carriage return, or both together; the break is not part of the
row. Files and folders whose names start with ``_`` or ``.`` are skipped, compressed files are
decompressed by extension, and a leading UTF-8 byte-order mark is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.stable import materialize


def scan_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of every file below ``path``: ``value STRING``."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select("value")
    )


def scan_with_provenance(spark: SparkSession, path: str) -> DataFrame:
    """Lines tagged with their file: ``file_name`` (path relative to ``path``), ``value``.

    Also keeps ``file_path`` (full URI), ``split_start`` and ``split_length`` (offset and bytes
    of the split a line was read from) for callers that track splits.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path)
    full = F.col("_metadata.file_path")
    # file_path is a URI: decode percent escapes, keeping a literal plus sign a plus sign.
    decoded = F.url_decode(F.replace(full, F.lit("+"), F.lit("%2B")))
    return df.select(
        F.regexp_replace(decoded, r"^.*?" + _folder_marker(path), "").alias("file_name"),
        "value",
        full.alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_length"),
    )


def _folder_marker(path: str) -> str:
    """Regex matching the folder part of a file URI up to and including its trailing slash."""
    import re

    tail = path.rstrip("/")
    if "://" in tail:
        tail = tail.split("://", 1)[1]
    if tail.startswith("file:"):
        tail = tail[len("file:"):]
    return re.escape(tail) + "/"


def written_order() -> Column:
    """Where a line stands in a folder of ordered part files, as a struct that sorts.

    Part number first (part names are padded to five digits only, so they do not sort by name),
    then file name, byte offset of the split inside the file and the row's place within its
    read task. A file split across tasks keeps its order because splits are ordered by offset.
    """
    return F.struct(*_split_fields(), F.monotonically_increasing_id().alias("row"))


def split_order() -> Column:
    """As written_order, but for the split that a line was read from."""
    return F.struct(*_split_fields())


def _split_fields() -> list[Column]:
    return [
        F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long").alias("part"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
    ]


def scan_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder written in order, with ``line_order``, which sorts them that way."""
    return spark.read.text(path).select("value", written_order().alias("line_order"))


def number_lines(lines: DataFrame, file: str = "file_name") -> DataFrame:
    """``line_id, <file>, line_no, value``: text lines numbered from 1, without gaps, per file.

    ``lines`` comes straight from a scan, with ``file``, ``value`` and ``split``, which sorts
    the splits of a file. A scan reads each split in one go. So a line's number is its place
    within its split plus the lines of the file's earlier splits, and a file of any length is
    numbered by as many tasks as it has splits. ``line_id`` is unique, not dense.
    """
    fixed = materialize(lines.select(F.monotonically_increasing_id().alias("line_id"), file, "value", "split"))
    sizes = fixed.groupBy(file, "split").agg(F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(file).orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    number = (F.col("_before") + F.col("line_id") - F.col("_first") + 1).cast("bigint")
    return fixed.join(starts, [file, "split"]).select("line_id", file, number.alias("line_no"), "value")


def scan_log_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a folder of log files, as in a table of raw lines (see number_lines)."""
    return number_lines(scan_with_provenance(spark, path).withColumnRenamed("split_start", "split"))


def scan_key_value(spark: SparkSession, path: str) -> DataFrame:
    """A small white-space separated table of names and integers: ``key STRING, n BIGINT``.

    Each line is split at runs of white space; the first field is the key and the second an
    integer. A line whose second field is not an integer fails the read.
    """
    fields = F.split(F.trim(F.col("value")), r"\s+")
    second = F.get(fields, 1)
    return (
        scan_text_lines(spark, path)
        .where(F.trim(F.col("value")) != "")
        .select(
            F.get(fields, 0).alias("key"),
            F.coalesce(
                second.try_cast("bigint"),
                F.raise_error(F.concat(F.lit("not a key and integer: "), F.col("value"))),
            ).cast("bigint").alias("n"),
        )
    )
