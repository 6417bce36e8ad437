"""Plain-text sinks.

Text is written unquoted and unescaped, one row per line. Order matters to readers of these
reports, so every ordered sink sorts globally (a parallel range sort) and relies on part files
being numbered in partition order: reading the part files by number gives the rows in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with scheme and host, as the cluster's default file system completes it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return found.makeQualified(system.getUri(), system.getWorkingDirectory()).toString().rstrip("/") + "/"


def refuse_overwriting_input(source: DataFrame, output: str) -> None:
    """Fail before a replacing write whose output folder holds files ``source`` reads.

    Replacing such a folder would delete the job's own input. ``source`` should be the frame
    read from storage (checkpointed frames have no input files). Only the
    folders named in the reads are compared, whatever the number of files in them.
    """
    spark = source.sparkSession
    out = _qualified(spark, output)
    for folder in _input_folders(source):
        read = _qualified(spark, folder)
        if read.startswith(out) or out.startswith(read):
            raise ValueError(f"output folder {output} overlaps the input {folder}")


def _input_folders(source: DataFrame) -> list[str]:
    """The root paths of the file tables that ``source`` reads."""
    leaves = source._jdf.queryExecution().analyzed().collectLeaves()
    folders = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots = leaf.relation().location().rootPaths()
            folders += [roots.apply(k).toString() for k in range(roots.size())]
    return folders


def sink_key_value(df: DataFrame, path: str, key: str, value: str, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines in key order. By default refuse an existing folder."""
    (
        df.select(key, value)
        .orderBy(key)
        .select(F.concat_ws("\t", _c(key).cast("string"), _c(value).cast("string")).alias("value"))
        .write.mode(mode)
        .text(path)
    )


def sink_ordered_lines(df: DataFrame, path: str, line: str, order: list, mode: str = "overwrite") -> None:
    """Write column ``line`` in the order of ``order`` across ordered part files.

    ``order`` should break ties between rows that differ, so that the range sort can split a
    hot value across tasks.
    """
    df.orderBy(*order).select(_c(line).alias("value")).write.mode(mode).text(path)


def sink_lines_overwrite(df: DataFrame, path: str, col: str) -> None:
    """Replace the folder ``path`` with one line per row of ``col``."""
    df.select(_c(col).cast("string").alias("value")).write.mode("overwrite").text(path)


def sink_lines_append(df: DataFrame, path: str, col: str) -> None:
    """Add one line per row of ``col`` to the text dataset ``path``, keeping what is there."""
    df.select(_c(col).cast("string").alias("value")).write.mode("append").text(path)


def sink_sorted_shards(
    df: DataFrame, path: str, col: str, shard: str = "shard", tiebreak: list | None = None,
    mode: str = "overwrite",
) -> None:
    """One ascending folder of part files per non-empty shard, ``<path>/shard=<s>/``.

    Rows are range-sorted by (shard, col, tiebreak...), so a shard is written by as many tasks
    as its size needs and its part files concatenate in ascending order.
    """
    order = [shard, col] + list(tiebreak or [])
    (
        df.orderBy(*order)
        .select(shard, _c(col).cast("string").alias("value"))
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(shard)
        .text(path)
    )
