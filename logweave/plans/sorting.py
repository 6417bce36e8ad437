"""Sorted and sharded copies of the valid log times, and shard bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.ordering import number_rows
from logweave.operators.parsing import parse_times_lenient
from logweave.operators.shards import count_by_shard, shard_and_sort
from logweave.operators.stable import materialize
from logweave.plans.grouping import NUM_SHARDS, offset_table
from logweave.session import fresh_dir
from logweave.sources.sinks import refuse_overwriting_input, sink_key_value
from logweave.sources.tables import read_table


def _times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_times_lenient(read_table(spark, tables_dir, "log_lines"))


def run_sort_times_job(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Replace ``output`` with all valid times as text lines in one ascending order across
    ordered part files. Returns ``pos, t`` (1-based positions)."""
    refuse_overwriting_input(lines, output)
    numbered = number_rows(parse_times_lenient(lines), ["t", "line_id"])
    numbered.select(F.col("t").cast("string").alias("value")).write.mode("overwrite").text(output)
    return numbered.select("pos", "t")


def run_shard_and_sort_job(spark: SparkSession, lines: DataFrame, output: str, num_shards: int = NUM_SHARDS) -> DataFrame:
    """Replace ``output`` with one ascending folder per non-empty shard (``shard=<s>/``), one time
    per line. Returns ``shard, pos, t`` with pos the 1-based place within the shard."""
    refuse_overwriting_input(lines, output)
    placed = shard_and_sort(parse_times_lenient(lines), "t", num_shards)
    (
        placed.sortWithinPartitions("shard", "pos")
        .select("shard", F.col("t").cast("string").alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("shard")
        .text(output)
    )
    return placed.select("shard", "pos", "t")


def run_shard_offsets_job(spark: SparkSession, lines: DataFrame, output: str, num_shards: int = NUM_SHARDS) -> DataFrame:
    """Write the offset table (``shard-<s><TAB><start_index>`` per non-empty shard) to
    ``output``, replacing it. Returns ``shard, start_index``."""
    refuse_overwriting_input(lines, output)
    table = materialize(offset_table(parse_times_lenient(lines), num_shards))
    sink_key_value(table, output, "key", "start_index", mode="overwrite")
    return table.select("shard", "start_index")


def sort_times_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pos, t``: every valid time of ``log_lines`` in one ascending order, also written as text."""
    lines = read_table(spark, tables_dir, "log_lines")
    return run_sort_times_job(spark, lines, fresh_dir(spark, "sorted_times"))


def shard_and_sort_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``shard, pos, t``: valid times of ``log_lines`` sorted within four hash shards, also written."""
    lines = read_table(spark, tables_dir, "log_lines")
    return run_shard_and_sort_job(spark, lines, fresh_dir(spark, "sorted_shards"))


def shard_offsets_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``shard, start_index``: 1-based start of each non-empty shard, also written as text."""
    lines = read_table(spark, tables_dir, "log_lines")
    return run_shard_offsets_job(spark, lines, fresh_dir(spark, "shard_offsets"))


def count_by_shard_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``shard, n``: valid rows per non-empty shard of ``log_lines``."""
    return count_by_shard(_times(spark, tables_dir), "t", NUM_SHARDS)
