"""Jobs over append batches: drawing the times a batch writes, and merging counts by batch."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logweave.operators.merge import DEFAULT_PARTS, merge_counts, not_merged, stored_counts
from logweave.operators.parsing import parse_times_lenient
from logweave.operators.sampling import draw_batches
from logweave.operators.stable import materialize
from logweave.operators.tokens import words
from logweave.session import fresh_dir
from logweave.sources.tables import read_table
from logweave.sources.text import number_lines, split_order, written_order


def run_batch_draw_job(spark: SparkSession, batches: DataFrame, root: str, seed: int) -> DataFrame:
    """Draw each batch's k distinct times and append them to the batch's log file.

    Every run adds one folder ``<root>/<run>/`` whose ``file_name=<name>/`` folders hold the
    new lines of each log file; earlier runs stay untouched, and ``read_drawn_lines`` gives a
    file's whole content in write order. Within a
    run, batches are applied in ``written_ts`` order (then batch_id), each batch's times in
    draw order. Returns ``batch_id, t``.
    """
    if seed is None:
        raise ValueError("a seed is required")
    # Materialized once: the append and the returned rows then read the same draws.
    draws = materialize(draw_batches(batches, seed, carry=("file_name", "written_ts")))
    run = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    (
        draws.orderBy("file_name", "written_ts", "batch_id", "seq")
        .select("file_name", F.col("t").cast("string").alias("value"))
        .write.mode("append")
        .partitionBy("file_name")
        .text(f"{root.rstrip('/')}/run={run}")
    )
    return draws.select("batch_id", "t")


def batch_draws(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Batch draw job over ``log_batches``, appending below a fresh shared folder."""
    batches = read_table(spark, tables_dir, "log_batches")
    return run_batch_draw_job(spark, batches, fresh_dir(spark, "batch_draws"), seed)


def read_drawn_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of every log file below ``root``, all runs of the draw job together.

    ``file_name, value`` and ``line_order``, which sorts a file's lines as they were written.
    """
    lines = spark.read.schema("value string, run string, file_name string").text(root)
    return lines.select("file_name", "value", F.struct("run", written_order().alias("line")).alias("line_order"))


def numbered_drawn_lines(spark: SparkSession, root: str) -> DataFrame:
    """``file_name, line_no, value``: the log files below ``root``, each with its lines numbered
    from 1 in the order they were written, through all runs of the draw job."""
    lines = spark.read.schema("value string, run string, file_name string").text(root)
    named = lines.select(
        F.coalesce("file_name", F.lit("")).alias("file_name"), "value", F.struct("run", split_order().alias("at")).alias("split")
    )
    return number_lines(named).select("file_name", "line_no", "value")


def drawn_log_readback(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The log files that the batch draw job writes for ``log_batches``, read back in order."""
    root = fresh_dir(spark, "drawn_logs")
    run_batch_draw_job(spark, read_table(spark, tables_dir, "log_batches"), root, seed)
    return numbered_drawn_lines(spark, root)


def merge_batch_time_counts(
    spark: SparkSession, state: str, lines: DataFrame, batches: DataFrame, delivery: str = "",
    parts: int = DEFAULT_PARTS,
) -> DataFrame:
    """Upsert the per-time counts of the lines of ``batches`` into the stored table ``state``.

    A batch that is merged already is skipped before its lines are counted, so a rerun adds
    nothing. Lines that reach a batch after it was merged are a ``delivery`` of their own: pass
    them alone, under a name not used for the batch before. Returns the merged table ``t, n``.
    """
    source = F.concat_ws("/", F.col("batch_id").cast("string"), F.lit(delivery))
    named = batches.select("batch_id", source.alias("source")).distinct()
    fresh = lines.join(not_merged(spark, state, named, "source"), "batch_id")
    increments = (
        parse_times_lenient(fresh, keep=("source",))
        .groupBy("t", "source")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    merge_counts(spark, state, increments, key="t", source="source", parts=parts, sources=named)
    return stored_counts(spark, state, increments.schema["t"].dataType, key="t")


def merge_file_word_counts(
    spark: SparkSession, state: str, prose: DataFrame, parts: int = DEFAULT_PARTS
) -> DataFrame:
    """Upsert the word counts of the prose lines' files into the stored table ``state``.

    A file that is merged already is skipped before its words are counted. Returns the merged
    table ``word, n``.
    """
    fresh = not_merged(spark, state, prose, "file_name")
    increments = words(fresh, keep=("file_name",)).groupBy("word", "file_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    files = prose.select(F.col("file_name").alias("source"))
    merge_counts(spark, state, increments, key="word", source="file_name", parts=parts, sources=files)
    return stored_counts(spark, state, StringType(), key="word")
