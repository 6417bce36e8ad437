"""Stored per-time counts of log files that batches write anew instead of appending to them.

Beside the counts (see logweave.operators.merge), the stored table keeps two more tables, each
with one folder per merge:

- ``arrivals``: the batches merged, with their file, their place in time and whether they
  replaced the file;
- ``held``: what each batch has brought, per file and time, cut into parts by file.

From these, a merge tells which counts a replaced file takes away, without the lines themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from logweave.operators.merge import DEFAULT_PARTS, committed, merge_counts, not_merged, stored_counts
from logweave.operators.parsing import parse_times_lenient
from logweave.operators.stable import materialize
from logweave.plans.expected_sql import PARSED_SQL, with_prelude

FILE_PARTS = 64

_ARRIVALS = "batch_id bigint, file_name string, written_ts timestamp, replaces boolean"
_HELD = "file_name string, written_ts timestamp, batch_id bigint, t int, n bigint, file_part int"


def _place() -> Column:
    return F.struct("written_ts", "batch_id")


def _last_rewrites(arrivals: DataFrame, name: str) -> DataFrame:
    """``file_name`` and, as ``name``, the place of the last batch that replaced the file."""
    return arrivals.where("replaces").groupBy("file_name").agg(F.max(_place()).alias(name))


def merge_rewrites(
    spark: SparkSession, state: str, lines: DataFrame, batches: DataFrame, replaces: bool = True,
    parts: int = DEFAULT_PARTS,
) -> DataFrame:
    """Merge the lines of ``batches`` into the per-time counts stored at ``state``.

    With ``replaces``, each batch writes its log file anew: the file's earlier lines no longer
    count, even if the batch itself has no lines. Otherwise it appends. Batches take effect in
    the order of ``written_ts``, ties by ``batch_id``, however they are spread over merges: a
    batch that arrives after a later one has replaced its file adds nothing. Only the new
    batches' lines are counted, and a batch merged before is skipped. Returns ``t, n``.
    """
    run = uuid.uuid4().hex
    fresh = materialize(
        not_merged(spark, state, batches, "batch_id")
        .select("batch_id", "file_name", "written_ts", F.lit(replaces).alias("replaces"))
        .distinct()
    )
    file_part = F.pmod(F.xxhash64("file_name"), F.lit(FILE_PARTS)).cast("int")
    brought = (
        parse_times_lenient(
            lines.join(fresh.select("batch_id", "written_ts"), "batch_id"),
            keep=("file_name", "written_ts", "batch_id"),
        )
        .groupBy("file_name", "written_ts", "batch_id", "t")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("file_part", file_part)
    )
    earlier, held = committed(spark, state, "arrivals", _ARRIVALS), committed(spark, state, "held", _HELD)
    fresh.write.parquet(f"{state}/arrivals/run={run}")
    brought.repartitionByRange("file_part", "file_name", "t").write.partitionBy("file_part").parquet(f"{state}/held/run={run}")
    brought = spark.read.schema(_HELD).parquet(f"{state}/held/run={run}")

    before = _last_rewrites(earlier, "before")
    after = _last_rewrites(earlier.unionByName(fresh), "after")
    counts_before = F.col("before").isNull() | (_place() >= F.col("before"))
    counts_after = F.col("after").isNull() | (_place() >= F.col("after"))
    added = brought.join(after, "file_name", "left").where(counts_after).select("t", "batch_id", "n")

    # Only the files replaced now can lose counts; their parts alone are read.
    replaced = _last_rewrites(fresh, "by").withColumn("file_part", file_part)
    touched = [row.file_part for row in replaced.select("file_part").distinct().collect()]
    lost = (
        held.where(F.col("file_part").isin(touched))
        .join(replaced.drop("file_part"), "file_name")
        .join(before, "file_name", "left")
        .join(after, "file_name")
        .where(counts_before & ~counts_after)
        .select("t", F.col("by.batch_id").alias("batch_id"), (-F.col("n")).alias("n"))
    )
    changes = added.unionByName(lost).groupBy("t", "batch_id").agg(F.sum("n").alias("n"))
    sources = fresh.select(F.col("batch_id").alias("source"))
    merge_counts(spark, state, changes, "t", "batch_id", parts=parts, sources=sources, run=run)
    return stored_counts(spark, state, IntegerType(), key="t")


# Batches written from 2026-03-01 on replace their file.
REWRITTEN_TIME_COUNTS_SQL = with_prelude(
    """SELECT t, count(*) AS n
FROM valid v JOIN log_batches b USING (batch_id)
WHERE NOT EXISTS (
  SELECT 1 FROM log_batches r
  WHERE r.file_name = v.file_name AND r.written_ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
    AND (r.written_ts, r.batch_id) > (b.written_ts, b.batch_id))
GROUP BY t""",
    PARSED_SQL,
)
