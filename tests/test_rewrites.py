"""Stored counts of files that batches write anew: signed changes, order and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.plans.batches import merge_batch_time_counts
from logweave.plans.rewrites import REWRITTEN_TIME_COUNTS_SQL, merge_rewrites


def test_rewrites_match_duckdb_in_any_order(spark, same_as_sql, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    batches = spark.read.parquet(f"{odd}/log_batches.parquet")
    early = F.col("written_ts") < F.lit("2026-03-01 00:00:00").cast("timestamp")
    state = str(tmp_path / "state")
    merge_rewrites(spark, state, lines, batches.where(early), replaces=False)
    merge_rewrites(spark, state, lines, batches.where(~early & (F.col("batch_id") % 2 == 1)))
    merged = merge_rewrites(spark, state, lines, batches.where(~early))
    same_as_sql(merged, REWRITTEN_TIME_COUNTS_SQL, odd)


@pytest.fixture
def small(spark):
    # Made-up batches: 1 and 2 append to file a, 3 replaces it without any line, 4 replaces it again.
    batches = spark.createDataFrame(
        [(i, "a", f"2026-01-0{i} 00:00:00") for i in range(1, 5)], "batch_id long, file_name string, written_ts string"
    ).withColumn("written_ts", F.col("written_ts").cast("timestamp"))
    lines = spark.createDataFrame(
        [("a", 1, "7"), ("a", 2, "7"), ("a", 2, "8"), ("a", 4, "8"), ("a", 4, "x")],
        "file_name string, batch_id long, value string",
    )
    return lines, batches


def test_a_replacing_batch_without_lines_empties_its_file(spark, small, tmp_path):
    lines, batches = small
    state = str(tmp_path / "s")
    counts = lambda df: dict(map(tuple, df.collect()))
    assert counts(merge_rewrites(spark, state, lines, batches.where("batch_id < 3"), replaces=False)) == {7: 2, 8: 1}
    assert counts(merge_rewrites(spark, state, lines, batches.where("batch_id = 3"))) == {}
    assert counts(merge_rewrites(spark, state, lines, batches)) == {8: 1}
    assert counts(merge_rewrites(spark, state, lines, batches)) == {8: 1}


def test_a_stop_before_the_commit_changes_nothing(spark, small, tmp_path, monkeypatch):
    lines, batches = small
    state = str(tmp_path / "s")
    merge_rewrites(spark, state, lines, batches.where("batch_id < 3"), replaces=False)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(type(lines), "coalesce", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge_rewrites(spark, state, lines, batches)
    assert dict(map(tuple, merge_rewrites(spark, state, lines, batches).collect())) == {8: 1}


def test_a_batch_without_valid_times_is_merged_all_the_same(spark, tmp_path):
    batches = spark.createDataFrame([(10,)], "batch_id long")
    table = lambda *values: spark.createDataFrame([(v, 10) for v in values], "value string, batch_id long")
    state = str(tmp_path / "s")
    merge_batch_time_counts(spark, state, table("x"), batches)
    merge_batch_time_counts(spark, state, table("5"), batches, delivery="late")
    merged = merge_batch_time_counts(spark, state, table("x", "5"), batches)
    assert list(map(tuple, merged.collect())) == [(5, 1)]
