"""Count merges into a stored table: upsert, and exactly once per source."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from logweave.operators.merge import merge_counts, merged_sources, not_merged, stored_counts
from logweave.operators.tokens import word_count
from logweave.plans.batches import merge_batch_time_counts, merge_file_word_counts
from logweave.plans.timeline import LOG_TIMELINE_SQL

INCREMENTS = "t int, batch_id long, n long"


def _counts(spark, state):
    return dict(map(tuple, stored_counts(spark, state, IntegerType(), key="t").collect()))


def test_merged_time_counts_equal_full_counts_and_reruns_add_nothing(spark, same_as_sql, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    batches = spark.read.parquet(f"{sf001}/log_batches.parquet")
    state = str(tmp_path / "state")
    early = batches.where(F.col("written_ts") < F.lit("2026-03-01 00:00:00").cast("timestamp"))
    merge_batch_time_counts(spark, state, lines, early, parts=8)
    merge_batch_time_counts(spark, state, lines, batches, parts=8)
    merged = merge_batch_time_counts(spark, state, lines, batches, parts=8)  # a rerun
    sql = f"SELECT t, n FROM ({LOG_TIMELINE_SQL})"
    same_as_sql(merged.select("t", "n"), sql, sf001)


def test_sources_merged_before_are_ignored(spark, tmp_path):
    state = str(tmp_path / "s")
    inc = spark.createDataFrame([(1, 10, 2), (2, 10, 1), (1, 11, 5), (3, None, 4)], INCREMENTS)
    merge_counts(spark, state, inc.where("batch_id = 10"), "t", "batch_id", parts=4)
    merge_counts(spark, state, inc, "t", "batch_id", parts=2)
    assert _counts(spark, state) == {1: 7, 2: 1, 3: 4}
    assert {r.source for r in merged_sources(spark, state, LongType()).collect()} == {10, 11, None}
    assert not_merged(spark, state, inc, "batch_id").count() == 0


def test_late_lines_of_a_merged_batch_all_count(spark, tmp_path):
    state = str(tmp_path / "late")
    batches = spark.createDataFrame([(10,)], "batch_id long")
    first = spark.createDataFrame([("1", 10), ("2", 10)], "value string, batch_id long")
    late = spark.createDataFrame([(str(t), 10) for t in range(1, 41)], "value string, batch_id long")
    merge_batch_time_counts(spark, state, first, batches, parts=16)
    for _ in range(2):  # the second time is a rerun
        merge_batch_time_counts(spark, state, late, batches, delivery="late", parts=16)
    assert _counts(spark, state) == {t: 2 if t < 3 else 1 for t in range(1, 41)}


def test_a_merge_stopped_before_its_commit_leaves_the_table_readable(spark, tmp_path, monkeypatch):
    state = str(tmp_path / "stopped")
    merge_counts(spark, state, spark.createDataFrame([(1, 10, 2), (2, 10, 1)], INCREMENTS), "t", "batch_id")
    more = spark.createDataFrame([(1, 11, 5), (3, 11, 1)], INCREMENTS)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(type(more), "coalesce", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge_counts(spark, state, more, "t", "batch_id")
    assert _counts(spark, state) == {1: 2, 2: 1}
    merge_counts(spark, state, more, "t", "batch_id")
    assert _counts(spark, state) == {1: 7, 2: 1, 3: 1}


def test_file_word_merge_equals_word_count(spark, sf001, tmp_path):
    prose = spark.read.parquet(f"{sf001}/prose_lines.parquet")
    state = str(tmp_path / "words")
    merge_file_word_counts(spark, state, prose.where(F.col("file_name") < "texts/vol09/"), parts=8)
    merged: DataFrame = merge_file_word_counts(spark, state, prose, parts=8)
    want = word_count(prose)
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0
