"""Plan checks: the core jobs stay on the JVM and never rank raw rows in one task."""

from __future__ import annotations

import re

import pytest

from logweave.operators.parsing import parse_times_lenient
from logweave.operators.shards import global_group_ids, shard_group_ids
from logweave.operators.tokens import word_count
from logweave.plans.timeline import cumulative_report, timeline_report


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def times(spark, sf001):
    return parse_times_lenient(spark.read.parquet(f"{sf001}/log_lines.parquet"))


@pytest.mark.parametrize("build", [timeline_report, cumulative_report, global_group_ids, shard_group_ids])
def test_no_python_and_no_single_partition_over_raw_rows(times, build):
    df = build(times)
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    # Every window that is not partitioned ranks only the bucket table (one row per bucket).
    for m in re.finditer(r"Window \[[^\n]*\], \[\]", plan):
        assert "_bucket" in m.group(0) or "_part" in m.group(0) or "shard" in m.group(0)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    from logweave.operators.counting import count_by_time

    df = count_by_time(parse_times_lenient(spark.read.parquet(f"{sf001}/log_lines.parquet"), keep=()))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(value)]" in plan
    assert "ReadSchema: struct<value:string>" in plan
    # The spelling checks run once per row, in the filter; the projection only converts.
    project = [line for line in plan.splitlines() if "Project [" in line and " AS t#" in line]
    assert project and all("RLIKE" not in line for line in project)


def test_word_count_combines_map_side(spark, sf001):
    plan = _plan(word_count(spark.read.parquet(f"{sf001}/prose_lines.parquet")))
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan


def _table_queries():
    from logweave.plans import building_blocks as bb
    from logweave.plans import logs, monitoring, timeline, wordcount

    return [
        bb.word_counts, bb.time_counts, bb.time_index, bb.time_cumulative, bb.shard_ids,
        bb.global_ids, bb.rows_with_offsets, bb.sorted_times, bb.sampled_times, bb.group_lines,
        bb.report_times, logs.clean_times, logs.validation_by_file, logs.time_summary,
        logs.redelivered, logs.time_histogram_by_file, logs.running_distinct_times,
        logs.batch_ranges, logs.sample_lines, logs.approx_distinct_times, logs.approx_time_quantiles,
        timeline.event_minute_timeline, wordcount.tokenize_prose, wordcount.document_word_count,
        wordcount.word_count_by_file, wordcount.top_words, wordcount.approx_heavy_words,
        wordcount.approx_distinct_words, monitoring.late_lines_by_batch, monitoring.time_window_histogram,
    ]


@pytest.mark.parametrize("query", _table_queries(), ids=lambda q: q.__name__)
def test_table_queries_stay_on_the_jvm(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan
