"""Shards, offsets and group numbers."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logweave.operators.lookup import lookup_by_key
from logweave.operators.shards import (
    attach_offsets,
    count_by_shard,
    global_group_ids,
    shard_and_sort,
    shard_group_ids,
    shard_offsets,
)
from logweave.plans import grouping, sorting

TIES = [8, -3, 4, 5, 4, 0, 7, -3, 5, 4, 1]


def _times(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, t int")


def test_ties_fixture_offsets_and_ids(spark):
    times = _times(spark, TIES)
    offsets = sorted(map(tuple, shard_offsets(count_by_shard(times)).collect()))
    assert offsets == [(0, 1), (1, 6), (3, 11)]
    ids = {r.t: r.group_id for r in shard_group_ids(times).collect()}
    assert ids == {-3: 6, 0: 1, 1: 7, 4: 2, 5: 8, 7: 11, 8: 3}
    glob = {r.t: r.group_id for r in global_group_ids(times).collect()}
    assert glob == {-3: 1, 0: 2, 1: 3, 4: 4, 5: 5, 7: 6, 8: 7}
    assert shard_group_ids(times).count() == len(TIES)


def test_three_shards_follow_the_masked_formula(spark):
    ids = {r.t: r.shard for r in shard_group_ids(_times(spark, TIES), num_shards=3).collect()}
    assert ids[-3] == 2


def test_missing_offset_fails(spark):
    rows = spark.createDataFrame([(0, 1), (2, 5)], "shard int, t int")
    offsets = spark.createDataFrame([(0, 1)], "shard int, start_index long")
    with pytest.raises(PySparkException):
        attach_offsets(rows, offsets).collect()


def test_lookup_splits_hot_keys_without_changing_the_result(spark):
    # One key holds most rows, as a hot time does.
    values = [36000] * 500 + list(range(300))
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, k int")
    table = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n")).withColumn("v", F.col("k") * 2)
    got = lookup_by_key(rows, table, "k", "n", max_hot=4)
    want = rows.join(table, "k")
    assert got.exceptAll(want.select(got.columns)).count() == 0
    assert got.count() == len(values)


def test_shard_and_sort_positions(spark):
    got = sorted(map(tuple, shard_and_sort(_times(spark, TIES)).select("shard", "pos", "t").collect()))
    by_shard = {}
    for s, p, t in got:
        by_shard.setdefault(s, []).append((p, t))
    for s, rows in by_shard.items():
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        assert [t for _, t in rows] == sorted(t for _, t in rows)
    assert sum(len(v) for v in by_shard.values()) == len(TIES)


def test_sharded_job_writes_three_outputs(spark, tmp_path):
    # Made-up log lines for the test, one of them malformed.
    lines = spark.createDataFrame([(i, str(v)) for i, v in enumerate(TIES)] + [(99, "bad")], "line_id long, value string")
    out = str(tmp_path / "sharded")
    report = grouping.run_sharded_grouping_job(spark, lines, out)
    assert report.count() == len(TIES)
    offsets = "".join(open(os.path.join(out, "offsets", f)).read() for f in sorted(os.listdir(f"{out}/offsets")) if f.startswith("part-"))
    assert offsets == "shard-0\t1\nshard-1\t6\nshard-3\t11\n"
    for s in (0, 1, 3):
        folder = f"{out}/sorted/shard={s}"
        vals = [int(x) for f in sorted(os.listdir(folder)) if f.startswith("part-") for x in open(os.path.join(folder, f)).read().split()]
        assert vals == sorted(v for v in TIES if (v & 0x7FFFFFFF) % 4 == s)
    assert not os.path.exists(f"{out}/sorted/shard=2")
    report_lines = [
        line for f in sorted(os.listdir(f"{out}/report/shard=1")) if f.startswith("part-")
        for line in open(os.path.join(out, "report", "shard=1", f)).read().splitlines()
    ]
    assert report_lines == [
        "group 6 : at time -3 one log item recorded.",
        "group 6 : at time -3 one log item recorded.",
        "group 7 : at time 1 one log item recorded.",
        "group 8 : at time 5 one log item recorded.",
        "group 8 : at time 5 one log item recorded.",
    ]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_grouping_jobs_match_duckdb(spark, same_as_sql, request, which):
    tables = request.getfixturevalue(which)
    same_as_sql(grouping.sharded_grouping(spark, tables).select("line_id", "shard", "t", "group_id", "line"),
                grouping.SHARDED_GROUPING_SQL, tables)
    same_as_sql(grouping.global_grouping(spark, tables).select("line_id", "t", "group_id", "line"),
                grouping.GLOBAL_GROUPING_SQL, tables)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sorting_and_shards_match_duckdb(spark, same_as_sql, request, which):
    tables = request.getfixturevalue(which)
    same_as_sql(sorting.count_by_shard_table(spark, tables), grouping.COUNT_BY_SHARD_SQL, tables)
    same_as_sql(sorting.shard_offsets_table(spark, tables), grouping.SHARD_OFFSETS_SQL, tables)
    same_as_sql(sorting.shard_and_sort_times(spark, tables), grouping.SHARD_AND_SORT_SQL, tables)
    same_as_sql(sorting.sort_times_global(spark, tables), grouping.SORT_TIMES_GLOBAL_SQL, tables)


def test_order_check_finds_no_mismatch(spark, same_as_sql, sf001):
    same_as_sql(grouping.grouping_order_check(spark, sf001), grouping.GROUPING_ORDER_CHECK_SQL, sf001)


def test_order_check_counts_every_position(spark):
    from logweave.operators.ordering import compare_by_position

    a = spark.createDataFrame([(1,), (2,), (2,)], "v int")
    e = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v int")
    got = sorted(map(tuple, compare_by_position(a, e, "v", ["v"], ["v"]).collect()))
    assert got == [(3, 2, 3), (4, None, 4)]
