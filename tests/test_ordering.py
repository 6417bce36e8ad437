"""Positions, running distincts and the log-table summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.operators.ordering import number_rows, running_distinct
from logweave.plans import logs


def test_number_rows_matches_row_number(spark, sf001):
    times = logs.clean_times(spark, sf001)
    got = number_rows(times, ["t", "line_id"]).select("pos", "t")
    want = times.select(F.row_number().over(Window.orderBy("t", "line_id")).cast("bigint").alias("pos"), "t")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_number_rows_splits_a_hot_value(spark):
    # A third of the rows share one time; positions must still be 1..N without gaps.
    rows = [(i, 36000 if i % 3 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "line_id long, t int").repartition(7)
    got = number_rows(df, ["t", "line_id"]).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 3001))
    assert [r.t for r in got] == sorted(t for _, t in rows)


def test_running_distinct_brute_force(spark):
    rows = [
        (1, "f", 1, 5), (2, "f", 2, 5), (3, "f", 3, 6), (4, "f", 4, 5), (5, "f", 5, 7),
        (6, "g", 1, 7), (7, "g", 9, 7), (8, "g", 3, 8),
    ]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, t int")
    got = {r.line_id: r.n_distinct for r in running_distinct(df, "t", "file_name", "line_no", bucket_bits=1).collect()}
    want = {}
    for lid, f, no, _ in rows:
        seen = {t for (_, f2, no2, t) in rows if f2 == f and no2 <= no}
        want[lid] = len(seen)
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_log_summaries_match_duckdb(spark, same_as_sql, request, which):
    tables = request.getfixturevalue(which)
    same_as_sql(logs.running_distinct_times(spark, tables), logs.RUNNING_DISTINCT_SQL, tables)
    same_as_sql(logs.time_summary(spark, tables), logs.DISTINCT_TIME_COUNT_SQL, tables)
    same_as_sql(logs.redelivered(spark, tables), logs.REDELIVERED_LINES_SQL, tables)
    same_as_sql(logs.time_histogram_by_file(spark, tables), logs.TIME_HISTOGRAM_BY_FILE_SQL, tables)
    same_as_sql(logs.batch_ranges(spark, tables), logs.BATCH_RANGE_CHECK_SQL, tables)
    same_as_sql(logs.split_valid_and_quarantine(spark, tables), logs.SPLIT_QUARANTINE_SQL, tables)


def test_split_job_lands_every_line_once(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    for _ in range(2):  # a rerun replaces both tables
        logs.run_split_job(lines, clean, quarantine)
    c = spark.read.parquet(clean)
    q = spark.read.parquet(quarantine)
    ids = lines.select("line_id").distinct().count()
    assert c.count() + q.count() == ids
    assert c.select("line_id").intersect(q.select("line_id")).count() == 0
    assert c.exceptAll(logs.clean_times(spark, odd).distinct()).count() == 0


def test_empty_log_table_summary(spark):
    empty = spark.createDataFrame([], "line_id long, value string")
    from logweave.operators.counting import distinct_time_summary

    row = distinct_time_summary(empty).first()
    assert (row.n_rows, row.n_valid, row.n_distinct, row.min_t, row.max_t) == (0, 0, 0, None, None)
