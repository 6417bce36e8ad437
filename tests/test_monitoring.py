"""Late deliveries per batch and the windowed time histogram."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.plans import monitoring


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_monitoring_matches_duckdb(spark, same_as_sql, request, which):
    tables = request.getfixturevalue(which)
    same_as_sql(monitoring.late_lines_by_batch(spark, tables), monitoring.LATE_LINES_BY_BATCH_SQL, tables)
    same_as_sql(monitoring.time_window_histogram(spark, tables), monitoring.TIME_WINDOW_HISTOGRAM_SQL, tables)
    same_as_sql(monitoring.log_bursts(spark, tables), monitoring.LOG_BURSTS_SQL, tables)
    same_as_sql(monitoring.batch_range_hits(spark, tables), monitoring.BATCH_RANGE_HITS_SQL, tables)


def test_late_lines_small_case(spark):
    # Made-up batches and ingest times for the test.
    batches = spark.createDataFrame(
        [(1, "2026-01-01 00:00:00"), (2, "2026-01-02 00:00:00")], "batch_id long, written_ts string"
    ).withColumn("written_ts", F.col("written_ts").cast("timestamp"))
    lines = spark.createDataFrame(
        [(1, "2026-01-01 00:00:01"), (1, "2026-01-01 01:00:00.5"), (1, "2026-01-01 00:59:59")],
        "batch_id long, ingest_ts string",
    ).withColumn("ingest_ts", F.col("ingest_ts").cast("timestamp"))
    got = sorted(map(tuple, monitoring.late_lines(lines, batches).collect()))
    assert got == [(1, 3, 1, 3600500), (2, 0, 0, None)]


def test_windows_round_down_for_negative_times(spark):
    times = spark.createDataFrame([(-1,), (0,), (3599,), (3600,), (-2147483648,)], "t int")
    got = sorted(map(tuple, monitoring.window_counts(times).collect()))
    assert got == [(-2147486400, 1), (-3600, 1), (0, 2), (3600, 1)]


LOWEST, HIGHEST = -(2**31), 2**31 - 1


def test_bursts_at_the_ends_of_the_range(spark):
    times = spark.createDataFrame([(t,) for t in (LOWEST, HIGHEST, 0, 60, 60, 121, HIGHEST - 60)], "t int")
    got = sorted(map(tuple, monitoring.bursts(times).collect()))
    assert got == [(1, LOWEST, LOWEST, 1), (2, 0, 60, 3), (3, 121, 121, 1), (4, HIGHEST - 60, HIGHEST, 2)]
    assert [r.n for r in monitoring.bursts(times, gap=0).orderBy("burst_id").collect()] == [1, 1, 2, 1, 1, 1]


def test_range_hits_of_odd_ranges(spark):
    times = spark.createDataFrame([(t,) for t in (3, 5, 5, 9, LOWEST, HIGHEST)], "t int")
    ranges = [(1, 4, 9), (2, LOWEST, HIGHEST), (3, 6, 8), (4, 9, 3), (5, LOWEST, LOWEST), (6, 5, 5), (7, 4, 9)]
    batches = spark.createDataFrame(ranges, "batch_id long, range_lo int, range_hi int")
    got = sorted(map(tuple, monitoring.range_hits(times, batches).collect()))
    assert got == [(1, 3, 2), (2, 6, 5), (3, 0, 0), (4, 0, 0), (5, 1, 1), (6, 2, 1), (7, 3, 2)]
