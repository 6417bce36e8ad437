"""Timeline and cumulative reports, and the bucketed running totals behind them."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.operators.counting import count_by_time
from logweave.operators.prefix import ordered_prefix
from logweave.plans import timeline

TIES = [8, -3, 4, 5, 4, 0, 7, -3, 5, 4, 1]


def _times(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t int")


def test_golden_timeline_line(spark):
    got = timeline.timeline_report(_times(spark, [7, 7])).collect()
    assert [r.line for r in got] == ["0 : at time 7 2 item(s) recorded."]


def test_cumulative_example(spark):
    got = timeline.cumulative_report(_times(spark, [7, 7, 9])).orderBy("t").collect()
    assert [r.line for r in got] == ["2 :7", "3 :9"]


def test_ties_fixture(spark):
    got = timeline.timeline_report(_times(spark, TIES)).orderBy("t").collect()
    assert [(r.t, r.n, r.idx) for r in got] == [(-3, 2, 0), (0, 1, 1), (1, 1, 2), (4, 3, 3), (5, 2, 4), (7, 1, 5), (8, 1, 6)]
    cum = timeline.cumulative_report(_times(spark, TIES)).orderBy("t").collect()
    assert [r.cum for r in cum] == [2, 3, 4, 7, 9, 10, 11]


def test_extreme_times(spark):
    got = timeline.cumulative_report(_times(spark, [2147483647, -2147483648, 0])).orderBy("t").collect()
    assert [r.line for r in got] == ["1 :-2147483648", "2 :0", "3 :2147483647"]


@pytest.mark.parametrize("bits", [0, 4, 12, 31])
def test_bucketed_prefix_equals_plain_window(spark, sf001, bits):
    times = timeline.parse_times_lenient(spark.read.parquet(f"{sf001}/log_lines.parquet"), keep=())
    hist = count_by_time(times)
    got = ordered_prefix(
        hist, order=[F.col("t")], bucket=F.shiftright("t", bits), weight="n", rank_col="idx", running_col="cum"
    )
    w = Window.orderBy("t")
    want = hist.select(
        "t", "n",
        (F.row_number().over(w) - 1).cast("bigint").alias("idx"),
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("cum"),
    )
    got = got.select("t", "n", "idx", "cum")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_job_replaces_its_output_in_ascending_order(spark, sf001, tmp_path):
    out = str(tmp_path / "timeline")
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    first = timeline.run_log_timeline_job(spark, lines, out).count()
    again = timeline.run_log_timeline_job(spark, lines, out)
    assert again.count() == first
    read = spark.read.text(out).select(
        F.input_file_name().alias("f"), F.monotonically_increasing_id().alias("i"), "value"
    )
    ts = [int(r.value.split()[4]) for r in read.orderBy("f", "i").collect()]
    assert ts == sorted(ts) and len(ts) == first


def test_unparsable_lines_do_not_fail_the_job(spark, tmp_path):
    # Made-up log lines for the test: junk, NULL and a stack-trace-like line.
    lines = spark.createDataFrame(
        [("7",), ("x",), (None,), ("Exception in thread main\tat a.b(c.java:1)",), ("7",)], "value string"
    )
    got = timeline.run_log_timeline_job(spark, lines, str(tmp_path / "t")).collect()
    assert [r.line for r in got] == ["0 : at time 7 2 item(s) recorded."]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_match_duckdb(spark, same_as_sql, request, which):
    tables = request.getfixturevalue(which)
    same_as_sql(timeline.log_timeline(spark, tables), timeline.LOG_TIMELINE_SQL, tables)
    same_as_sql(timeline.log_cumulative(spark, tables), timeline.LOG_CUMULATIVE_SQL, tables)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_event_minutes_match_duckdb(spark, same_as_sql, request, which):
    tables = request.getfixturevalue(which)
    same_as_sql(timeline.event_minute_timeline(spark, tables), timeline.EVENT_MINUTE_TIMELINE_SQL, tables)


def test_event_minutes_round_down_before_the_anchor(spark):
    from logweave.functions.times import minutes_since

    df = spark.createDataFrame(
        [("2024-01-15 23:59:59.999999",), ("2024-01-16 00:00:00",), ("2024-01-16 00:01:59",)], "s string"
    ).select(F.col("s").cast("timestamp_ntz").alias("ts"))
    got = [r[0] for r in df.select(minutes_since("ts", "2024-01-16 00:00:00")).collect()]
    assert got == [-1, 0, 1]
