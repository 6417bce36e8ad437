"""Merged logs, kinds of messages and unusual stretches of application logs."""

from __future__ import annotations

import random

import pytest

from logweave.plans import messages
from logweave.sources.text import scan_lines_in_order

SCHEMA = "line_id long, file_name string, line_no long, value string"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_message_jobs_match_duckdb(spark, same_as_sql, request, which):
    tables = request.getfixturevalue(which)
    same_as_sql(messages.merged_log(spark, tables), messages.MERGED_LOG_SQL, tables)
    same_as_sql(messages.message_kinds(spark, tables), messages.MESSAGE_PATTERNS_SQL, tables)


def test_merged_log_is_written_in_order_and_replaced(spark, tmp_path):
    lines = spark.createDataFrame(
        [(1, "a", 1, "5 x"), (2, "a", 2, "y"), (3, "a", 3, "3 z"), (4, "b", 1, "4 w"), (4, "b", 1, "4 w"), (5, "c", 9, None)], SCHEMA
    ).repartition(3)
    out = str(tmp_path / "merged")
    for _ in range(2):
        merged = messages.run_merged_log_job(lines, out)
        assert [(r.pos, r.t, r.value) for r in merged.orderBy("pos").collect()] == [
            (1, None, None), (2, 3, "3 z"), (3, 4, "4 w"), (4, 5, "5 x"), (5, 5, "y")
        ]
        read = scan_lines_in_order(spark, out).orderBy("line_order").collect()
        assert [r.value for r in read] == ["", "3 z", "4 w", "5 x", "y"]


def test_errors_count_only_when_they_follow_soon(spark):
    # Made-up messages around two errors, one at the last 32-bit time.
    rows = [("a", "-1 m"), ("a", "0 m"), ("a", "59 m"), ("a", "60 m"), ("a", "60 ERROR 7"), ("b", "30 m"), ("a", "2147483587 m"), ("a", "2147483647 ERROR 12")]
    lines = spark.createDataFrame([(i, f, i, v) for i, (f, v) in enumerate(rows)], SCHEMA)
    got = {r.pattern: tuple(r)[1:] for r in messages.message_patterns(lines).collect()}
    assert got == {"m": (6, -1, 2147483587, 3), "ERROR #": (2, 60, 2147483647, 0)}


def test_planted_stretches_are_found_and_a_steady_log_is_not(spark):
    # Made-up logs: one message in 20 time units, an error in 40 messages; file b has a busy hour,
    # a silence and a row of errors. File c has lost the lines that b never had.
    draw, rows = random.Random(8), []
    for name in "abc":
        for t in range(0, 120_000, 20):
            if name != "a" and 60_000 <= t < 66_000:
                rows += [(None, "")] * (name == "c")
                continue
            fails = draw.random() < 1 / 40 or name == "b" and 90_000 <= t < 91_200
            again = 5 if name == "b" and 30_000 <= t < 31_800 else 1
            rows += [(name, f"{t} {'ERROR' if fails else 'INFO'} x")] * again
    lines = spark.createDataFrame([(i, f, i, v) for i, (f, v) in enumerate(rows) if f], SCHEMA)
    got = {(r.file_name, r.kind, r.t_first, r.t_last) for r in messages.log_anomalies(lines).collect()}
    assert got == {("b", "busy", 30_000, 31_799), ("b", "quiet", 60_000, 65_999), ("b", "errors", 90_000, 91_199)}


def test_no_lines_give_no_rows(spark):
    none = spark.createDataFrame([(1, "a", 1, "no time"), (2, "a", 2, None)], SCHEMA)
    assert messages.message_patterns(none).count() == messages.log_anomalies(none).count() == 0
    assert messages.merge_logs(none.limit(0)).count() == 0
