"""Records of several lines and lost line numbers, also across borders of line ranges."""

from __future__ import annotations

import pytest

from logweave.plans import shipped


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shipped_logs_match_duckdb(spark, same_as_sql, request, which):
    tables = request.getfixturevalue(which)
    same_as_sql(shipped.log_records(spark, tables), shipped.LOG_RECORD_SQL, tables)
    same_as_sql(shipped.file_line_gaps(spark, tables), shipped.FILE_LINE_GAPS_SQL, tables)


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up lines: a trace of ten lines, a copy of a line, a lost line and a NULL.
    rows = [(i, "a", i, text) for i, text in enumerate(["tail", "5 start", *["\tat x"] * 9, "7", "", None], 1)]
    rows += [(2, "a", 2, "5 start"), (20, "a", 16, "lost head"), (21, "a", 17, "8 "), (30, "b", 4, "+9 x")]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string")


@pytest.mark.parametrize("bits", [0, 1, 2, 16])
def test_records_do_not_depend_on_the_ranges(lines, bits):
    got = sorted(tuple(r) for r in shipped.assemble_records(lines, bits).select("file_name", "line_no", "n_lines", "value").collect())
    assert got == [
        ("a", 1, 1, "tail"), ("a", 2, 10, "\n".join(["5 start", *["\tat x"] * 9])), ("a", 12, 3, "7\n\n"),
        ("a", 16, 1, "lost head"), ("a", 17, 1, "8 "), ("b", 4, 1, "+9 x"),
    ]
    times = {(r.file_name, r.line_no): r.t for r in shipped.assemble_records(lines, bits).collect()}
    assert [times[k] for k in sorted(times)] == [None, 5, 7, None, 8, 9]


@pytest.mark.parametrize("bits", [0, 2, 16])
def test_gaps_do_not_depend_on_the_ranges(lines, bits):
    got = sorted(tuple(r) for r in shipped.line_gaps(lines, bits).collect())
    assert got == [("a", 15, 15, 1), ("b", 1, 3, 3)]


def test_no_lines_give_no_rows(lines):
    assert shipped.assemble_records(lines.limit(0)).count() == shipped.line_gaps(lines.limit(0)).count() == 0
