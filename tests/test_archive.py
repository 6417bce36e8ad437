"""The archive of log lines by day: deliveries in any order, repeated or stopped half-way."""

from __future__ import annotations

import os

import pytest

from logweave.plans.archive import add_to_archive, archived_days, read_archive

SINCE = "2026-03-01 00:00:00Z"


@pytest.fixture
def tables(spark, odd):
    return spark.read.parquet(f"{odd}/log_lines.parquet"), spark.read.parquet(f"{odd}/log_batches.parquet")


def report(spark, archive: str) -> list[tuple]:
    return sorted(map(tuple, archived_days(spark, archive, SINCE).collect()), key=str)


def test_deliveries_add_up(spark, tables, tmp_path):
    lines, batches = tables
    batches = batches.where("batch_id % 5 != 0")  # some lines have no day
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    add_to_archive(spark, once, lines, batches)
    for part in (lines.where("line_id % 3 = 0"), lines.where("line_id % 2 = 0"), lines, lines.limit(0)):
        add_to_archive(spark, twice, part, batches)
    assert report(spark, once) == report(spark, twice)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema)
    held = read_archive(spark, twice, schema).select(lines.columns)
    assert held.count() == lines.select("line_id").distinct().count()
    assert held.exceptAll(lines.distinct()).count() == 0


def test_only_days_that_gain_lines_get_files(spark, tmp_path):
    batches = spark.createDataFrame([(1, "2026-01-05 23:59:59Z"), (2, "2026-01-06 00:00:00Z")], "batch_id long, written_ts string")
    batches = batches.selectExpr("batch_id", "CAST(written_ts AS TIMESTAMP) AS written_ts")
    lines = spark.createDataFrame([(1, 1, "a"), (2, 2, None), (3, 9, "b")], "line_id long, batch_id long, value string")
    lines = lines.selectExpr("*", "TIMESTAMP '2026-03-01 00:00:00Z' AS ingest_ts")
    archive = str(tmp_path / "archive")
    files = lambda: {day: set(os.listdir(f"{archive}/{day}")) for day in os.listdir(archive) if day.startswith("day=")}
    add_to_archive(spark, archive, lines.where("line_id < 3"), batches)
    before = files()
    assert set(before) == {"day=2026-01-05", "day=2026-01-06"}
    add_to_archive(spark, archive, lines, batches)
    after = files()
    assert {day: after[day] for day in before} == before and len(after) == 3
    assert {(str(day), n, added) for day, n, added in report(spark, archive)} == {
        ("None", 1, 1), ("2026-01-05", 1, 1), ("2026-01-06", 1, 1)
    }
