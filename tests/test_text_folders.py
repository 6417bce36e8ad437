"""Folders of text as input: numbered lines, and all log reports without ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.plans import text_reports
from logweave.plans.batches import draw_batches, drawn_log_readback, numbered_drawn_lines, run_batch_draw_job
from logweave.sources.text import scan_log_files


@pytest.fixture
def folder(tmp_path):
    # Made-up logs: one is read in many splits, one is empty.
    (tmp_path / "in/logs").mkdir(parents=True)
    (tmp_path / "in/logs/big.log").write_text("".join(f"{i % 7}\n" for i in range(5000)))
    (tmp_path / "in/small.log").write_bytes(b"3\r\nx\n\n3")
    (tmp_path / "in/none.log").write_text("")
    return str(tmp_path / "in")


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_of_split_files_are_numbered_in_order(spark, folder, small_splits):
    rows = scan_log_files(spark, folder).collect()
    assert len({r.line_id for r in rows}) == len(rows) == 5004
    by_file = {name: sorted((r.line_no, r.value) for r in rows if r.file_name == name) for name in ("logs/big.log", "small.log")}
    assert by_file["logs/big.log"] == [(i + 1, str(i % 7)) for i in range(5000)]
    assert by_file["small.log"] == [(1, "3"), (2, "x"), (3, ""), (4, "3")]


@pytest.mark.parametrize("rows_per_task", [37, 100, 1 << 22])
def test_reports_of_a_folder(spark, folder, tmp_path, rows_per_task):
    out = str(tmp_path / "out")
    got = sorted(map(tuple, text_reports.run_text_reports(spark, folder, out, rows_per_task).collect()))
    times = sorted([i % 7 for i in range(5000)] + [3, 3])
    assert got == [(i, t, t + 1, f"group {t + 1} : at time {t} one log item recorded.") for i, t in enumerate(times, 1)]
    written = lambda name: [line for part in sorted((tmp_path / "out" / name).glob("part-*")) for line in part.read_text().splitlines()]
    assert written("groups") == [row[3] for row in got]
    assert written("timeline") == [f"{t} : at time {t} {times.count(t)} item(s) recorded." for t in range(7)]
    assert written("cumulative") == [f"{sum(u <= t for u in times)} :{t}" for t in range(7)]


def test_a_folder_without_times_gives_empty_reports(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.log").write_text("x\n")
    assert text_reports.run_text_reports(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 0


def test_drawn_files_read_back_in_write_order_over_two_runs(spark, odd, tmp_path, small_splits):
    batches = spark.read.parquet(f"{odd}/log_batches.parquet")
    root = str(tmp_path / "drawn")
    for early in (True, False):
        when = F.col("written_ts") < F.lit("2026-03-01 00:00:00").cast("timestamp")
        run_batch_draw_job(spark, batches.where(when if early else ~when), root, seed=5)
    lines = numbered_drawn_lines(spark, root).toPandas().sort_values("line_no").groupby("file_name")
    drawn = draw_batches(batches, 5).toPandas().groupby("batch_id")["t"].apply(sorted).to_dict()
    wanted = batches.toPandas().sort_values(["written_ts", "batch_id"]).groupby("file_name")
    assert set(lines.groups) == set(wanted.groups)
    for name, of_file in wanted:
        got = lines.get_group(name)
        assert list(got["line_no"]) == list(range(1, of_file["k"].sum() + 1))
        values, at = [int(v) for v in got["value"]], 0
        for batch, k in zip(of_file["batch_id"], of_file["k"]):
            assert sorted(values[at : at + k]) == drawn.get(batch, [])
            at += k


def test_readback_gives_the_same_lines_for_the_same_seed(spark, sf001):
    first, again = (drawn_log_readback(spark, sf001, seed=3) for _ in range(2))
    assert first.exceptAll(again).count() == 0 and first.count() == again.count()
