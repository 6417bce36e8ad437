"""Faults that only show on reruns, damaged reports and extreme inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from logweave.operators import sampling
from logweave.operators.parsing import parse_times_strict
from logweave.plans import grouping, sorting
from logweave.sources.text import scan_lines_in_order


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(i, str(i % 7)) for i in range(40)], "line_id long, value string")


def test_strict_parse_fails_whatever_is_selected(spark):
    bad = parse_times_strict(spark.createDataFrame([(1, "12"), (2, "x")], "line_id long, value string"))
    for query in (bad.count, bad.select("line_id").collect):
        with pytest.raises(PySparkException):
            query()


def test_part_files_read_by_number(spark, tmp_path):
    for part in (99999, 100000):
        (tmp_path / f"part-{part}-x.txt").write_text(f"{part}\n")
    assert [r.value for r in scan_lines_in_order(spark, str(tmp_path)).orderBy("line_order").collect()] == ["99999", "100000"]


def test_order_check_sees_a_lost_line(spark, lines, tmp_path):
    out = str(tmp_path / "report")
    report = grouping.run_global_grouping_job(spark, lines, out)
    report.where("line_id != 39").orderBy("t", "line_id").coalesce(1).select("line").write.mode("overwrite").text(out)
    found = grouping.check_report_order(spark, lines, out).first()
    assert (found.n_lines, found.n_expected) == (39, 40) and found.n_mismatch > 0


def test_reruns_leave_no_old_shard(spark, lines, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for table in (lines, lines.where("value = '4'")):
            sorting.run_shard_and_sort_job(spark, table, str(tmp_path / "a"))
            grouping.run_sharded_grouping_job(spark, table, str(tmp_path / "b"))
        for folder in ("a", "b/sorted", "b/report"):
            assert [p.name for p in (tmp_path / folder).glob("shard=*")] == ["shard=0"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


@pytest.mark.parametrize("k", [5, 3_000_000, 2**32 - 3])
def test_shares_of_the_widest_range(k):
    widths = np.full(4096, 1 << 20, np.int64)
    shares = sampling._shares(np.random.default_rng(1), widths, k)
    assert shares.sum() == k and (shares >= 0).all() and (shares <= widths).all()


def test_a_job_refuses_to_replace_its_input_with_or_without_scheme(spark, tmp_path):
    from logweave.sources.sinks import refuse_overwriting_input

    spark.range(3).write.parquet(str(tmp_path / "landing/lines"))
    lines = spark.read.parquet(str(tmp_path / "landing/lines"))
    for output in (f"{tmp_path}/landing", f"file:{tmp_path}/landing", f"file://{tmp_path}/landing/"):
        with pytest.raises(ValueError, match="overlaps"):
            refuse_overwriting_input(lines, output)
    refuse_overwriting_input(lines, f"{tmp_path}/landing2")
    refuse_overwriting_input(spark.range(3), f"{tmp_path}/landing")
