"""Plain-text readers and sinks."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.errors import PySparkException

from logweave.sources.sinks import sink_key_value, sink_lines_append, sink_lines_overwrite, sink_sorted_shards
from logweave.sources.text import scan_key_value, scan_lines_in_order, scan_text_lines, scan_with_provenance


def _lines(folder):
    return sorted(
        line for f in sorted(os.listdir(folder)) if f.startswith("part-")
        for line in open(os.path.join(folder, f), encoding="utf-8").read().splitlines()
    )


def test_line_break_rules_and_skipped_files(spark, tmp_path):
    # Made-up log files for the test, with mixed line breaks, a byte-order mark and hidden files.
    d = tmp_path / "logs"
    (d / "host").mkdir(parents=True)
    (d / "host" / "a.log").write_bytes(b"1\r\n2\r3\n\n4")
    (d / "b.log").write_bytes("﻿5\n".encode("utf-8"))
    with gzip.open(d / "c.log.gz", "wb") as fh:
        fh.write(b"6\n")
    (d / "_skip.log").write_bytes(b"x\n")
    (d / ".hidden").write_bytes(b"y\n")
    (d / "empty.log").write_bytes(b"")
    got = sorted(r.value for r in scan_text_lines(spark, str(d)).collect())
    assert got == ["", "1", "2", "3", "4", "5", "6"]


def test_provenance_gives_relative_file_names(spark, tmp_path):
    d = tmp_path / "root"
    (d / "logs" / "h1").mkdir(parents=True)
    (d / "logs" / "h1" / "app-1.log").write_text("7\n8\r\n", encoding="utf-8")
    (d / "logs" / "app-2.log").write_text("9\n", encoding="utf-8")
    got = sorted((r.file_name, r.value) for r in scan_with_provenance(spark, str(d)).collect())
    assert got == [("logs/app-2.log", "9"), ("logs/h1/app-1.log", "7"), ("logs/h1/app-1.log", "8")]


def test_provenance_decodes_special_characters(spark, tmp_path):
    d = tmp_path / "with space"
    (d / "host a").mkdir(parents=True)
    (d / "host a" / "app+1 %.log").write_text("5\n", encoding="utf-8")
    got = [(r.file_name, r.value) for r in scan_with_provenance(spark, str(d)).collect()]
    assert got == [("host a/app+1 %.log", "5")]


def test_key_value_reads_either_spacing(spark, tmp_path):
    f = tmp_path / "kv"
    f.mkdir()
    (f / "part-0").write_text("shard-0\t  1\nshard-1\t6\n  shard-3   11\n", encoding="utf-8")
    got = sorted(map(tuple, scan_key_value(spark, str(f)).collect()))
    assert got == [("shard-0", 1), ("shard-1", 6), ("shard-3", 11)]
    (f / "part-1").write_text("shard-9\tnot-a-number\n", encoding="utf-8")
    with pytest.raises(PySparkException):
        scan_key_value(spark, str(f)).collect()


def test_key_value_sink_is_unquoted_ordered_and_refuses_existing(spark, tmp_path):
    df = spark.createDataFrame([('"hi"', 2), ("a", 1)], "k string, v long")
    out = str(tmp_path / "kv")
    sink_key_value(df, out, "k", "v")
    assert "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-")) == '"hi"\t2\na\t1\n'
    with pytest.raises(PySparkException):
        sink_key_value(df, out, "k", "v")


def test_overwrite_and_append_modes(spark, tmp_path):
    out = str(tmp_path / "lines")
    sink_lines_overwrite(spark.createDataFrame([(-1,), (-2,)], "t int"), out, "t")
    sink_lines_append(spark.createDataFrame([(3,)], "t int"), out, "t")
    assert _lines(out) == ["-1", "-2", "3"]
    sink_lines_overwrite(spark.createDataFrame([(5,)], "t int"), out, "t")
    assert _lines(out) == ["5"]


def test_sorted_shards_and_ordered_read_back(spark, tmp_path):
    rows = [(i % 3, (i * 7919) % 101, i) for i in range(300)]
    df = spark.createDataFrame(rows, "shard int, t int, id long")
    out = str(tmp_path / "shards")
    sink_sorted_shards(df, out, "t", tiebreak=["id"])
    for s in range(3):
        read = scan_lines_in_order(spark, f"{out}/shard={s}").orderBy("line_order").collect()
        values = [int(r.value) for r in read]
        assert values == sorted(t for sh, t, _ in rows if sh == s)


def test_replacing_jobs_refuse_an_output_holding_their_input(spark, tmp_path):
    from logweave.plans.timeline import run_log_timeline_job

    root = tmp_path / "shared"
    src = str(root / "in")
    spark.createDataFrame([("7",)], "value string").write.parquet(src)
    lines = spark.read.parquet(src)
    with pytest.raises(ValueError):
        run_log_timeline_job(spark, lines, str(root))
    assert spark.read.parquet(src).count() == 1
    run_log_timeline_job(spark, lines, str(tmp_path / "elsewhere"))
