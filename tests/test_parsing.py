"""Parsing log times: which spellings are times, and the strict and lenient modes."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logweave.functions.digits import ASCII_EQUIVALENTS, NON_ASCII_DIGITS
from logweave.functions.times import parse_time, shard_of
from logweave.operators.parsing import line_validation_by_file, parse_times_lenient, parse_times_strict
from logweave.plans import logs

# Made-up spellings for the test, valid and malformed, as they occur in raw log lines.
ACCEPTED = [
    ("20478", 20478),
    ("-20478", -20478),
    ("+7", 7),
    ("007", 7),
    ("00000000000000000007", 7),
    ("-0", 0),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("١٢", 12),  # Arabic-Indic digits
    ("１２", 12),  # full-width digits
    ("१२३", 123),  # Devanagari digits
    ("-٥", -5),
]
REJECTED = [
    " 7", "7 ", "7\t", "7\n", "7\r", "2147483648", "-2147483649", "", "-", "+", "abc",
    "7.0", "1e3", "0x1F", "1,000", "time=7", "1 2", "²", "1\U0001d7d0",
]


def test_digit_table_is_the_bmp_decimal_digits():
    assert len(NON_ASCII_DIGITS) == 360
    assert len(ASCII_EQUIVALENTS) == 360
    assert set(ASCII_EQUIVALENTS) == set("0123456789")


@pytest.mark.parametrize("text,expected", ACCEPTED)
def test_accepted_spellings(spark, text, expected):
    got = spark.createDataFrame([(text,)], "value string").select(parse_time("value")).first()[0]
    assert got == expected


def test_rejected_spellings(spark):
    df = spark.createDataFrame([(v,) for v in REJECTED] + [(None,)], "value string")
    assert [r[0] for r in df.select(parse_time("value")).collect()] == [None] * (len(REJECTED) + 1)


def test_lenient_keeps_repeats_and_drops_the_rest(spark):
    df = spark.createDataFrame(
        [(1, "7"), (1, "7"), (2, "x"), (3, None), (4, "-3")], "line_id long, value string"
    )
    got = sorted(map(tuple, parse_times_lenient(df).collect()))
    assert got == [(1, 7), (1, 7), (4, -3)]


def test_strict_fails_on_any_bad_line(spark):
    good = spark.createDataFrame([(1, "7"), (2, "+0008")], "line_id long, value string")
    assert sorted(map(tuple, parse_times_strict(good).collect())) == [(1, 7), (2, 8)]
    bad = spark.createDataFrame([(1, "7"), (2, "7.0")], "line_id long, value string")
    with pytest.raises(PySparkException):
        parse_times_strict(bad).collect()
    null = spark.createDataFrame([(1, "7"), (2, None)], "line_id long, value string")
    with pytest.raises(PySparkException):
        parse_times_strict(null).collect()


def test_strict_job_writes_nothing_on_failure(spark, tmp_path):
    bad = spark.createDataFrame([(1, "7"), (2, "oops")], "line_id long, value string")
    out = str(tmp_path / "strict")
    with pytest.raises(PySparkException):
        parse_times_strict(bad).write.parquet(out)
    assert not (tmp_path / "strict" / "_SUCCESS").exists()
    assert not list((tmp_path / "strict").glob("*.parquet")) if (tmp_path / "strict").exists() else True


def test_shard_formula_for_negative_times(spark):
    df = spark.createDataFrame([(-3,), (0,), (7,), (-2147483648,), (2147483647,)], "t int")
    got = [r[0] for r in df.select(shard_of("t", 4)).collect()]
    assert got == [((-3) & 0x7FFFFFFF) % 4, 0, 3, 0, 2147483647 % 4]
    three = [r[0] for r in df.select(shard_of("t", 3)).collect()]
    assert three[0] == ((-3) & 0x7FFFFFFF) % 3 == 2


def test_validation_counts_add_up(spark, odd):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    per_file = line_validation_by_file(lines)
    bad = per_file.where(F.col("n_rows") != F.col("n_valid") + F.col("n_rejected") + F.col("n_null"))
    assert bad.count() == 0
    assert per_file.agg(F.sum("n_rows")).first()[0] == lines.count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lenient_matches_duckdb(spark, same_as_sql, request, which):
    tables = request.getfixturevalue(which)
    same_as_sql(logs.clean_times(spark, tables), logs.PARSE_TIMES_LENIENT_SQL, tables)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validation_matches_duckdb(spark, same_as_sql, request, which):
    tables = request.getfixturevalue(which)
    same_as_sql(logs.validation_by_file(spark, tables), logs.LINE_VALIDATION_BY_FILE_SQL, tables)
