"""Tokens and word counts."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logweave.operators.tokens import tokenize, top_counts, word_count
from logweave.plans import wordcount

SAMPLE = " a\tb\x0bc\x0cd\xa0e  A a,\r\nz "


def test_delimiters_are_exactly_five(spark):
    df = spark.createDataFrame([(1, SAMPLE)], "line_id long, value string")
    got = [(r.pos, r.word) for r in tokenize(df).orderBy("pos").collect()]
    assert got == [(1, "a"), (2, "b\x0bc"), (3, "d\xa0e"), (4, "A"), (5, "a,"), (6, "z")]


def test_blank_and_null_lines_give_nothing(spark):
    df = spark.createDataFrame([(1, ""), (2, " \t\r\n\f "), (3, None), (4, "　")], "line_id long, value string")
    got = [(r.line_id, r.word) for r in tokenize(df).collect()]
    assert got == [(4, "　")]


def test_word_count_is_case_and_punctuation_sensitive(spark):
    df = spark.createDataFrame([("Word word word,",), ("word",), (None,)], "value string")
    got = dict(map(tuple, word_count(df).collect()))
    assert got == {"Word": 1, "word": 2, "word,": 1}


def test_word_count_job_writes_unquoted_lines_and_refuses_existing_output(spark, tmp_path):
    src = tmp_path / "in"
    # Made-up prose for the test, with quotes that a CSV writer would escape.
    spark.createDataFrame([('"hi" "hi" there',), ("there",)], "value string").write.parquet(str(src))
    out = str(tmp_path / "out")
    got = wordcount.run_word_count_job(spark, str(src), out)
    assert sorted(map(tuple, got.collect())) == [('"hi"', 2), ("there", 2)]
    text = "".join(
        open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(os.listdir(out)) if f.startswith("part-")
    )
    assert text == '"hi"\t2\nthere\t2\n'
    with pytest.raises(PySparkException):
        wordcount.run_word_count_job(spark, str(src), out)


def test_word_count_job_reads_text_folders(spark, tmp_path):
    src = tmp_path / "txt"
    src.mkdir()
    (src / "a.txt").write_text("x y\r\nx\n", encoding="utf-8")
    got = wordcount.run_word_count_job(spark, str(src), str(tmp_path / "o"), input_format="text")
    assert sorted(map(tuple, got.collect())) == [("x", 2), ("y", 1)]


def test_top_counts_keeps_ties_at_the_boundary(spark):
    rows = [("a", 5), ("b", 4), ("c", 4), ("d", 3), ("e", 3), ("f", 1)]
    df = spark.createDataFrame(rows, "word string, n long")
    got = sorted(map(tuple, top_counts(df, top=4).collect()))
    assert got == [("a", 5, 1), ("b", 4, 2), ("c", 4, 2), ("d", 3, 4), ("e", 3, 4)]
    fewer = sorted(map(tuple, top_counts(df, top=100).collect()))
    assert len(fewer) == 6


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_word_counts_match_duckdb(spark, same_as_sql, request, which):
    tables = request.getfixturevalue(which)
    same_as_sql(wordcount.word_count_from_tables(spark, tables), wordcount.WORD_COUNT_SQL, tables)
    same_as_sql(wordcount.tokenize_prose(spark, tables), wordcount.TOKENIZE_SQL, tables)
    same_as_sql(wordcount.word_count_by_file(spark, tables), wordcount.WORD_COUNT_BY_FILE_SQL, tables)
    same_as_sql(wordcount.top_words(spark, tables), wordcount.TOP_WORDS_SQL, tables)


def test_document_word_count_matches_duckdb(spark, same_as_sql, sf001):
    same_as_sql(wordcount.document_word_count(spark, sf001), wordcount.DOCUMENT_WORD_COUNT_SQL, sf001)


def test_word_count_ignores_partitioning(spark, sf001):
    prose = spark.read.parquet(f"{sf001}/prose_lines.parquet")
    a = word_count(prose)
    b = word_count(prose.repartition(13, F.rand(7)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
