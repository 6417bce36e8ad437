"""The word index, whole and looked up."""

from __future__ import annotations

import pytest

from logweave.plans import word_index


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_index_matches_duckdb(spark, duck, request, which):
    tables = request.getfixturevalue(which)
    want = {(word, name): lines for word, name, lines in duck(tables).execute(word_index.WORD_INDEX_SQL).fetchall()}
    got = word_index.prose_index(spark, tables).collect()
    assert len(got) == len(want) and {(r.word, r.file_name): r.line_nos for r in got} == want


def test_one_word_is_read_from_its_part_only(spark, tmp_path):
    lines = spark.createDataFrame([("f", 1, "b a b"), ("f", 2, ""), ("f", 3, "a"), ("g", 1, "A\ta"), ("g", 2, None)], "file_name string, line_no long, value string")
    out = str(tmp_path / "index")
    word_index.write_index(lines, out, parts=4)
    found = word_index.look_up(spark, out, "a", parts=4)
    assert sorted(map(tuple, found.collect())) == [("f", [1, 3]), ("g", [1])]
    assert "PartitionFilters: [isnotnull(part" in found._jdf.queryExecution().toString()
    assert word_index.look_up(spark, out, "none", parts=4).count() == 0
