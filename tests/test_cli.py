"""The command line runs the batch jobs on the active session."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from logweave.__main__ import main


def test_command_line_jobs(spark, odd, tmp_path, capsys):
    lines = f"{odd}/log_lines.parquet"
    assert main(["timeline", lines, str(tmp_path / "timeline")]) == 0
    assert main(["sharded-grouping", lines, str(tmp_path / "groups")]) == 0
    assert main(["word-count", f"{odd}/prose_lines.parquet", str(tmp_path / "words")]) == 0
    out = capsys.readouterr().out
    assert "timeline:" in out and "sharded-grouping:" in out and "word-count:" in out
    assert spark.read.text(str(tmp_path / "groups" / "offsets")).count() >= 1
    with pytest.raises(PySparkException):
        main(["word-count", f"{odd}/prose_lines.parquet", str(tmp_path / "words")])


def test_command_line_requires_a_seed_for_draws(tmp_path):
    with pytest.raises(SystemExit):
        main(["draw-batches", "batches.parquet", str(tmp_path / "out")])
