"""An index that tells for every word in which files and on which lines it stands.

The stored index is cut into folders by a hash of the word (``<index>/part=<p>/``) and sorted by
word within them, so looking up one word reads a small piece of one folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.tokens import words
from logweave.session import fresh_dir
from logweave.sources.sinks import refuse_overwriting_input
from logweave.sources.tables import read_table

# Folders of an index; choose about one per gigabyte of text.
INDEX_PARTS = 16

_SCHEMA = "word string, file_name string, line_nos array<bigint>, part int"


def _part(word: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(parts)).cast("int")


def index_words(lines: DataFrame) -> DataFrame:
    """``word, file_name, line_nos``: the lines of each file that hold a word, ascending, each once."""
    found = words(lines, keep=("file_name", "line_no"))
    return found.groupBy("word", "file_name").agg(F.array_sort(F.collect_set("line_no")).alias("line_nos"))


def write_index(lines: DataFrame, output: str, parts: int = INDEX_PARTS) -> DataFrame:
    """Replace ``output`` with the index of ``lines`` and return it as read back."""
    refuse_overwriting_input(lines, output)
    (
        index_words(lines)
        .withColumn("part", _part(F.col("word"), parts))
        # Several tasks write a large part; each holds its own range of words.
        .repartitionByRange("part", "word", "file_name")
        .sortWithinPartitions("part", "word", "file_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("part")
        .parquet(output)
    )
    return lines.sparkSession.read.schema(_SCHEMA).parquet(output).drop("part")


def look_up(spark: SparkSession, index: str, word: str, parts: int = INDEX_PARTS) -> DataFrame:
    """``file_name, line_nos`` of one word; ``parts`` as the index was written with."""
    held = spark.read.schema(_SCHEMA).parquet(index)
    return held.where((F.col("part") == _part(F.lit(word), parts)) & (F.col("word") == word)).select("file_name", "line_nos")


def prose_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word index of ``prose_lines``, written below a fresh shared folder."""
    return write_index(read_table(spark, tables_dir, "prose_lines"), fresh_dir(spark, "word_index"))


WORD_INDEX_SQL = r"""
SELECT word, file_name, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT file_name, line_no, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM prose_lines)
GROUP BY word, file_name"""
