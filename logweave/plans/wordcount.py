"""Word counts over prose lines and documents.

A token is a non-empty piece of a line between the five delimiters space, tab, line feed,
carriage return and form feed; case and punctuation are kept and tokens compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.lookup import lookup_by_key
from logweave.operators.sketches import approx_distinct, heavy_hitters
from logweave.operators.stable import materialize
from logweave.operators.tokens import tokenize, top_counts, word_count, word_count_by, words
from logweave.plans.expected_sql import TOKENS_SQL, with_prelude
from logweave.session import fresh_dir
from logweave.sources.sinks import sink_key_value
from logweave.sources.tables import read_table


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``word<TAB>n`` lines back into ``word, n``. Tokens never contain a tab."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(
        F.get(parts, 0).alias("word"), F.get(parts, 1).cast("bigint").alias("n")
    )


def run_word_count_job(
    spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet", col: str = "value"
) -> DataFrame:
    """Count the tokens of column ``col`` at ``input_path`` (parquet) or of the lines of a
    text folder (``input_format='text'``), and write one ``word<TAB>n`` line per token in
    word order. Refuses to run when ``output_path`` exists. Returns the counts as read back.
    """
    if input_format == "text":
        src = spark.read.text(input_path).withColumnRenamed("value", col)
    else:
        src = spark.read.format(input_format).load(input_path)
    sink_key_value(word_count(src, col), output_path, "word", "n", mode="errorifexists")
    return read_word_counts(spark, output_path)


def word_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count job over ``prose_lines``, written to a fresh shared folder."""
    return run_word_count_job(
        spark, f"{tables_dir.rstrip('/')}/prose_lines.parquet", fresh_dir(spark, "word_count")
    )


def tokenize_prose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, pos, word``: every token occurrence of ``prose_lines``."""
    return tokenize(read_table(spark, tables_dir, "prose_lines"))


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n`` over the text of ``documents``."""
    return word_count(read_table(spark, tables_dir, "documents"), "text")


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, word, n``: token occurrences per prose file."""
    return word_count_by(read_table(spark, tables_dir, "prose_lines"), "file_name")


def top_words(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """``word, n, rank``: tokens ranked by count, the ``top`` highest ranks, ties kept."""
    return top_counts(word_count(read_table(spark, tables_dir, "prose_lines")), top=top)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_distinct``: HyperLogLog estimate of distinct tokens of ``prose_lines``."""
    return approx_distinct(words(read_table(spark, tables_dir, "prose_lines")), "word")


def approx_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n_est``: tokens with at least 0.1% of all occurrences, counts within 0.05%."""
    return heavy_hitters(words(read_table(spark, tables_dir, "prose_lines")), "word", 0.001, 0.0005)


def word_weights(lines: DataFrame) -> DataFrame:
    """``file_name, word, n, n_files, weight``: how typical each word is of each of its files.

    weight = n * ln(files / n_files): words that all files share weigh nothing. Every file
    counts, also one without any word. A word that many files share is looked up in salted
    copies, so that it does not gather in one task.
    """
    counts = materialize(word_count_by(lines, "file_name"))
    spread = materialize(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")))
    files = lines.agg(F.count_distinct("file_name")).scalar()
    return lookup_by_key(counts, spread, "word", count_col="n_files").select(
        "file_name", "word", "n", "n_files", (F.col("n") * F.log(files / F.col("n_files"))).alias("weight")
    )


def word_weights_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weight of every word of every file of ``prose_lines``."""
    return word_weights(read_table(spark, tables_dir, "prose_lines"))


WORD_COUNT_SQL = with_prelude("SELECT word, count(*) AS n FROM tokens GROUP BY word", TOKENS_SQL)

TOKENIZE_SQL = r"""
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word
FROM (SELECT line_id, regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM prose_lines)"""

DOCUMENT_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word"""

WORD_COUNT_BY_FILE_SQL = with_prelude(
    "SELECT file_name, word, count(*) AS n FROM tokens GROUP BY file_name, word", TOKENS_SQL
)

TOP_WORDS_SQL = with_prelude(
    """SELECT word, n, rnk AS rank FROM (
  SELECT word, n, CAST(rank() OVER (ORDER BY n DESC) AS BIGINT) AS rnk
  FROM (SELECT word, count(*) AS n FROM tokens GROUP BY word)) WHERE rnk <= 100""",
    TOKENS_SQL,
)

WORD_WEIGHTS_SQL = with_prelude(
    """SELECT file_name, word, n, n_files, n * ln((SELECT count(DISTINCT file_name) FROM prose_lines) / n_files) AS weight
FROM (SELECT file_name, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_files
      FROM tokens GROUP BY file_name, word)""",
    TOKENS_SQL,
)
