"""Jobs over application logs that arrive in chunks, some of them lost or sent twice.

Files may be of any length, so no job gives a whole file to one task: lines are dealt by file
and range of line numbers, and ranges tell each other only what crosses their border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.times import parse_time
from logweave.operators.carry import last_before
from logweave.plans.expected_sql import time_sql
from logweave.sources.tables import read_table

# Lines whose numbers share all but this many low bits are handled by one task.
LINE_RANGE_BITS = 16


def line_range(line_no: str = "line_no", bits: int = LINE_RANGE_BITS) -> Column:
    """The range of line numbers that a line belongs to."""
    return F.shiftright(F.col(line_no), bits)


def line_gaps(lines: DataFrame, range_bits: int = LINE_RANGE_BITS) -> DataFrame:
    """``file_name, first_missing, last_missing, n_missing``: lost line numbers of each file.

    One row per unbroken run of numbers between 1 and the file's largest ``line_no`` that no
    line carries. Repeated lines change nothing; lines lost at the end can't be seen.
    """
    present = lines.select("file_name", "line_no").distinct()
    known = last_before(
        present, "line_no", ["line_no"], line_range(bits=range_bits), by=("file_name",), out="before"
    )
    first = F.greatest(F.coalesce("before", F.lit(0)), F.lit(0)) + 1
    return known.where(F.col("line_no") > first).select(
        "file_name",
        first.cast("bigint").alias("first_missing"),
        (F.col("line_no") - 1).cast("bigint").alias("last_missing"),
        (F.col("line_no") - first).cast("bigint").alias("n_missing"),
    )


def file_line_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lost line numbers of every file of ``shipped_lines``."""
    return line_gaps(read_table(spark, tables_dir, "shipped_lines"))


def assemble_records(lines: DataFrame, range_bits: int = LINE_RANGE_BITS) -> DataFrame:
    """Put records of several lines back together: ``file_name, line_no, t, n_lines, value``.

    A line that is a time, or starts with one and a space, begins a record; the lines after it
    (stack traces, settings, empty and NULL lines) belong to it until the next such line. Where
    a line number is missing the record ends, and what follows is a fragment without a time.
    ``value`` holds the record's lines, unchanged, joined by line feeds. Copies of a line (equal
    ``line_id``) count once.

    Each range of line numbers is read in order by one task. It finds the records that begin in
    it; to which record its first lines belong follows from a table of one row per range. Only
    a record's own lines are gathered, at the end, from as many ranges as it spans.
    """
    keys = ["file_name", "_range"]
    place = Window.partitionBy(*keys).orderBy("line_no", "line_id")
    time = parse_time(F.substring_index("value", " ", 1))
    read = lines.select("file_name", "line_no", "line_id", "value", time.alias("t"), line_range(bits=range_bits).alias("_range"))
    once = read.select(
        "*", F.lag("line_id").over(place).alias("_id_before"), F.lag("line_no").over(place).alias("_no_before")
    ).where(F.col("_id_before").isNull() | (F.col("_id_before") != F.col("line_id")))
    # NULL where a range begins with lines that go on from an earlier range, or are a fragment.
    begins = F.when(F.col("t").isNotNull() | (F.col("line_no") - F.col("_no_before") > 1), F.col("line_no"))
    begun = F.last(begins, ignorenulls=True).over(place.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = once.withColumn("_begun", begun)

    ranges = placed.groupBy(*keys).agg(
        F.min("line_no").alias("_first"), F.max("line_no").alias("_last"), F.max("_begun").alias("_open")
    )
    in_file = Window.partitionBy("file_name").orderBy("_range")
    goes_on = F.coalesce(F.lag("_last").over(in_file) + 1 == F.col("_first"), F.lit(False))
    borders = ranges.select(*keys, "_first", "_open", goes_on.alias("_goes_on"))
    left_open = F.coalesce("_open", F.when(~F.col("_goes_on"), F.col("_first")))
    carried = F.last(left_open, ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    heads = borders.select(*keys, F.when(F.col("_goes_on"), carried).otherwise(F.col("_first")).alias("_head"))

    of_record = placed.join(heads, keys).select(
        "file_name", "line_id", F.col("line_no").alias("_no"), "value",
        F.coalesce("_begun", "_head").alias("line_no"), "t",
    )
    in_order = F.array_sort(F.collect_list(F.struct("_no", "line_id", F.coalesce("value", F.lit("")).alias("text"))))
    return of_record.groupBy("file_name", "line_no").agg(
        F.max("t").alias("t"),
        F.count(F.lit(1)).alias("n_lines"),
        F.array_join(F.transform(in_order, lambda line: line["text"]), "\n").alias("value"),
    )


def log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of all files of ``shipped_lines``."""
    return assemble_records(read_table(spark, tables_dir, "shipped_lines"))


FILE_LINE_GAPS_SQL = """
SELECT file_name, before + 1 AS first_missing, line_no - 1 AS last_missing, line_no - before - 1 AS n_missing
FROM (SELECT file_name, line_no, greatest(0, coalesce(lag(line_no) OVER (PARTITION BY file_name ORDER BY line_no), 0)) AS before
      FROM (SELECT DISTINCT file_name, line_no FROM shipped_lines))
WHERE line_no > before + 1"""

LOG_RECORD_SQL = f"""
WITH lines AS (
  SELECT DISTINCT file_name, line_no, line_id, value, {time_sql("split_part(value, ' ', 1)")} AS t FROM shipped_lines),
marked AS (
  SELECT *, t IS NOT NULL OR lag(line_no) OVER in_file IS DISTINCT FROM line_no - 1 AS begins
  FROM lines WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY file_name ORDER BY line_no) AS record FROM marked)
SELECT file_name, min(line_no) AS line_no, max(t) AS t, count(*) AS n_lines,
       string_agg(coalesce(value, ''), chr(10) ORDER BY line_no) AS value
FROM numbered GROUP BY file_name, record"""
