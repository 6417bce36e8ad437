"""Jobs over the messages of application logs: one log in order of time, kinds of messages and
what often precedes errors, and stretches that depart from what is usual.

A message is a line that starts with an integer time, alone or followed by a space. Copies of a
line (equal ``line_id``) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.times import is_time, parse_time, time_of_valid
from logweave.operators.carry import last_before
from logweave.operators.ordering import number_rows
from logweave.operators.stable import materialize
from logweave.plans.expected_sql import time_sql
from logweave.plans.shipped import line_range
from logweave.session import fresh_dir
from logweave.sources.sinks import refuse_overwriting_input
from logweave.sources.tables import read_table

SOON = 60
WINDOW_WIDTH = 600
DEPARTS_AT = 4.0


def _head() -> Column:
    """A line's text before its first space."""
    return F.substring_index("value", " ", 1)


def _message() -> Column:
    """What follows a line's first space, or nothing."""
    space = F.instr("value", " ")
    return F.when(space > 0, F.substr("value", space + 1)).otherwise("")


def with_times(lines: DataFrame) -> DataFrame:
    """Each line once, with its ``own`` time and ``t``: its own, or that of the nearest timed line
    before it in its file.

    Ranges of line numbers hand their last time on, so a large file is read by many tasks.
    """
    once = lines.select("line_id", "file_name", "line_no", "value", parse_time(_head()).alias("own")).dropDuplicates(["line_id"])
    return last_before(once, "own", ["line_no", "line_id"], line_range(), by=("file_name",), inclusive=True, out="t")


def merge_logs(lines: DataFrame) -> DataFrame:
    """``pos, line_id, file_name, line_no, t, value``: the lines of all files in order of time.

    A line without a time of its own takes that of the nearest timed line before it in its file,
    so the lines of a record stay together; lines before a file's first time come first, with
    NULL. Equal times go by file and line. A range sort on all keys spreads a hot time.
    """
    numbered = number_rows(with_times(lines).drop("own"), ["t", "file_name", "line_no", "line_id"])
    return numbered.select("pos", "line_id", "file_name", "line_no", "t", "value")


def run_merged_log_job(lines: DataFrame, output: str) -> DataFrame:
    """Replace ``output`` with the merged log as text, in order across ordered part files, and
    return its lines (see merge_logs)."""
    refuse_overwriting_input(lines, output)
    merged = merge_logs(lines)
    merged.select("value").write.mode("overwrite").text(output)
    return merged


def merged_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All files of ``shipped_lines`` as one log, also written as text."""
    return run_merged_log_job(read_table(spark, tables_dir, "shipped_lines"), fresh_dir(spark, "merged_log"))


def message_patterns(lines: DataFrame, soon: int = SOON) -> DataFrame:
    """``pattern, n, t_first, t_last, n_before_error``: kinds of messages.

    Messages that differ only in their numbers are of one kind; its pattern has ``#`` for each
    run of digits. n_before_error counts those whose file has an error (a message that starts
    with ERROR) 1 to ``soon`` time units later.

    Messages are counted per file, time and pattern first. The next error is then looked up once
    for each time of a file, by carrying errors backwards in time, and never by joining
    messages with all errors near them.
    """
    pattern = F.regexp_replace(_message(), "[0-9]+", "#")
    timed = lines.where(is_time(_head())).select("line_id", "file_name", time_of_valid(_head()).alias("t"), pattern.alias("pattern"))
    counts = materialize(timed.dropDuplicates(["line_id"]).groupBy("file_name", "t", "pattern").agg(F.count("*").alias("n")))
    back = -F.col("t").cast("bigint")
    times = counts.groupBy("file_name", "t").agg(F.max(F.col("pattern").startswith("ERROR")).alias("fails"))
    times = times.select("file_name", "t", back.alias("back"), F.when(F.col("fails"), back).alias("error"))
    seen = last_before(times, "error", ["back"], F.shiftright("back", 16), by=("file_name",), out="next")
    warned = seen.select("file_name", "t", F.coalesce(F.col("back") - F.col("next") <= soon, F.lit(False)).alias("warned"))
    return counts.join(warned, ["file_name", "t"]).groupBy("pattern").agg(
        F.sum("n").alias("n"),
        F.min("t").alias("t_first"),
        F.max("t").alias("t_last"),
        F.sum(F.when(F.col("warned"), F.col("n")).otherwise(0)).alias("n_before_error"),
    )


def message_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kinds of messages in ``shipped_lines``."""
    return message_patterns(read_table(spark, tables_dir, "shipped_lines"))


def log_anomalies(lines: DataFrame, width: int = WINDOW_WIDTH, departs_at: float = DEPARTS_AT) -> DataFrame:
    """Stretches of time in which a file's log is busier, quieter or more faulty than usual.

    Returns ``file_name, kind, t_first, t_last, n_messages, n_errors, n_lost, usual, score``, with kind
    ``busy``, ``quiet`` or ``errors``. Messages are counted in windows of ``width`` time units.
    A file's usual number is the median of its windows that hold any, and its usual share of
    errors that of all its messages. The score tells by how many spreads a window departs; a
    spread is the median distance from the median, scaled to a standard deviation, and at least
    what chance alone makes of such a count. Adjacent windows of one kind form a stretch, which
    keeps the score that departs most. Windows without messages between a file's first and last
    one are compared as one, whatever their number. Line numbers that are missing after a
    window's first line are lines lost on the way (n_lost): each may have been a message, so
    what they explain is not called quiet. Nor are a file's first and last window, which it may
    cover in part only.

    After the counting, a file has one row per window at most, so the windows of a file are
    compared by one task.
    """
    window = F.floor(F.col("t") / width)
    fails = F.col("own").isNotNull() & _message().startswith("ERROR")
    in_file = Window.partitionBy("file_name").orderBy("first")
    counted = with_times(lines).where(F.col("t").isNotNull()).groupBy("file_name", window.alias("first")).agg(
        F.count("own").alias("n"), F.count(F.when(fails, 1)).alias("errors"),
        F.count("*").alias("seen"), F.min("line_no").alias("from_line"),
    )
    written = F.lead("from_line").over(in_file) - F.col("from_line")
    lost = F.greatest(written - F.col("seen"), F.lit(0)).alias("lost")
    whole = F.lag("first").over(in_file).isNotNull() & F.lead("first").over(in_file).isNotNull()
    counts = materialize(counted.select("file_name", "first", "n", "errors", lost, whole.alias("whole")))
    median = counts.groupBy("file_name").agg(
        F.percentile_approx("n", 0.5).alias("usual"), (F.sum("errors") / F.sum("n")).alias("share")
    )
    distance = counts.join(median, "file_name").groupBy("file_name", "usual", "share").agg(
        F.percentile_approx(F.abs(F.col("n") - F.col("usual")), 0.5).alias("distance")
    )
    spread = F.greatest(1.4826 * F.col("distance"), F.sqrt("usual"))
    usual = distance.select("file_name", F.col("usual").cast("double"), "share", spread.alias("spread"))

    before = [F.lag(name).over(in_file).alias(name) for name in ("first", "lost")]
    silent = counts.select("file_name", (F.col("first") - 1).alias("last"), *before).where("last > first")
    empty = silent.select("file_name", (F.col("first") + 1).alias("first"), "last", "lost", F.lit(0).alias("n"), F.lit(0).alias("errors"), F.lit(True).alias("whole"))
    windows = counts.withColumn("last", F.col("first")).unionByName(empty).join(usual, "file_name")
    expected = F.col("n") * F.col("share")
    more, at_most = F.col("n") - F.col("usual"), F.col("n") + F.col("lost") - F.col("usual")
    fewer = F.when(F.col("whole"), F.least(at_most, F.lit(0.0))).otherwise(0.0)
    by_number = F.when(more > 0, more).otherwise(fewer) / F.col("spread")
    by_errors = (F.col("errors") - expected) / F.sqrt(F.greatest(expected, F.lit(1.0)))
    found = F.array(
        F.struct(F.when(by_number > 0, "busy").otherwise("quiet").alias("kind"), "usual", by_number.alias("score")),
        F.struct(F.lit("errors").alias("kind"), expected.alias("usual"), F.greatest(by_errors, F.lit(0.0)).alias("score")),
    )
    departing = windows.select("file_name", "first", "last", "n", "errors", "lost", F.explode(found).alias("found")).select(
        "file_name", "first", "last", "n", "errors", "lost", "found.*"
    ).where(F.abs("score") >= departs_at)

    in_kind = Window.partitionBy("file_name", "kind").orderBy("first")
    begins = F.coalesce(F.lag("last").over(in_kind) + 1 != F.col("first"), F.lit(True))
    stretches = departing.withColumn("begins", begins.cast("int")).withColumn("stretch", F.sum("begins").over(in_kind))
    return stretches.groupBy("file_name", "kind", "stretch").agg(
        (F.min("first") * width).alias("t_first"),
        ((F.max("last") + 1) * width - 1).alias("t_last"),
        F.sum("n").alias("n_messages"),
        F.sum("errors").alias("n_errors"),
        F.sum("lost").alias("n_lost"),
        F.sum("usual").alias("usual"),
        F.max_by("score", F.abs("score")).alias("score"),
    ).drop("stretch")


def unusual_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of ``shipped_lines`` that depart from their file's usual."""
    return log_anomalies(read_table(spark, tables_dir, "shipped_lines"))


_TIMED_LINES_SQL = f"""
lines AS (
  SELECT DISTINCT *, {time_sql("split_part(value, ' ', 1)")} AS own FROM shipped_lines)"""

MERGED_LOG_SQL = f"""
WITH {_TIMED_LINES_SQL},
timed AS (
  SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS t FROM lines)
SELECT row_number() OVER (ORDER BY t NULLS FIRST, file_name, line_no, line_id) AS pos, line_id, file_name, line_no, t, value
FROM timed"""

MESSAGE_PATTERNS_SQL = f"""
WITH {_TIMED_LINES_SQL},
messages AS (
  SELECT file_name, own AS t, CASE WHEN contains(value, ' ') THEN value[instr(value, ' ') + 1:] ELSE '' END AS message
  FROM lines WHERE own IS NOT NULL),
errors AS (SELECT DISTINCT file_name, CAST(t AS BIGINT) AS at FROM messages WHERE starts_with(message, 'ERROR'))
SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS n, min(t) AS t_first, max(t) AS t_last,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM errors e WHERE e.file_name = m.file_name AND e.at > m.t AND e.at <= CAST(m.t AS BIGINT) + 60)) AS n_before_error
FROM messages m GROUP BY 1"""
