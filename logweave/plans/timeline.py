"""Timeline reports: per distinct valid time, its index and item count, or the running total.

``log_timeline_job`` reports ``<idx> : at time <t> <n> item(s) recorded.`` per distinct time in
ascending order (idx from 0). ``log_cumulative_job`` reports ``<cum> :<t>``, the items at or
before each time. Both drop unparsable lines silently and replace their output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.reports import cumulative_line, timeline_line
from logweave.functions.times import minutes_since
from logweave.operators.counting import count_by_time
from logweave.operators.parsing import parse_times_lenient
from logweave.operators.prefix import index_times
from logweave.operators.stable import materialize
from logweave.plans.expected_sql import PARSED_SQL, with_prelude
from logweave.session import fresh_dir
from logweave.sources.sinks import refuse_overwriting_input, sink_ordered_lines
from logweave.sources.tables import read_table


def timeline_report(times: DataFrame, t: str = "t") -> DataFrame:
    """``idx, t, n, line`` per distinct time (idx = distinct times below t)."""
    ranked = index_times(materialize(count_by_time(times, t)), t=t, n="n")
    return ranked.select("idx", t, "n", timeline_line("idx", t, "n").alias("line"))


def cumulative_report(times: DataFrame, t: str = "t") -> DataFrame:
    """``t, cum, line`` per distinct time (cum = items at or before t)."""
    ranked = index_times(materialize(count_by_time(times, t)), t=t, n="n")
    return ranked.select(t, "cum", cumulative_line("cum", t).alias("line"))


def read_timeline_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse written timeline lines back into ``idx, t, n, line``."""
    v = F.col("value")
    pattern = r"^(-?\d+) : at time (-?\d+) (-?\d+) item\(s\) recorded\.$"
    return spark.read.text(path).select(
        F.regexp_extract(v, pattern, 1).cast("bigint").alias("idx"),
        F.regexp_extract(v, pattern, 2).cast("int").alias("t"),
        F.regexp_extract(v, pattern, 3).cast("bigint").alias("n"),
        v.alias("line"),
    )


def read_cumulative_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse written cumulative lines back into ``t, cum, line``."""
    v = F.col("value")
    pattern = r"^(-?\d+) :(-?\d+)$"
    return spark.read.text(path).select(
        F.regexp_extract(v, pattern, 2).cast("int").alias("t"),
        F.regexp_extract(v, pattern, 1).cast("bigint").alias("cum"),
        v.alias("line"),
    )


def run_log_timeline_job(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Replace ``output`` with the timeline lines in ascending t; return them as read back."""
    refuse_overwriting_input(lines, output)
    report = timeline_report(parse_times_lenient(lines, keep=()))
    sink_ordered_lines(report, output, "line", order=["t"], mode="overwrite")
    return read_timeline_report(spark, output)


def run_log_cumulative_job(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Replace ``output`` with the cumulative lines in ascending t; return them as read back."""
    refuse_overwriting_input(lines, output)
    report = cumulative_report(parse_times_lenient(lines, keep=()))
    sink_ordered_lines(report, output, "line", order=["t"], mode="overwrite")
    return read_cumulative_report(spark, output)


def log_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline job over the ``log_lines`` table, written to a fresh shared folder."""
    lines = read_table(spark, tables_dir, "log_lines")
    return run_log_timeline_job(spark, lines, fresh_dir(spark, "log_timeline"))


def log_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative timeline job over the ``log_lines`` table."""
    lines = read_table(spark, tables_dir, "log_lines")
    return run_log_cumulative_job(spark, lines, fresh_dir(spark, "log_cumulative"))


EVENT_MINUTE_ANCHOR = "2024-01-16 00:00:00"


def event_minute_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline report over ``events``, with each event's whole minute since the anchor as t."""
    events = read_table(spark, tables_dir, "events")
    times = events.where(F.col("ts").isNotNull()).select(
        minutes_since("ts", EVENT_MINUTE_ANCHOR).alias("t")
    )
    return timeline_report(times)


LOG_TIMELINE_SQL = with_prelude(
    """SELECT CAST(row_number() OVER (ORDER BY t) - 1 AS BIGINT) AS idx, t, n,
       printf('%d : at time %d %d item(s) recorded.', row_number() OVER (ORDER BY t) - 1, t, n) AS line
FROM (SELECT t, count(*) AS n FROM valid GROUP BY t)""",
    PARSED_SQL,
)

LOG_CUMULATIVE_SQL = with_prelude(
    """SELECT t, CAST(sum(n) OVER (ORDER BY t) AS BIGINT) AS cum,
       printf('%d :%d', CAST(sum(n) OVER (ORDER BY t) AS BIGINT), t) AS line
FROM (SELECT t, count(*) AS n FROM valid GROUP BY t)""",
    PARSED_SQL,
)

EVENT_MINUTE_TIMELINE_SQL = """
WITH times AS (
  SELECT CAST(floor(date_diff('microsecond', TIMESTAMP '2024-01-16 00:00:00', ts) / 60000000) AS INTEGER) AS t
  FROM events WHERE ts IS NOT NULL),
hist AS (SELECT t, count(*) AS n FROM times GROUP BY t)
SELECT CAST(row_number() OVER (ORDER BY t) - 1 AS BIGINT) AS idx, t, n,
       printf('%d : at time %d %d item(s) recorded.', row_number() OVER (ORDER BY t) - 1, t, n) AS line
FROM hist"""
