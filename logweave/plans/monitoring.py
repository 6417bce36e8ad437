"""Monitoring jobs over the landing tables: late deliveries, a coarse timeline, bursts of
activity and how crowded the ranges of batches are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.times import time_bucket
from logweave.operators.carry import last_before
from logweave.operators.counting import count_by, count_by_time
from logweave.operators.lookup import lookup_by_key
from logweave.operators.parsing import parse_times_lenient
from logweave.operators.prefix import index_times, ordered_prefix
from logweave.operators.stable import materialize
from logweave.plans.expected_sql import PARSED_SQL, with_prelude
from logweave.sources.tables import read_table

LATE_AFTER = "1 hour"
WINDOW_WIDTH = 3600
BURST_GAP = 60


def late_lines(lines: DataFrame, batches: DataFrame, late_after: str = LATE_AFTER) -> DataFrame:
    """Per append batch: ``batch_id, n_lines, n_late, max_delay_ms``.

    n_lines counts the batch's rows (repeats included), n_late those that reached the landing
    table more than ``late_after`` after the batch was written, and max_delay_ms is the
    largest ingest delay, rounded down to whole milliseconds (NULL for a batch without lines). The batch's
    write time is attached to each line by a lookup that salts batches holding a large share
    of the lines, so a hot batch is spread over many tasks (by line_id where
    there is one, as lines of a bulk load may share their ingest time).
    """
    per_batch = count_by(lines.select("batch_id"), "batch_id")
    written = materialize(per_batch.join(batches.select("batch_id", "written_ts"), "batch_id"))
    read = [c for c in ("batch_id", "ingest_ts", "line_id") if c in lines.columns]
    timed = lookup_by_key(lines.select(*read), written, "batch_id", count_col="n")
    micros = F.unix_micros("ingest_ts") - F.unix_micros("written_ts")
    delay = ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("bigint")
    is_late = F.col("ingest_ts") > F.col("written_ts") + F.expr(f"INTERVAL {late_after}")
    stats = timed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(is_late, F.lit(1))).alias("n_late"),
        F.max(delay).alias("max_delay_ms"),
    )
    zero = F.lit(0).cast("bigint")
    return batches.select("batch_id").join(stats, "batch_id", "left").select(
        "batch_id",
        F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce("n_late", zero).alias("n_late"),
        "max_delay_ms",
    )


def late_lines_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late deliveries per batch of ``log_batches`` over ``log_lines``."""
    return late_lines(read_table(spark, tables_dir, "log_lines"), read_table(spark, tables_dir, "log_batches"))


def window_counts(times: DataFrame, width: int = WINDOW_WIDTH, t: str = "t") -> DataFrame:
    """``window_start, n``: items per window [start, start + width) of time; empty windows omitted.

    window_start is t rounded down to a multiple of ``width`` (negative times round towards
    minus infinity), as BIGINT so the lowest window of the 32-bit range fits.
    """
    tt = F.col(t).cast("bigint")
    start = tt - F.pmod(tt, F.lit(width).cast("bigint"))
    return times.select(start.alias("window_start")).groupBy("window_start").agg(F.count(F.lit(1)).alias("n"))


def time_window_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid log items per window of 3600 time units."""
    return window_counts(parse_times_lenient(read_table(spark, tables_dir, "log_lines"), keep=()))


def bursts(times: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """``burst_id, t_first, t_last, n``: runs of times that follow each other within ``gap``.

    A burst begins at the first time and after every step of more than ``gap``; bursts are
    numbered from 1 in ascending time and ``n`` counts their rows. Steps are taken between
    distinct times, in 65,536 ranges that each hand their last time to the next, so neither a
    hot time nor a long burst ends up in one task.
    """
    hist = materialize(count_by_time(times))
    stepped = last_before(hist, "t", ["t"], time_bucket("t"), bounded_buckets=True, out="before")
    step = F.col("t").cast("bigint") - F.col("before").cast("bigint")
    begins = F.when(F.col("before").isNull() | (step > gap), 1).otherwise(0)
    numbered = ordered_prefix(
        materialize(stepped.select("t", "n", begins.alias("begins"))),
        order=["t"], bucket=time_bucket("t"), weight="begins", bounded_buckets=True, running_col="burst_id",
    )
    return numbered.groupBy("burst_id").agg(
        F.min("t").alias("t_first"), F.max("t").alias("t_last"), F.sum("n").alias("n")
    )


def log_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of activity over all files of ``log_lines``."""
    return bursts(parse_times_lenient(read_table(spark, tables_dir, "log_lines"), keep=()))


def range_hits(times: DataFrame, batches: DataFrame) -> DataFrame:
    """``batch_id, n_items, n_times``: rows and distinct times of ``times`` in each batch's range.

    A range holds what lies at or below its upper end less what lies below its lower end. Both
    are read from running totals over the distinct times, at the nearest time that is not
    above the end, so ranges are never joined with the times they hold. ``batch_id`` is unique.
    """
    running = index_times(materialize(count_by_time(times))).select(
        F.col("t").cast("bigint").alias("at"),
        F.struct(F.col("cum").alias("items"), (F.col("idx") + 1).alias("times")).alias("upto"),
        F.lit(0).cast("bigint").alias("n"),
    )
    ends = batches.select(
        "batch_id",
        F.explode(F.array(
            F.struct(F.col("range_hi").cast("bigint").alias("at"), F.lit(1).alias("sign")),
            F.struct((F.col("range_lo").cast("bigint") - 1).alias("at"), F.lit(-1).alias("sign")),
        )).alias("end"),
    ).select("batch_id", "end.*")
    asked = ends.groupBy("at").agg(F.count(F.lit(1)).alias("n"))
    # At equal values the running total (n = 0) comes before the question.
    both = materialize(running.unionByName(asked, allowMissingColumns=True))
    answered = last_before(
        both, "upto", ["at", "n"], time_bucket("at"), inclusive=True, bounded_buckets=True, out="found"
    ).where(F.col("n") > 0).select("at", "n", "found")
    found = lookup_by_key(ends, materialize(answered), "at", count_col="n")
    zero = F.lit(0).cast("bigint")

    def within(what: str):
        return F.greatest(F.sum(F.col("sign") * F.coalesce(F.col(f"found.{what}"), zero)), zero).cast("bigint")

    return found.groupBy("batch_id").agg(within("items").alias("n_items"), within("times").alias("n_times"))


def batch_range_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many log items of all files lie in the range of each batch of ``log_batches``."""
    times = parse_times_lenient(read_table(spark, tables_dir, "log_lines"), keep=())
    return range_hits(times, read_table(spark, tables_dir, "log_batches"))


LATE_LINES_BY_BATCH_SQL = """
SELECT b.batch_id, count(l.batch_id) AS n_lines,
       count(*) FILTER (WHERE l.ingest_ts > b.written_ts + INTERVAL 1 HOUR) AS n_late,
       CAST(floor(max(epoch_us(l.ingest_ts) - epoch_us(b.written_ts)) / 1000) AS BIGINT) AS max_delay_ms
FROM log_batches b LEFT JOIN log_lines l USING (batch_id)
GROUP BY b.batch_id"""

TIME_WINDOW_HISTOGRAM_SQL = with_prelude(
    """SELECT CAST(t AS BIGINT) - ((CAST(t AS BIGINT) % 3600) + 3600) % 3600 AS window_start, count(*) AS n
FROM valid GROUP BY 1""",
    PARSED_SQL,
)

LOG_BURSTS_SQL = with_prelude(
    """SELECT burst_id, min(t) AS t_first, max(t) AS t_last, count(*) AS n
FROM (SELECT t, count(*) FILTER (WHERE begins) OVER (ORDER BY t) AS burst_id
      FROM (SELECT t, coalesce(CAST(t AS BIGINT) - lag(t) OVER (ORDER BY t) > 60, TRUE) AS begins FROM valid))
GROUP BY burst_id""",
    PARSED_SQL,
)

BATCH_RANGE_HITS_SQL = with_prelude(
    """SELECT batch_id, CAST(coalesce(sum(h.n), 0) AS BIGINT) AS n_items, count(h.t) AS n_times
FROM log_batches LEFT JOIN (SELECT t, count(*) AS n FROM valid GROUP BY t) h ON h.t BETWEEN range_lo AND range_hi
GROUP BY batch_id""",
    PARSED_SQL,
)
