"""Final figures per hour from a stream in which some lines come too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# An hour closes this long after it has ended.
GRACE_HOURS = 1


def _timed(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """The lines with the hour of their batch and, in microseconds, the time left to its close."""
    hour = F.date_trunc("hour", "written_ts")
    closes = hour + F.expr(f"INTERVAL {1 + GRACE_HOURS} HOURS")
    known = batches.select("batch_id", hour.alias("hour_start"), closes.alias("closes_at"))
    left = F.unix_micros("closes_at") - F.unix_micros("ingest_ts")
    return lines.join(known, "batch_id", "left").withColumn("left", left)


def _started(df: DataFrame, checkpoint: str, path: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def start_hour_counts(
    lines: DataFrame, batches: DataFrame, checkpoint: str, table: str, late: str, available_now: bool = False
) -> list[StreamingQuery]:
    """Count the lines that the batches of each hour deliver, and publish each hour once.

    ``lines`` is a stream in the order of ``ingest_ts``. A line belongs to the UTC hour of its
    batch's ``written_ts`` and counts if it arrives before that hour closes, an hour after its
    end. ``table`` gets ``hour_start, n`` once an hour has closed, and never changes it; all other
    lines, those of unknown batches too, go to ``late``. Two queries do this, each with its
    own folder below ``checkpoint``, and both sinks take a repeated micro-batch once only.

    An hour is a session that every line extends to the close of its hour: it ends exactly
    then, and its count leaves the state store. A line whose ``line_id`` is NULL only tells the
    time: send one when no lines arrive for long, so that the last hours close.
    """
    # One second of patience keeps lines that share their ingest time with the newest one.
    clocked = _timed(lines.withWatermark("ingest_ts", "1 second"), batches)
    counted = clocked.where((F.col("left") > 0) & F.col("line_id").isNotNull())
    until_close = F.concat(F.col("left").cast("string"), F.lit(" microseconds"))
    hours = (
        counted.groupBy("hour_start", F.session_window("ingest_ts", until_close))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("hour_start", "n")
    )
    others = _timed(lines, batches).where(F.coalesce(F.col("left") <= 0, F.lit(True)) & F.col("line_id").isNotNull())
    return [
        _started(hours, f"{checkpoint}/hours", table, available_now),
        _started(others.select(*lines.columns), f"{checkpoint}/late", late, available_now),
    ]


def read_hour_counts(spark: SparkSession, table: str) -> DataFrame:
    """``hour_start, n`` of every hour that has closed."""
    return spark.read.schema("hour_start timestamp, n bigint").parquet(table)


HOUR_COUNTS_SQL = """
SELECT date_trunc('hour', b.written_ts) AT TIME ZONE 'UTC' AS hour_start, count(*) AS n
FROM log_lines l JOIN log_batches b USING (batch_id)
WHERE l.ingest_ts < date_trunc('hour', b.written_ts) + INTERVAL 2 HOURS
GROUP BY ALL"""
