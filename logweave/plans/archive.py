"""An archive of all log lines by the day of their batch, fed by deliveries.

Each day has a folder of its own (``<archive>/day=<d>/``), so one day is read without the others.
A delivery only adds files, and only to days that gain lines. It first leaves out what these
days hold already; so a delivery that comes again, or one that is run anew after a stop, adds
no line twice and loses none. One delivery may run at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.counting import count_by
from logweave.operators.lookup import lookup_by_key
from logweave.operators.stable import materialize


def utc_day(ts: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def lines_by_day(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Each distinct line with the ``day`` of its batch; NULL if ``batches`` lacks the batch.

    Batches with very many lines are looked up by many tasks.
    """
    once = lines.dropDuplicates(["line_id"])
    days = batches.select("batch_id", utc_day("written_ts").alias("day"))
    asked = materialize(count_by(lines.select("batch_id"), "batch_id").join(days, "batch_id", "left"))
    return lookup_by_key(once, asked, "batch_id", count_col="n").select(*lines.columns, "day")


def read_archive(spark: SparkSession, archive: str, columns: str) -> DataFrame:
    """``columns`` (a schema) and ``day`` of all archived lines; none if there is no archive yet."""
    schema = f"{columns}, day date"
    try:
        return spark.read.schema(schema).parquet(archive)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def add_to_archive(spark: SparkSession, archive: str, lines: DataFrame, batches: DataFrame) -> None:
    """Add the lines that the archive lacks to their days, all columns unchanged."""
    arrived = materialize(lines_by_day(lines, batches))
    days = [row.day for row in arrived.select("day").distinct().collect()]  # as many as the calendar has
    known = read_archive(spark, archive, "line_id bigint").where(F.col("day").isin(days) | F.col("day").isNull())
    new = arrived.join(known.select("line_id"), "line_id", "left_anti").select(arrived.columns)
    # By day and line, so that several tasks write a large day.
    new.repartitionByRange("day", "line_id").write.mode("append").partitionBy("day").parquet(archive)


def archived_days(spark: SparkSession, archive: str, since: str) -> DataFrame:
    """``day, n_lines, n_added``: lines of each day, and those that landed at ``since`` or later."""
    held = read_archive(spark, archive, "ingest_ts timestamp")
    added = F.when(F.col("ingest_ts") >= F.lit(since).cast("timestamp"), 1)
    return held.groupBy("day").agg(F.count("*").alias("n_lines"), F.count(added).alias("n_added"))
