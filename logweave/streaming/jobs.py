"""Streaming jobs: per-time counts, word counts, the cumulative timeline and clean times."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logweave.functions.reports import cumulative_line
from logweave.functions.times import time_bucket
from logweave.operators.parsing import classify_lines, parse_times_lenient
from logweave.operators.tokens import words
from logweave.plans.timeline import read_cumulative_report as _parse_cumulative

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_backed_state(spark: SparkSession) -> None:
    """Keep large state (all seen keys) in RocksDB on executor disk rather than on the heap.

    Only set when the session has not chosen a provider; it applies to new checkpoints.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def land_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the parquet files arriving in ``landing``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _publish(df: DataFrame, epoch_id: int, table: str) -> None:
    df.write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")


def _snapshots(table: str) -> str:
    return f"{table.rstrip('/')}_snapshots"


def current_counts(spark: SparkSession, table: str, key: str) -> DataFrame:
    """The latest published count per key: ``key, n``.

    Reads the newest snapshot (see compact_counts) and only the epochs published after it;
    the epoch filter prunes the older epoch folders.
    """
    published = spark.read.parquet(table).select(key, "n", "epoch")
    snapshots = _read_if_present(spark, _snapshots(table))
    if snapshots is not None:
        upto = snapshots.agg(F.max("upto")).first()[0]
        base = snapshots.where(F.col("upto") == upto).select(key, "n", F.lit(upto).cast("long").alias("epoch"))
        published = base.unionByName(published.where(F.col("epoch") > upto))
    return published.groupBy(key).agg(F.max_by("n", "epoch").alias("n"))


def compact_counts(spark: SparkSession, table: str, key: str, upto: int) -> None:
    """Fold every epoch up to ``upto`` into the snapshot ``<table>_snapshots/upto=<upto>``.

    Readers then skip those epochs. Writing a snapshot again for the same epoch replaces it.
    """
    _counts_upto(spark, table, key, upto).write.mode("overwrite").parquet(f"{_snapshots(table)}/upto={upto}")


def _counts_upto(spark: SparkSession, table: str, key: str, upto: int) -> DataFrame:
    published = spark.read.parquet(table).where(F.col("epoch") <= upto).select(key, "n", "epoch")
    snapshots = _read_if_present(spark, _snapshots(table))
    if snapshots is not None:
        done = snapshots.where(F.col("upto") <= upto).agg(F.max("upto")).first()[0]
        if done is not None:
            base = snapshots.where(F.col("upto") == done).select(key, "n", F.lit(done).cast("long").alias("epoch"))
            published = base.unionByName(published.where(F.col("epoch") > done))
    return published.groupBy(key).agg(F.max_by("n", "epoch").alias("n"))


# Published epochs are folded into a snapshot after this many micro-batches.
COMPACT_EVERY = 20


def _start_counts(
    counts: DataFrame, checkpoint: str, table: str, key: str, available_now: bool, compact_every: int
) -> StreamingQuery:
    def publish(df: DataFrame, epoch_id: int) -> None:
        _publish(df, epoch_id, table)
        if compact_every and (epoch_id + 1) % compact_every == 0:
            compact_counts(df.sparkSession, table, key, epoch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_time_histogram(
    spark: SparkSession, lines: DataFrame, checkpoint: str, table: str, available_now: bool = False,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep per-time counts of valid items of a stream of log lines.

    After each micro-batch, the times whose counts changed are published with their new
    totals to ``table``; ``current_counts(spark, table, 't')`` gives the table's current view.
    Every ``compact_every`` micro-batches the published epochs are folded into a snapshot, so
    reading the view never needs the whole history. Late lines count whenever they arrive.
    The counts of all times seen live in the state store, on executor disk.
    """
    _use_disk_backed_state(spark)
    counts = parse_times_lenient(lines, keep=()).groupBy("t").agg(F.count(F.lit(1)).alias("n"))
    return _start_counts(counts, checkpoint, table, "t", available_now, compact_every)


def start_word_count(
    spark: SparkSession, lines: DataFrame, checkpoint: str, table: str, col: str = "value",
    available_now: bool = False, compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the token counts of a stream of prose lines, published as in start_time_histogram."""
    counts = words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start_counts(counts, checkpoint, table, "word", available_now, compact_every)


def start_cumulative_timeline(
    spark: SparkSession, lines: DataFrame, checkpoint: str, table: str, report: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the cumulative timeline (``<cum> :<t>`` per distinct time) of a stream of log lines.

    Per-time counts are kept in the state store, on executor disk. After each micro-batch the
    store gives all counts once; they are written as a snapshot (``<table>/snapshot/epoch=<id>``),
    and the report folder is rewritten from that snapshot in ascending t. A time's total changes
    only when lines at or before it arrive. A replayed micro-batch rebuilds the same snapshot.
    """
    _use_disk_backed_state(spark)
    counts = parse_times_lenient(lines, keep=()).groupBy("t").agg(F.count(F.lit(1)).alias("n"))

    def snapshot_and_report(df: DataFrame, epoch_id: int) -> None:
        snapshot = f"{table}/snapshot/epoch={epoch_id}"
        df.select("t", "n").write.mode("overwrite").parquet(snapshot)
        hist = df.sparkSession.read.schema("t int, n bigint").parquet(snapshot)
        cumulative_report_from_counts(hist).select(F.col("line").alias("value")).write.mode("overwrite").text(report)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(snapshot_and_report)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def cumulative_report_from_counts(hist: DataFrame) -> DataFrame:
    """``t, cum, line`` in ascending t, from a stored table of distinct times with counts ``t, n``.

    The items before each time bucket come from a scan of their own, which leaves at most 65,536
    rows. The times are shuffled and sorted once: ranges of buckets are in the order of t.
    """
    hist = hist.withColumn("_bucket", time_bucket(F.col("t")))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = hist.groupBy("_bucket").agg(F.sum("n").alias("_n"))
    before = totals.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    upto = Window.partitionBy("_bucket").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = hist.repartitionByRange("_bucket").withColumn("_upto", F.sum("n").over(upto))
    report = running.join(F.broadcast(before), "_bucket").withColumn("cum", F.col("_before") + F.col("_upto"))
    return report.sortWithinPartitions("_bucket", "t").select("t", "cum", cumulative_line("cum", "t").alias("line"))


def read_cumulative_report(spark: SparkSession, report: str) -> DataFrame:
    """The current cumulative report: ``t, cum, line``."""
    return _parse_cumulative(spark, report)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """``line_id, t, valid`` of each line; the raw columns are kept only of lines that do not parse."""
    valid = F.col("outcome") == "valid"
    raw = [F.when(~valid, F.col(c)).alias(c) for c in ("file_name", "line_no", "batch_id", "value")]
    return classify_lines(lines).select("line_id", "t", valid.alias("valid"), *raw)


def start_clean_times(
    spark: SparkSession, lines: DataFrame, checkpoint: str, clean: str, quarantine: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Parse a stream of log lines into clean times, once per line_id.

    Seen line_ids live in the state store (disk-backed), so a copy arriving in a later
    micro-batch or after a restart is dropped. Valid lines go to ``clean`` (line_id, t), the
    rest to ``quarantine`` (line_id, file_name, line_no, batch_id, value), each micro-batch in
    its own epoch folder. Both are written from one pass over a micro-batch. Lines are parsed where
    they are read; valid ones travel on as their id and time alone.
    """
    _use_disk_backed_state(spark)
    firsts = parsed_lines(lines).dropDuplicates(["line_id"])

    def split(df: DataFrame, epoch_id: int) -> None:
        df.persist()
        try:
            df.where("valid").select("line_id", "t").write.mode("overwrite").parquet(f"{clean}/epoch={epoch_id}")
            df.where("NOT valid").select("line_id", "file_name", "line_no", "batch_id", "value").write.mode(
                "overwrite"
            ).parquet(f"{quarantine}/epoch={epoch_id}")
        finally:
            df.unpersist()

    writer = firsts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(split)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
