"""Streaming jobs end with the batch answers and survive a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from logweave.operators.counting import count_by_time
from logweave.operators.parsing import parse_times_lenient
from logweave.operators.tokens import word_count
from logweave.plans.timeline import cumulative_report
from logweave.streaming import (
    current_counts,
    land_stream,
    start_clean_times,
    start_cumulative_timeline,
    start_time_histogram,
    start_word_count,
)
from logweave.streaming.jobs import cumulative_report_from_counts, parsed_lines, read_cumulative_report


def _land(df, landing, pieces):
    """Append df in `pieces` steps so the stream sees several arrivals."""
    ids = df.withColumn("_piece", F.pmod(F.xxhash64("line_id"), F.lit(pieces)))
    for p in range(pieces):
        ids.where(F.col("_piece") == p).drop("_piece").write.mode("append").parquet(landing)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_histogram_restart_neither_loses_nor_repeats(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    landing, ck, table = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "counts")
    first, second = lines.where(F.col("batch_id") % 2 == 0), lines.where(F.col("batch_id") % 2 == 1)
    _land(first, landing, 3)
    start_time_histogram(spark, land_stream(spark, landing, lines.schema, 2), ck, table, available_now=True).awaitTermination()
    _land(second, landing, 2)
    # A new query on the same checkpoint picks up where the first stopped.
    start_time_histogram(spark, land_stream(spark, landing, lines.schema, 2), ck, table, available_now=True).awaitTermination()
    _same(current_counts(spark, table, "t"), count_by_time(parse_times_lenient(lines, keep=())))


def test_compacted_counts_equal_the_batch_counts(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    landing, ck, table = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "counts")
    _land(lines.where(F.col("batch_id") % 2 == 0), landing, 4)
    start_time_histogram(
        spark, land_stream(spark, landing, lines.schema, 1), ck, table, available_now=True, compact_every=2
    ).awaitTermination()
    _land(lines.where(F.col("batch_id") % 2 == 1), landing, 3)
    start_time_histogram(
        spark, land_stream(spark, landing, lines.schema, 1), ck, table, available_now=True, compact_every=3
    ).awaitTermination()
    snapshots = spark.read.parquet(table + "_snapshots").select("upto").distinct().count()
    assert snapshots >= 2
    _same(current_counts(spark, table, "t"), count_by_time(parse_times_lenient(lines, keep=())))


def test_word_count_stream(spark, odd, tmp_path):
    prose = spark.read.parquet(f"{odd}/prose_lines.parquet")
    landing = str(tmp_path / "in")
    _land(prose, landing, 4)
    start_word_count(
        spark, land_stream(spark, landing, prose.schema, 1), str(tmp_path / "ck"), str(tmp_path / "wc"), available_now=True
    ).awaitTermination()
    _same(current_counts(spark, str(tmp_path / "wc"), "word"), word_count(prose))


def test_cumulative_stream_across_a_restart(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    landing, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    counts, report = str(tmp_path / "c"), str(tmp_path / "report")
    early, late = lines.where(F.col("batch_id") % 3 != 0), lines.where(F.col("batch_id") % 3 == 0)
    _land(early, landing, 3)
    start_cumulative_timeline(
        spark, land_stream(spark, landing, lines.schema, 2), ck, counts, report, available_now=True
    ).awaitTermination()
    _same(read_cumulative_report(spark, report), cumulative_report(parse_times_lenient(early, keep=())))
    # Older lines arrive after a restart: totals at and after their times must grow.
    _land(late, landing, 2)
    start_cumulative_timeline(
        spark, land_stream(spark, landing, lines.schema, 2), ck, counts, report, available_now=True
    ).awaitTermination()
    _same(read_cumulative_report(spark, report), cumulative_report(parse_times_lenient(lines, keep=())))


def test_clean_stream_drops_replayed_lines(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    landing, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "q")
    _land(lines, landing, 2)
    start_clean_times(spark, land_stream(spark, landing, lines.schema, 1), ck, clean, quarantine, available_now=True).awaitTermination()
    # A replayed chunk arrives later: every copy must be dropped.
    lines.limit(500).write.mode("append").parquet(landing)
    start_clean_times(spark, land_stream(spark, landing, lines.schema, 1), ck, clean, quarantine, available_now=True).awaitTermination()
    got = spark.read.parquet(clean).select("line_id", "t")
    assert got.count() == got.select("line_id").distinct().count()
    _same(got, parse_times_lenient(lines).distinct())
    q = spark.read.parquet(quarantine)
    assert q.count() == q.select("line_id").distinct().count()
    assert got.count() + q.count() == lines.select("line_id").distinct().count()


def _kept_keys(query) -> int:
    return query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"]


def test_streams_look_each_line_up_in_their_state_once(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    landing = str(tmp_path / "in")
    _land(lines, landing, 2)
    cleaned = start_clean_times(
        spark, land_stream(spark, landing, lines.schema, 1), str(tmp_path / "ck"), str(tmp_path / "clean"),
        str(tmp_path / "q"), available_now=True,
    )
    cleaned.awaitTermination()
    assert _kept_keys(cleaned) == lines.select("line_id").distinct().count()
    timeline = start_cumulative_timeline(
        spark, land_stream(spark, landing, lines.schema, 1), str(tmp_path / "ck2"), str(tmp_path / "c"),
        str(tmp_path / "report"), available_now=True,
    )
    timeline.awaitTermination()
    assert _kept_keys(timeline) == parse_times_lenient(lines, keep=()).distinct().count()
    # The report's files hold its lines in ascending order of time.
    told = [int(r.value.split(":")[1]) for r in spark.read.text(str(tmp_path / "report")).withColumn(
        "part", F.input_file_name()).withColumn("at", F.monotonically_increasing_id()).orderBy("part", "at").collect()]
    assert told == sorted(told)


def test_time_counts_are_kept_on_disk(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    landing = str(tmp_path / "in")
    _land(lines, landing, 1)
    query = start_time_histogram(
        spark, land_stream(spark, landing, lines.schema), str(tmp_path / "ck"), str(tmp_path / "n"), available_now=True
    )
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for name in query.recentProgress[-1]["stateOperators"][0]["customMetrics"])


def test_the_cumulative_report_sorts_its_times_once(spark, tmp_path, capsys):
    times = [(-70_000, 2), (-1, 1), (0, 3), (65_535, 1), (65_536, 4), (2_147_483_647, 1)]
    spark.createDataFrame(times, "t int, n bigint").repartition(3).write.parquet(str(tmp_path / "n"))
    report = cumulative_report_from_counts(spark.read.parquet(str(tmp_path / "n")))
    assert [(r.t, r.cum) for r in report.collect()] == [
        (-70_000, 2), (-1, 3), (0, 6), (65_535, 7), (65_536, 11), (2_147_483_647, 12)
    ]
    capsys.readouterr()
    cumulative_report_from_counts(spark.read.parquet(str(tmp_path / "n"))).explain()
    sorts = [line for line in capsys.readouterr().out.splitlines() if "Sort [" in line and " t#" in line]
    assert len(sorts) == 1


def test_valid_lines_travel_without_their_text(spark, odd):
    parsed = parsed_lines(spark.read.parquet(f"{odd}/log_lines.parquet"))
    assert parsed.where("valid").count() > 0
    assert parsed.where("valid AND coalesce(file_name, value) IS NOT NULL").count() == 0
    assert parsed.where("NOT valid AND file_name IS NULL").count() == 0
