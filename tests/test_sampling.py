"""Exact-size samples and batch draws."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from logweave.operators.sampling import draw_batches, sample_exact
from logweave.plans import logs


def test_sample_has_k_distinct_ids_and_is_reproducible(spark, odd):
    a = logs.sample_lines(spark, odd, k=1000, seed=7)
    rows = a.collect()
    assert len(rows) == 1000 and len({r.line_id for r in rows}) == 1000
    again = logs.sample_lines(spark, odd, k=1000, seed=7)
    assert sorted(r.line_id for r in again.collect()) == sorted(r.line_id for r in rows)
    other = logs.sample_lines(spark, odd, k=1000, seed=8)
    assert sorted(r.line_id for r in other.collect()) != sorted(r.line_id for r in rows)


def test_sample_keeps_values_and_ignores_partitioning(spark, odd):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    a = sample_exact(lines, 300, 3, cols=["line_id", "value"])
    b = sample_exact(lines.repartition(11), 300, 3, cols=["line_id", "value"])
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    joined = a.join(lines.select("line_id", F.col("value").alias("v")).distinct(), "line_id")
    assert joined.where(~F.col("value").eqNullSafe(F.col("v"))).count() == 0


def test_sample_larger_than_table_returns_all(spark):
    df = spark.createDataFrame([(i, str(i)) for i in range(10)] * 2, "line_id long, value string")
    assert sample_exact(df, 1000, 1).count() == 10


def test_sample_is_roughly_uniform(spark):
    df = spark.createDataFrame([(i, None) for i in range(20)], "line_id long, value string")
    hits = collections.Counter()
    for seed in range(200):
        hits.update(r.line_id for r in sample_exact(df, 5, seed).collect())
    # Each id is expected 50 times in 200 draws of 5 out of 20.
    assert all(25 <= hits[i] <= 80 for i in range(20))


def _batches(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, range_lo int, range_hi int, k int")


def test_draws_are_distinct_and_in_range(spark):
    rows = [(1, 10, 19, 3), (2, -5, 5, 11), (3, 100, 102, 5), (4, 0, 1_000_000, 2000)]
    got = draw_batches(_batches(spark, rows), seed=11).collect()
    per = collections.defaultdict(list)
    for r in got:
        per[r.batch_id].append(r.t)
    assert sorted(per[1]) == sorted(set(per[1])) and len(per[1]) == 3 and all(10 <= t <= 19 for t in per[1])
    assert sorted(per[2]) == list(range(-5, 6))
    # k above the range size gives lo .. lo+k-1.
    assert sorted(per[3]) == [100, 101, 102, 103, 104]
    assert len(set(per[4])) == 2000 and all(0 <= t <= 1_000_000 for t in per[4])


def test_draws_in_small_chunks_stay_exact_and_reproducible(spark):
    rows = [(1, 0, 999, 600), (2, 5, 5000, 37)]
    a = draw_batches(_batches(spark, rows), seed=5, chunk=64).collect()
    b = draw_batches(_batches(spark, rows).repartition(3), seed=5, chunk=64).collect()
    assert sorted((r.batch_id, r.t) for r in a) == sorted((r.batch_id, r.t) for r in b)
    one = [r.t for r in a if r.batch_id == 1]
    assert len(one) == len(set(one)) == 600 and all(0 <= t <= 999 for t in one)


def test_draws_are_roughly_uniform(spark):
    hits = collections.Counter()
    for seed in range(100):
        hits.update(r.t for r in draw_batches(_batches(spark, [(1, 0, 9, 3)]), seed=seed).collect())
    assert all(15 <= hits[v] <= 48 for v in range(10))  # 30 expected per value


def test_draw_job_appends_in_written_order(spark, tmp_path):
    from logweave.plans.batches import run_batch_draw_job

    batches = spark.createDataFrame(
        [(1, "logs/a.log", 0, 9, 3, "2026-01-02 00:00:00"), (2, "logs/a.log", 100, 109, 2, "2026-01-01 00:00:00")],
        "batch_id long, file_name string, range_lo int, range_hi int, k int, written_ts string",
    ).withColumn("written_ts", F.col("written_ts").cast("timestamp"))
    root = str(tmp_path / "files")
    run_batch_draw_job(spark, batches, root, seed=1)
    run_batch_draw_job(spark, batches, root, seed=2)
    read = spark.read.text(root).where(F.col("file_name") == "logs/a.log").select(
        F.input_file_name().alias("f"), F.monotonically_increasing_id().alias("i"), "value"
    )
    values = [int(r.value) for r in read.orderBy("f", "i").collect()]
    assert len(values) == 10
    assert all(v >= 100 for v in values[:2]) and all(v < 10 for v in values[2:5])


def test_drawn_log_files_read_back_in_write_order(spark, tmp_path):
    from logweave.plans.batches import read_drawn_lines, run_batch_draw_job

    batches = spark.sql("SELECT 1L AS batch_id, 'logs/a b.txt' AS file_name, timestamp'2026-01-01' AS written_ts, 5 AS range_lo, 9 AS range_hi, 3L AS k")
    drawn = []
    for seed in (1, 2):
        drawn += [str(r.t) for r in run_batch_draw_job(spark, batches, str(tmp_path), seed).collect()]
    lines = read_drawn_lines(spark, str(tmp_path)).orderBy("file_name", "line_order").collect()
    assert [(r.file_name, r.value) for r in lines] == [("logs/a b.txt", t) for t in drawn]
