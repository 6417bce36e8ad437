"""Command line for the batch jobs, for use with spark-submit.

    spark-submit --py-files logweave.zip -m logweave word-count IN OUT
    python -m logweave timeline /landing/log_lines.parquet /reports/timeline

Inputs are parquet tables (or, for word-count with --text, a folder of text files); outputs
are folders. Every job prints how many rows it reported.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from logweave.session import RECOMMENDED_CONF


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="logweave", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="job", required=True)
    wc = sub.add_parser("word-count", help="token counts as word<TAB>n lines; refuses an existing output")
    wc.add_argument("input")
    wc.add_argument("output")
    wc.add_argument("--text", action="store_true", help="input is a folder of text files")
    for name, text in [
        ("timeline", "per distinct valid time: '<idx> : at time <t> <n> item(s) recorded.'"),
        ("cumulative", "per distinct valid time: '<cum> :<t>'"),
        ("sharded-grouping", "sorted shards, offset table and group report through four hash shards"),
        ("global-grouping", "group report numbered globally, in ascending time"),
        ("sort-times", "all valid times in ascending order"),
        ("shard-and-sort", "one ascending folder per hash shard"),
        ("shard-offsets", "the shard offset table"),
    ]:
        job = sub.add_parser(name, help=text)
        job.add_argument("log_lines", help="parquet table of raw log lines")
        job.add_argument("output")
    split = sub.add_parser("split", help="clean table and quarantine of raw log lines")
    split.add_argument("log_lines")
    split.add_argument("clean")
    split.add_argument("quarantine")
    draw = sub.add_parser("draw-batches", help="append each batch's drawn times to its log file")
    draw.add_argument("log_batches", help="parquet table of append batches")
    draw.add_argument("output")
    draw.add_argument("--seed", type=int, required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"logweave-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    from logweave.plans import batches, grouping, logs, sorting, timeline, wordcount

    if args.job == "word-count":
        result = wordcount.run_word_count_job(
            spark, args.input, args.output, input_format="text" if args.text else "parquet"
        )
    elif args.job == "split":
        result = logs.run_split_job(spark.read.parquet(args.log_lines), args.clean, args.quarantine)
    elif args.job == "draw-batches":
        result = batches.run_batch_draw_job(spark, spark.read.parquet(args.log_batches), args.output, args.seed)
    else:
        jobs = {
            "timeline": timeline.run_log_timeline_job,
            "cumulative": timeline.run_log_cumulative_job,
            "sharded-grouping": grouping.run_sharded_grouping_job,
            "global-grouping": grouping.run_global_grouping_job,
            "sort-times": sorting.run_sort_times_job,
            "shard-and-sort": sorting.run_shard_and_sort_job,
            "shard-offsets": sorting.run_shard_offsets_job,
        }
        result = jobs[args.job](spark, spark.read.parquet(args.log_lines), args.output)
    print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
