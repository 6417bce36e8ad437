"""Structured Streaming versions of the counting and cleaning jobs.

Each job reads arriving parquet files from a landing folder, keeps its state in Spark's state
store (checkpointed below the given checkpoint folder, so a restart neither loses nor repeats
input) and publishes its output from ``foreachBatch``. Every micro-batch writes into its own
``epoch=<id>`` folder with overwrite, so a replayed micro-batch replaces its own output instead
of adding to it.
"""

from logweave.streaming.hours import read_hour_counts, start_hour_counts
from logweave.streaming.jobs import (
    compact_counts,
    current_counts,
    land_stream,
    start_clean_times,
    start_cumulative_timeline,
    start_time_histogram,
    start_word_count,
)

__all__ = [
    "compact_counts",
    "current_counts",
    "land_stream",
    "read_hour_counts",
    "start_clean_times",
    "start_cumulative_timeline",
    "start_hour_counts",
    "start_time_histogram",
    "start_word_count",
]
