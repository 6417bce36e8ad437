"""Each building block applied to the landing tables on its own.

These jobs run one operator (or one sink followed by a read-back) over the whole log or prose
table, so every operator can be run, timed and checked at table scale by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.counting import count_by_time
from logweave.operators.ordering import sort_global
from logweave.operators.parsing import parse_times_lenient
from logweave.operators.prefix import cumulative_count, index_times
from logweave.operators.sampling import sample_exact
from logweave.operators.shards import (
    attach_offsets,
    count_by_shard,
    global_group_ids,
    group_report,
    shard_group_ids,
    shard_offsets,
    with_shard,
)
from logweave.operators.stable import materialize
from logweave.operators.tokens import extract_report_field, word_count
from logweave.plans.grouping import NUM_SHARDS, SHARDS_SQL
from logweave.plans.expected_sql import PARSED_SQL, TOKENS_SQL, with_prelude
from logweave.plans.timeline import cumulative_report, timeline_report
from logweave.session import fresh_dir
from logweave.sources.sinks import sink_key_value, sink_lines_append, sink_lines_overwrite, sink_sorted_shards
from logweave.sources.tables import read_table
from logweave.sources.text import scan_text_lines


def _times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_times_lenient(read_table(spark, tables_dir, "log_lines"))


def _prose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prose_lines")


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n`` over ``prose_lines`` (no output written)."""
    return word_count(_prose(spark, tables_dir))


def time_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``t, n`` per distinct valid time."""
    return count_by_time(_times(spark, tables_dir))


def time_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``idx, t, n``: 0-based index of each distinct valid time."""
    return index_times(materialize(time_counts(spark, tables_dir))).select("idx", "t", "n")


def time_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``t, cum``: valid items at or before each time."""
    return cumulative_count(materialize(time_counts(spark, tables_dir)))


def shard_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, shard, t, group_id`` for every valid row (sharded numbering)."""
    return shard_group_ids(_times(spark, tables_dir)).select("line_id", "shard", "t", "group_id")


def global_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, t, group_id`` for every valid row (global dense rank from 1)."""
    return global_group_ids(_times(spark, tables_dir)).select("line_id", "t", "group_id")


def rows_with_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, shard, t, start_index``: each valid row with its shard's start index."""
    times = _times(spark, tables_dir)
    offsets = shard_offsets(count_by_shard(times, "t", NUM_SHARDS))
    return attach_offsets(with_shard(times, "t", NUM_SHARDS), offsets).select("line_id", "shard", "t", "start_index")


def sorted_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pos, t``: all valid times in one ascending order."""
    return sort_global(_times(spark, tables_dir), "t", ["line_id"]).select("pos", "t")


def sampled_times(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    """``line_id, t``: ``k`` distinct valid lines drawn uniformly for ``seed``."""
    return sample_exact(_times(spark, tables_dir), k, seed, key="line_id", cols=["line_id", "t"])


def timeline_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``t, line``: the timeline sentence of each distinct valid time."""
    return timeline_report(_times(spark, tables_dir)).select("t", "line")


def cumulative_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``t, line``: the cumulative line of each distinct valid time."""
    return cumulative_report(_times(spark, tables_dir)).select("t", "line")


def group_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``shard, t, line``: the sharded group sentence of every valid row."""
    return group_report(_times(spark, tables_dir), "t", NUM_SHARDS).select("shard", "t", "line")


def report_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``field``: the time field (field 5) of every sharded group sentence."""
    return extract_report_field(group_lines(spark, tables_dir), "line", 5)


def key_value_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written as ``word<TAB>n`` lines and read back as ``value``."""
    path = fresh_dir(spark, "key_value")
    sink_key_value(word_count(_prose(spark, tables_dir)), path, "word", "n")
    return scan_text_lines(spark, path)


def overwrite_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative times written first, then replaced by the non-negative ones; read back."""
    path = fresh_dir(spark, "overwrite")
    times = _times(spark, tables_dir)
    sink_lines_overwrite(times.where(F.col("t") < 0), path, "t")
    sink_lines_overwrite(times.where(F.col("t") >= 0), path, "t")
    return scan_text_lines(spark, path)


def append_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative times written first, the rest appended; read back."""
    path = fresh_dir(spark, "append")
    times = _times(spark, tables_dir)
    sink_lines_overwrite(times.where(F.col("t") < 0), path, "t")
    sink_lines_append(times.where(F.col("t") >= 0), path, "t")
    return scan_text_lines(spark, path)


def sorted_shards_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid times written as one ascending folder per shard; read back as ``shard, t``."""
    path = fresh_dir(spark, "sorted_shards")
    sink_sorted_shards(with_shard(_times(spark, tables_dir), "t", NUM_SHARDS), path, "t", tiebreak=["line_id"])
    return spark.read.text(path).select("shard", F.col("value").cast("int").alias("t"))


WORD_COUNTS_SQL = with_prelude("SELECT word, count(*) AS n FROM tokens GROUP BY word", TOKENS_SQL)
TIME_COUNTS_SQL = with_prelude("SELECT t, count(*) AS n FROM valid GROUP BY t", PARSED_SQL)
TIME_INDEX_SQL = with_prelude(
    "SELECT CAST(row_number() OVER (ORDER BY t) - 1 AS BIGINT) AS idx, t, n FROM (SELECT t, count(*) AS n FROM valid GROUP BY t)",
    PARSED_SQL,
)
TIME_CUMULATIVE_SQL = with_prelude(
    "SELECT t, CAST(sum(n) OVER (ORDER BY t) AS BIGINT) AS cum FROM (SELECT t, count(*) AS n FROM valid GROUP BY t)",
    PARSED_SQL,
)
SHARD_IDS_SQL = with_prelude(
    """SELECT line_id, shard, t,
       CAST(start_index + dense_rank() OVER (PARTITION BY shard ORDER BY t) - 1 AS BIGINT) AS group_id
FROM sharded JOIN offsets USING (shard)""",
    PARSED_SQL,
    SHARDS_SQL,
)
GLOBAL_IDS_SQL = with_prelude(
    "SELECT line_id, t, CAST(dense_rank() OVER (ORDER BY t) AS BIGINT) AS group_id FROM valid", PARSED_SQL
)
ROWS_WITH_OFFSETS_SQL = with_prelude(
    "SELECT line_id, shard, t, start_index FROM sharded JOIN offsets USING (shard)", PARSED_SQL, SHARDS_SQL
)
SORTED_TIMES_SQL = with_prelude(
    "SELECT CAST(row_number() OVER (ORDER BY t) AS BIGINT) AS pos, t FROM valid", PARSED_SQL
)
TIMELINE_LINES_SQL = with_prelude(
    """SELECT t, printf('%d : at time %d %d item(s) recorded.', row_number() OVER (ORDER BY t) - 1, t, n) AS line
FROM (SELECT t, count(*) AS n FROM valid GROUP BY t)""",
    PARSED_SQL,
)
CUMULATIVE_LINES_SQL = with_prelude(
    "SELECT t, printf('%d :%d', sum(n) OVER (ORDER BY t), t) AS line FROM (SELECT t, count(*) AS n FROM valid GROUP BY t)",
    PARSED_SQL,
)
GROUP_LINES_SQL = with_prelude(
    """SELECT shard, t, printf('group %d : at time %d one log item recorded.',
       start_index + dense_rank() OVER (PARTITION BY shard ORDER BY t) - 1, t) AS line
FROM sharded JOIN offsets USING (shard)""",
    PARSED_SQL,
    SHARDS_SQL,
)
REPORT_TIMES_SQL = with_prelude("SELECT CAST(t AS VARCHAR) AS field FROM valid", PARSED_SQL)
KEY_VALUE_LINES_SQL = with_prelude(
    "SELECT word || chr(9) || count(*) AS value FROM tokens GROUP BY word", TOKENS_SQL
)
NON_NEGATIVE_TIME_LINES_SQL = with_prelude("SELECT CAST(t AS VARCHAR) AS value FROM valid WHERE t >= 0", PARSED_SQL)
ALL_TIME_LINES_SQL = with_prelude("SELECT CAST(t AS VARCHAR) AS value FROM valid", PARSED_SQL)
SHARDED_TIMES_SQL = with_prelude("SELECT shard, t FROM sharded", PARSED_SQL, SHARDS_SQL)
