"""Numbering groups of equal log times, through hash shards or globally.

The sharded job sends each valid time to shard (t AND 0x7FFFFFFF) mod 4, sorts every shard,
gives each shard a 1-based start index (1 + rows of lower shards) and numbers the groups of
equal times in a shard from its start index, one sentence per log item:
``group <id> : at time <t> one log item recorded.``. Because offsets count rows and ids count
distinct times, ids leave gaps between shards. The global job numbers groups from 1 over all
times, with no gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import report_field
from logweave.operators.ordering import compare_numbered, number_rows, sort_stable
from logweave.operators.parsing import parse_times_lenient
from logweave.operators.shards import count_by_shard, group_report, shard_offsets
from logweave.plans.expected_sql import PARSED_SQL, with_prelude
from logweave.session import fresh_dir
from logweave.sources.sinks import refuse_overwriting_input, sink_key_value
from logweave.sources.tables import read_table
from logweave.sources.text import scan_lines_in_order

NUM_SHARDS = 4


def offset_table(times: DataFrame, num_shards: int = NUM_SHARDS) -> DataFrame:
    """``key, shard, start_index`` with key = ``shard-<s>``, one row per non-empty shard."""
    return _named_offsets(shard_offsets(count_by_shard(times, "t", num_shards)))


def _named_offsets(offsets: DataFrame) -> DataFrame:
    return offsets.select(
        F.concat(F.lit("shard-"), F.col("shard").cast("string")).alias("key"), "shard", "start_index"
    )


def run_sharded_grouping_job(
    spark: SparkSession, lines: DataFrame, output: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Write, below ``output`` and replacing earlier runs:

    - ``sorted/shard=<s>/``: the valid times of each non-empty shard, ascending;
    - ``offsets/``: one ``shard-<s><TAB><start_index>`` line per non-empty shard;
    - ``report/shard=<s>/``: the report lines of each shard in ascending t.

    Returns ``line_id, shard, t, group_id, line`` per valid row. The per-row report is
    computed once, range-sorted by (shard, t, line_id) and checkpointed; both sorted outputs
    are written from that checkpoint.
    """
    refuse_overwriting_input(lines, output)
    # All three outputs are emptied first: a stop in between leaves no report of an earlier run.
    for part in ("sorted", "offsets", "report"):
        spark.createDataFrame([], "value string").write.mode("overwrite").text(f"{output}/{part}")
    times = parse_times_lenient(lines)
    report = group_report(times, "t", num_shards)
    stable = sort_stable(report.select("line_id", "shard", "t", "group_id", "line"), ["shard", "t", "line_id"])
    # A partitioned write sorts each task by the partition column; with the full order given
    # here that sort keeps t ascending inside each shard.
    in_order = stable.sortWithinPartitions("shard", "t", "line_id")
    in_order.select("shard", F.col("t").cast("string").alias("value")).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("shard").text(f"{output}/sorted")
    # The sorted checkpoint holds every valid row with its shard: count there, not in the raw lines.
    offsets = _named_offsets(shard_offsets(stable.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))))
    sink_key_value(offsets, f"{output}/offsets", "key", "start_index", mode="overwrite")
    in_order.select("shard", F.col("line").alias("value")).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("shard").text(f"{output}/report")
    return stable


def run_global_grouping_job(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Replace ``output`` with the global group report in ascending t across ordered part files.

    Returns ``line_id, t, group_id, line`` per valid row, from the sorted checkpoint the file
    was written from.
    """
    refuse_overwriting_input(lines, output)
    report = group_report(parse_times_lenient(lines), "t", None)
    stable = sort_stable(report.select("line_id", "t", "group_id", "line"), ["t", "line_id"])
    stable.select(F.col("line").alias("value")).write.mode("overwrite").text(output)
    return stable


def run_grouping_order_check(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Write the global group report to ``output``, read it back in file and line order and
    compare field 5 of every line, position by position, with the sorted valid times.

    One row: ``n_lines, n_expected, n_mismatch``; every position counts, the longer side's
    extra lines included.
    """
    run_global_grouping_job(spark, lines, output)
    return check_report_order(spark, lines, output)


def check_report_order(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Compare a written global group report with the times of ``lines``, sorted anew."""
    times = parse_times_lenient(lines)
    expected = number_rows(times.select(F.col("t").alias("v"), "line_id"), ["v", "line_id"])
    read_back = scan_lines_in_order(spark, output).select(
        report_field("value", 5).try_cast("int").alias("v"), "line_order"
    )
    diffs = compare_numbered(number_rows(read_back, ["line_order"]), expected, "v")
    count = F.count(F.lit(1))
    return spark.range(1).select(
        read_back.agg(count).scalar().alias("n_lines"),
        expected.agg(count).scalar().alias("n_expected"),
        diffs.agg(count).scalar().alias("n_mismatch"),
    )


def sharded_grouping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sharded grouping job over ``log_lines``, written below a fresh shared folder."""
    lines = read_table(spark, tables_dir, "log_lines")
    return run_sharded_grouping_job(spark, lines, fresh_dir(spark, "sharded_grouping"))


def global_grouping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global grouping job over ``log_lines``, written to a fresh shared folder."""
    lines = read_table(spark, tables_dir, "log_lines")
    return run_global_grouping_job(spark, lines, fresh_dir(spark, "global_grouping"))


def grouping_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end order check of the global grouping job over ``log_lines``."""
    lines = read_table(spark, tables_dir, "log_lines")
    return run_grouping_order_check(spark, lines, fresh_dir(spark, "grouping_check"))


SHARDS_SQL = """
sharded AS (SELECT line_id, t, CAST((t & 2147483647) % 4 AS INTEGER) AS shard FROM valid),
sizes AS (SELECT shard, count(*) AS n FROM sharded GROUP BY shard),
offsets AS (SELECT shard, CAST(1 + sum(n) OVER (ORDER BY shard) - n AS BIGINT) AS start_index FROM sizes)"""

SHARDED_GROUPING_SQL = with_prelude(
    """SELECT line_id, shard, t, group_id, printf('group %d : at time %d one log item recorded.', group_id, t) AS line
FROM (SELECT line_id, shard, t,
             CAST(start_index + dense_rank() OVER (PARTITION BY shard ORDER BY t) - 1 AS BIGINT) AS group_id
      FROM sharded JOIN offsets USING (shard))""",
    PARSED_SQL,
    SHARDS_SQL,
)

GLOBAL_GROUPING_SQL = with_prelude(
    """SELECT line_id, t, group_id, printf('group %d : at time %d one log item recorded.', group_id, t) AS line
FROM (SELECT line_id, t, CAST(dense_rank() OVER (ORDER BY t) AS BIGINT) AS group_id FROM valid)""",
    PARSED_SQL,
)

GROUPING_ORDER_CHECK_SQL = with_prelude(
    "SELECT count(*) AS n_lines, count(*) AS n_expected, CAST(0 AS BIGINT) AS n_mismatch FROM valid",
    PARSED_SQL,
)

COUNT_BY_SHARD_SQL = with_prelude("SELECT shard, n FROM sizes", PARSED_SQL, SHARDS_SQL)

SHARD_OFFSETS_SQL = with_prelude("SELECT shard, start_index FROM offsets", PARSED_SQL, SHARDS_SQL)

SHARD_AND_SORT_SQL = with_prelude(
    "SELECT shard, CAST(row_number() OVER (PARTITION BY shard ORDER BY t) AS BIGINT) AS pos, t FROM sharded",
    PARSED_SQL,
    SHARDS_SQL,
)

SORT_TIMES_GLOBAL_SQL = with_prelude(
    "SELECT CAST(row_number() OVER (ORDER BY t) AS BIGINT) AS pos, t FROM valid", PARSED_SQL
)

KEY_VALUE_OFFSETS_SQL = with_prelude(
    "SELECT 'shard-' || shard AS key, start_index AS n FROM offsets", PARSED_SQL, SHARDS_SQL
)
