"""The log reports of a folder of plain-text log files.

The lines carry no ids and need none: equal times are alike in every report, so all reports
are written from the counts per time, and no raw line is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.reports import cumulative_line, group_line, timeline_line
from logweave.operators.counting import count_by_time
from logweave.operators.parsing import parse_times_lenient
from logweave.operators.prefix import index_times
from logweave.operators.stable import materialize
from logweave.sources.sinks import refuse_overwriting_input, sink_ordered_lines
from logweave.sources.text import scan_text_lines

# Lines of the group report that one task writes.
ROWS_PER_TASK = 1 << 22


def positions(ranked: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``pos, t, group_id`` per log item in ascending t, from ``t, n, idx, cum`` per distinct time.

    Positions 1, 2, 3, ... are cut into blocks of ``rows_per_task``, one task each, in order.
    Each time is dealt to the blocks it reaches into and repeated there, so a time that holds
    a third of all items is written by a third of the tasks.
    """
    first, size = F.col("cum") - F.col("n"), F.lit(rows_per_task)
    last_block = F.floor((F.col("cum") - 1) / size)
    dealt = ranked.select("t", "idx", "cum", first.alias("first"), F.explode(F.sequence(F.floor(first / size), last_block)).alias("block"))
    total = ranked.agg(F.max("cum")).first()[0] or 1
    blocks = dealt.repartitionById(-(-total // rows_per_task), F.col("block").cast("int")).sortWithinPartitions("first")
    start = F.greatest(F.col("first"), F.col("block") * size) + 1
    end = F.least(F.col("cum"), (F.col("block") + 1) * size)
    return blocks.select(F.explode(F.sequence(start, end)).alias("pos"), "t", (F.col("idx") + 1).alias("group_id"))


def run_text_reports(spark: SparkSession, folder: str, output: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Write, below ``output``, the reports of the valid times in the text files of ``folder``:

    - ``timeline/``: ``<idx> : at time <t> <n> item(s) recorded.`` per distinct time;
    - ``cumulative/``: ``<cum> :<t>`` per distinct time;
    - ``groups/``: ``group <id> : at time <t> one log item recorded.`` per valid line;

    all in ascending t across ordered part files. Reports of an earlier run are emptied first,
    so a stop in between leaves none of them. Lines that are no times are dropped. Returns the
    group report: ``pos, t, group_id, line``.
    """
    lines = scan_text_lines(spark, folder)
    refuse_overwriting_input(lines, output)
    for report in ("timeline", "cumulative", "groups"):
        spark.createDataFrame([], "value string").write.mode("overwrite").text(f"{output}/{report}")
    ranked = materialize(index_times(materialize(count_by_time(parse_times_lenient(lines, keep=())))))
    sink_ordered_lines(ranked, f"{output}/timeline", timeline_line("idx", "t", "n"), ["t"])
    sink_ordered_lines(ranked, f"{output}/cumulative", cumulative_line("cum", "t"), ["t"])
    groups = positions(ranked, rows_per_task).select("pos", "t", "group_id", group_line("group_id", "t").alias("line"))
    groups.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{output}/groups")
    return groups
