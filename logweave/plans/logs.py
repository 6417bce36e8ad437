"""Jobs over the raw log table: validation, cleaning, summaries, samples and estimates.

A valid line is a whole signed decimal 32-bit integer (see logweave.functions.times).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.counting import (
    batch_range_check,
    count_by,
    distinct_time_summary,
    redelivered_lines,
)
from logweave.operators.ordering import running_distinct
from logweave.operators.parsing import (
    classify_lines,
    line_validation_by_file,
    parse_times_lenient,
    parse_times_strict,
)
from logweave.operators.sampling import sample_exact
from logweave.operators.sketches import approx_distinct, approx_quantiles
from logweave.plans.expected_sql import PARSED_SQL, with_prelude
from logweave.session import fresh_dir
from logweave.sources.sinks import refuse_overwriting_input
from logweave.sources.tables import read_table

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def clean_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, t`` for every valid row of ``log_lines`` (repeats kept)."""
    return parse_times_lenient(_log_lines(spark, tables_dir))


def strict_times(lines: DataFrame) -> DataFrame:
    """``line_id, t`` for a trusted log table; any unparsable or NULL line fails the job."""
    return parse_times_strict(lines)


def validation_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: ``n_rows, n_valid, n_rejected, n_null``."""
    return line_validation_by_file(_log_lines(spark, tables_dir))


def time_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``n_rows, n_valid, n_distinct, min_t, max_t``."""
    return distinct_time_summary(_log_lines(spark, tables_dir))


def redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that landed more than once, with their number of copies."""
    return redelivered_lines(_log_lines(spark, tables_dir))


def time_histogram_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, t, n``: valid items per file and time."""
    return count_by(parse_times_lenient(_log_lines(spark, tables_dir), keep=("file_name",)), "file_name", "t")


def running_distinct_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct valid line: distinct times seen so far in its file, in line order."""
    valid = parse_times_lenient(
        _log_lines(spark, tables_dir), keep=("line_id", "file_name", "line_no")
    ).dropDuplicates(["line_id"])
    return running_distinct(valid, col="t", by="file_name", order="line_no").select(
        "line_id", "file_name", "line_no", "t", "n_distinct"
    )


def batch_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per append batch: requested range and k against the valid times its lines hold."""
    return batch_range_check(read_table(spark, tables_dir, "log_batches"), _log_lines(spark, tables_dir))


def sample_lines(spark: SparkSession, tables_dir: str, k: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``k`` distinct log lines, uniform without replacement, fixed by ``seed``."""
    return sample_exact(_log_lines(spark, tables_dir), k, seed, key="line_id", cols=["line_id", "value"])


def approx_distinct_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_distinct``: HyperLogLog estimate of distinct valid times."""
    return approx_distinct(parse_times_lenient(_log_lines(spark, tables_dir), keep=()), "t")


def approx_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``p, t``: valid times at fixed percentiles, rank error at most 0.01%."""
    times = parse_times_lenient(_log_lines(spark, tables_dir), keep=())
    return approx_quantiles(times, "t", QUANTILE_PROBABILITIES)


def run_split_job(lines: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Split raw lines into a clean table and a quarantine; each line_id is handled once.

    Writes ``line_id, t`` of valid lines to ``clean_path`` and ``line_id, file_name, line_no,
    batch_id, value`` of rejected and NULL lines to ``quarantine_path``, replacing both, and
    returns the quarantine as written.
    """
    refuse_overwriting_input(lines, clean_path)
    refuse_overwriting_input(lines, quarantine_path)
    split = classify_lines(
        lines.select("line_id", "file_name", "line_no", "batch_id", "value").dropDuplicates(["line_id"])
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        split.where(F.col("outcome") == "valid").select("line_id", "t").write.mode("overwrite").parquet(clean_path)
        split.where(F.col("outcome") != "valid").select(
            "line_id", "file_name", "line_no", "batch_id", "value"
        ).write.mode("overwrite").parquet(quarantine_path)
    finally:
        split.unpersist()
    return lines.sparkSession.read.parquet(quarantine_path)


def split_valid_and_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split job over ``log_lines``, written below a fresh shared folder; returns the quarantine."""
    root = fresh_dir(spark, "split")
    return run_split_job(_log_lines(spark, tables_dir), f"{root}/clean", f"{root}/quarantine")


PARSE_TIMES_LENIENT_SQL = with_prelude("SELECT line_id, t FROM valid", PARSED_SQL)

LINE_VALIDATION_BY_FILE_SQL = with_prelude(
    """SELECT file_name, count(*) AS n_rows, count(t) AS n_valid,
       count(*) FILTER (WHERE value IS NOT NULL AND t IS NULL) AS n_rejected,
       count(*) FILTER (WHERE value IS NULL) AS n_null
FROM parsed GROUP BY file_name""",
    PARSED_SQL,
)

DISTINCT_TIME_COUNT_SQL = with_prelude(
    """SELECT count(*) AS n_rows, count(t) AS n_valid, count(DISTINCT t) AS n_distinct,
       min(t) AS min_t, max(t) AS max_t FROM parsed""",
    PARSED_SQL,
)

REDELIVERED_LINES_SQL = """
SELECT line_id, any_value(file_name) AS file_name, any_value(line_no) AS line_no, count(*) AS copies
FROM log_lines GROUP BY line_id HAVING count(*) > 1"""

TIME_HISTOGRAM_BY_FILE_SQL = with_prelude(
    "SELECT file_name, t, count(*) AS n FROM valid GROUP BY file_name, t", PARSED_SQL
)

RUNNING_DISTINCT_SQL = with_prelude(
    """SELECT l.line_id, l.file_name, l.line_no, l.t,
       (SELECT count(*) FROM firsts f WHERE f.file_name = l.file_name AND f.first_no <= l.line_no) AS n_distinct
FROM lines l""",
    PARSED_SQL,
    "\nlines AS (SELECT DISTINCT line_id, file_name, line_no, t FROM valid)",
    "\nfirsts AS (SELECT file_name, t, min(line_no) AS first_no FROM lines GROUP BY file_name, t)",
)

BATCH_RANGE_CHECK_SQL = with_prelude(
    """SELECT b.batch_id, b.k, CAST(b.range_hi AS BIGINT) - b.range_lo + 1 AS range_size,
       b.k > CAST(b.range_hi AS BIGINT) - b.range_lo + 1 AS over_request,
       count(v.t) AS n_valid, count(DISTINCT v.t) AS n_distinct,
       count(v.t) FILTER (WHERE v.t < b.range_lo OR v.t > b.range_hi) AS n_out_of_range
FROM log_batches b LEFT JOIN valid v ON v.batch_id = b.batch_id
GROUP BY b.batch_id, b.k, b.range_lo, b.range_hi""",
    PARSED_SQL,
)

SPLIT_QUARANTINE_SQL = with_prelude(
    """SELECT DISTINCT line_id, file_name, line_no, batch_id, value FROM parsed WHERE t IS NULL""",
    PARSED_SQL,
)
