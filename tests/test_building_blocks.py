"""Each building block over the whole landing tables, against its DuckDB statement."""

from __future__ import annotations

import pytest

from logweave.plans import building_blocks as bb

CASES = [
    (bb.word_counts, bb.WORD_COUNTS_SQL),
    (bb.time_counts, bb.TIME_COUNTS_SQL),
    (bb.time_index, bb.TIME_INDEX_SQL),
    (bb.time_cumulative, bb.TIME_CUMULATIVE_SQL),
    (bb.shard_ids, bb.SHARD_IDS_SQL),
    (bb.global_ids, bb.GLOBAL_IDS_SQL),
    (bb.rows_with_offsets, bb.ROWS_WITH_OFFSETS_SQL),
    (bb.sorted_times, bb.SORTED_TIMES_SQL),
    (bb.timeline_lines, bb.TIMELINE_LINES_SQL),
    (bb.cumulative_lines, bb.CUMULATIVE_LINES_SQL),
    (bb.group_lines, bb.GROUP_LINES_SQL),
    (bb.report_times, bb.REPORT_TIMES_SQL),
    (bb.key_value_round_trip, bb.KEY_VALUE_LINES_SQL),
    (bb.overwrite_round_trip, bb.NON_NEGATIVE_TIME_LINES_SQL),
    (bb.append_round_trip, bb.ALL_TIME_LINES_SQL),
    (bb.sorted_shards_round_trip, bb.SHARDED_TIMES_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_block_matches_duckdb(spark, same_as_sql, odd, build, sql):
    same_as_sql(build(spark, odd), sql, odd)


def test_sampled_times_are_valid_distinct_rows(spark, odd):
    rows = bb.sampled_times(spark, odd).collect()
    assert len(rows) == 100 and len({r.line_id for r in rows}) == 100
    valid = {(r.line_id, r.t) for r in bb._times(spark, odd).collect()}
    assert all((r.line_id, r.t) in valid for r in rows)
