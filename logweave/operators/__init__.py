"""DataFrame -> DataFrame building blocks."""

from logweave.operators.counting import (
    batch_range_check,
    count_by,
    count_by_time,
    distinct_time_summary,
    redelivered_lines,
)
from logweave.operators.lookup import lookup_by_key
from logweave.operators.merge import merge_counts, stored_counts
from logweave.operators.ordering import (
    compare_by_position,
    compare_numbered,
    number_rows,
    number_sorted,
    running_distinct,
    sort_global,
    sort_stable,
)
from logweave.operators.parsing import (
    classify_lines,
    line_validation_by_file,
    parse_times_lenient,
    parse_times_strict,
)
from logweave.operators.prefix import cumulative_count, index_times, ordered_prefix
from logweave.operators.sampling import draw_batches, sample_exact
from logweave.operators.shards import (
    attach_offsets,
    count_by_shard,
    global_group_ids,
    global_group_table,
    group_report,
    shard_and_sort,
    shard_group_ids,
    shard_group_table,
    shard_offsets,
    with_shard,
)
from logweave.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from logweave.operators.stable import materialize
from logweave.operators.tokens import extract_report_field, tokenize, top_counts, word_count, word_count_by, words

__all__ = [
    "approx_distinct", "approx_quantiles", "attach_offsets", "batch_range_check",
    "classify_lines", "compare_by_position", "compare_numbered", "number_sorted", "cumulative_count", "extract_report_field", "materialize", "sort_global", "count_by", "count_by_shard", "count_by_time",
    "distinct_time_summary", "draw_batches", "global_group_ids", "global_group_table",
    "group_report", "heavy_hitters", "index_times", "line_validation_by_file", "lookup_by_key",
    "merge_counts", "number_rows", "ordered_prefix", "parse_times_lenient", "parse_times_strict",
    "redelivered_lines", "running_distinct", "sample_exact", "shard_and_sort", "shard_group_ids",
    "shard_group_table", "shard_offsets", "sort_stable", "stored_counts", "tokenize",
    "top_counts", "with_shard", "word_count", "word_count_by", "words",
]
