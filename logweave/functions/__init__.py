"""Column expressions used by the operators."""

from logweave.functions.reports import cumulative_line, group_line, timeline_line
from logweave.functions.text import TOKEN_PATTERN, report_field, tokens
from logweave.functions.times import (
    is_time,
    minutes_since,
    parse_time,
    parse_time_or_fail,
    shard_of,
    time_bucket,
)

__all__ = [
    "TOKEN_PATTERN",
    "cumulative_line",
    "group_line",
    "is_time",
    "minutes_since",
    "parse_time",
    "parse_time_or_fail",
    "report_field",
    "shard_of",
    "time_bucket",
    "timeline_line",
    "tokens",
]
