"""Readers for parquet tables and plain-text folders, and plain-text sinks."""

from logweave.sources.sinks import (
    refuse_overwriting_input,
    sink_key_value,
    sink_lines_append,
    sink_lines_overwrite,
    sink_ordered_lines,
    sink_sorted_shards,
)
from logweave.sources.tables import read_table
from logweave.sources.text import (
    scan_key_value,
    scan_lines_in_order,
    scan_text_lines,
    scan_with_provenance,
)

__all__ = [
    "refuse_overwriting_input",
    "read_table",
    "scan_key_value",
    "scan_lines_in_order",
    "scan_text_lines",
    "scan_with_provenance",
    "sink_key_value",
    "sink_lines_append",
    "sink_lines_overwrite",
    "sink_ordered_lines",
    "sink_sorted_shards",
]
