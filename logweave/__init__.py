"""logweave: batch and streaming log and text analytics as Spark DataFrame jobs.

The library cleans raw log lines into typed times, counts, sorts and shards them, builds
timelines and running totals, numbers groups of equal times without sending the data through
one task, counts words, draws exact-size samples, compares ordered datasets, merges counts into
stored tables, keeps counts current on streams and reads and writes plain-text reports.

Modules:
  functions  column expressions (time parsing, tokens, shards, report lines)
  sources    readers for parquet tables and plain-text folders, and text sinks
  operators  DataFrame -> DataFrame building blocks
  plans      whole jobs: read tables, run operators, write reports
  streaming  Structured Streaming versions of the counting jobs
"""

__version__ = "0.1.0"
