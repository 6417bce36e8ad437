"""Materializing a DataFrame that a plan reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweave.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used for derived tables (such as the distinct times with their counts) that a plan reads
    on several branches: without it, each branch would rescan and recompute the raw input,
    since column pruning makes the branches differ and their shuffles cannot be shared. The
    checkpoint is reliable, so a lost executor does not force a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
