"""Intermediate tables kept on shared storage, so that a lost executor costs no work twice."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweave.session import fresh_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written once below spark.checkpoint.dir and read back.

    The plan behind it runs a single time and its lineage ends here.
    """
    spark = table.sparkSession
    path = fresh_dir(spark, f"llm/{name}")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
