"""Merging new counts into a stored count table by upsert, exactly once per source.

A stored table is a folder with three kinds of sub-folders:

- ``counts/run=<r>/part=<p>``: the counts (key, n) of the keys that hash to part p, as merge r
  left them;
- ``sources/run=<r>``: the sources (batches, files) that merge r has added;
- ``commits/version=<v>``: one small file that names the merge and, for each part, the run that
  holds it.

A merge writes the parts it touches as new folders and its list of sources, and only then the
file of the next version. Readers follow the newest version, so a merge that stops earlier
leaves the table as it was, and a source is either counted in full or not at all. Nothing that
is stored is ever replaced; folders no version in use names can be deleted by whoever keeps
the table. One merge may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Parts of a new table; choose about one part per few million distinct keys.
DEFAULT_PARTS = 16

# One row per part, and one with _MERGE as its part for the merge itself.
_COMMIT = "part int, held_by string, run string, parts int"
_MERGE = -1


def _newest(spark: SparkSession, path: str) -> tuple[int, list, list]:
    """The newest version, its rows (one per part) and the names of all merges so far."""
    try:
        commits = spark.read.schema(f"{_COMMIT}, version int").parquet(f"{path}/commits")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return 0, [], []
        raise
    version = commits.agg(F.max("version")).first()[0]
    rows = commits.where((F.col("version") == version) | (F.col("part") == _MERGE)).collect() if version else []
    held = [row for row in rows if row.version == version and row.part != _MERGE]
    return version or 0, held, [row.run for row in rows if row.part == _MERGE]


def _held_counts(spark: SparkSession, path: str, commit: list, key_type: DataType) -> DataFrame:
    """``part, key, n`` of the parts that the rows of a version name."""
    schema = f"key {key_type.simpleString()}, n bigint"
    if not commit:
        return spark.createDataFrame([], f"part int, {schema}")
    folders = [f"{path}/counts/run={row.held_by}/part={row.part}" for row in commit]
    counts = spark.read.schema(f"{schema}, part int").option("basePath", f"{path}/counts").parquet(*folders)
    return counts.select("part", "key", "n")


def committed(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    """What finished merges have written below ``<path>/<table>/run=<r>``, all together."""
    _, _, merges = _newest(spark, path)
    if not merges:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/{table}/run={run}" for run in merges]
    return spark.read.schema(schema).option("basePath", f"{path}/{table}").parquet(*folders).drop("run")


def merged_sources(spark: SparkSession, path: str, source_type: DataType) -> DataFrame:
    """``source``: every source that the stored table contains, also those without any count."""
    return committed(spark, path, "sources", f"source {source_type.simpleString()}")


def not_merged(spark: SparkSession, path: str, rows: DataFrame, source: str) -> DataFrame:
    """The ``rows`` whose source is not in the stored table yet; NULL is a source of its own."""
    merged = merged_sources(spark, path, rows.schema[source].dataType).withColumnRenamed("source", "_merged")
    return rows.join(merged, F.col(source).eqNullSafe(F.col("_merged")), "left_anti")


def merge_counts(
    spark: SparkSession,
    path: str,
    increments: DataFrame,
    key: str,
    source: str,
    n: str = "n",
    parts: int = DEFAULT_PARTS,
    sources: DataFrame | None = None,
    run: str | None = None,
) -> None:
    """Upsert ``increments`` (rows of key, source, n) into the stored table at ``path``.

    Counts of a key are added to the stored count or inserted when the key is new; a negative
    ``n`` takes away, and keys that come to 0 are gone. Increments of a source that is merged
    already are ignored; filter the raw rows with ``not_merged`` first, so that they are not
    even counted. ``sources`` holds every source of this merge in its column ``source``, so
    that one without any count is known as merged too (default: the sources of the
    increments). ``parts`` sets the layout of a new table; an existing table keeps its own.
    ``run`` names the merge, for callers that store more beside the counts (see committed).
    """
    version, held, _ = _newest(spark, path)
    parts = held[0].parts if held else parts
    run = run or uuid.uuid4().hex
    key_type = increments.schema[key].dataType
    fresh = not_merged(spark, path, increments, source).where(F.col(key).isNotNull()).select(
        F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part"),
        F.col(key).alias("key"), F.col(source).alias("source"), F.col(n).cast("bigint").alias("n"),
    )
    # Written first: the parts it touches decide which stored parts are read.
    fresh_path = f"{path}/increments/run={run}"
    fresh.write.parquet(fresh_path)
    fresh = spark.read.schema(fresh.schema).parquet(fresh_path)
    added = fresh.select("source") if sources is None else not_merged(spark, path, sources.select("source"), "source")
    added.distinct().write.parquet(f"{path}/sources/run={run}")
    touched = {row.part for row in fresh.select("part").distinct().collect()}  # at most `parts`
    if touched:
        before = _held_counts(spark, path, [row for row in held if row.part in touched], key_type)
        counts = before.unionByName(fresh.drop("source")).groupBy("part", "key").agg(F.sum("n").alias("n"))
        # Splitting by (part, key) lets several tasks write one large part.
        counts.repartitionByRange("part", "key").write.partitionBy("part").parquet(f"{path}/counts/run={run}")

    holders = {row.part: row.held_by for row in held} | dict.fromkeys(touched, run) | {_MERGE: run}
    rows = [(part, holder, run, parts) for part, holder in sorted(holders.items())]
    spark.createDataFrame(rows, _COMMIT).coalesce(1).write.parquet(f"{path}/commits/version={version + 1}")


def stored_counts(spark: SparkSession, path: str, key_type: DataType, key: str = "key") -> DataFrame:
    """The merged count table: ``key, n``."""
    _, held, _ = _newest(spark, path)
    counts = _held_counts(spark, path, held, key_type)
    return counts.where(F.col("n") != 0).select(F.col("key").alias(key), "n")
