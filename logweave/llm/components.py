"""Connected components of a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its least id.

    Each round links every id to the least one around it (large star, then small star), which
    shortens all paths at once, until every link points at its component's least id. A centre
    with very many links costs its task a running minimum, not a gathered list.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        new = stored(small.union(low.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "links")
        # Done once every id has one link, and only to ids that have none themselves.
        ends = new.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("out")), F.struct(F.col("b").alias("id"), F.lit(0).alias("out")))).alias("end"))
        ends = ends.select("end.*").groupBy("id").agg(F.sum("out").alias("out"), F.count("*").alias("n"))
        unsettled = ends.where("out > 1 OR (out = 1 AND n > 1)")
        edges = new
        if unsettled.isEmpty():
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
