"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.workspace import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """Each ``node`` of the links (``a``, ``b``) with its ``component``, the smallest node connected with it.

    Every round links each node's larger neighbours to its smallest one, then each
    node's smaller neighbours likewise, until all point to the smallest node of
    their component. A round cuts the lineage by a checkpoint in the shared folder.
    """
    shared_root(links.sparkSession)
    stars = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before:
            return stars.toDF("node", "component").unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        stars = small.select("l.a", "l.b").filter("a != b").distinct().checkpoint()
