"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import stored


def with_least(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with `least`, the smallest of a and its neighbours b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: columns node, root, its smallest node.

    `links` has columns a and b, of one type that can be ordered.  Every node
    hands its larger neighbours to the smallest one it knows, then its smaller
    ones, in turns, until each component is a star around its smallest node.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        # Hand on larger neighbours.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Hand on smaller ones, and oneself; each edge now leads from the larger node to the smaller.
        smaller = with_least(larger)
        edges = stored(
            smaller.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
            .distinct(),
            "links",
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
