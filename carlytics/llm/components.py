"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node named in `links` (columns `a`, `b` of bigint).

    Returns `node`, `root`: the smallest node reachable. Alternates the large
    and small star steps, which re-link each node's neighbours to the smallest
    one, until all that is left are stars; long chains halve in every pass.
    Passes are cut off by `checkpoint()`. Links to itself, repeated links and
    an empty table are fine; a link with a null end is left out.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        ends = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("root")), F.struct(F.col("b").alias("node"), F.col("b").alias("root")))
        nodes = links.select(F.inline(ends)).groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("other"))
        nodes = nodes.checkpoint()
        # The steps keep connected what was, so once each node has one root, these are the components.
        if nodes.where("root <> other").isEmpty():
            return nodes.select("node", "root")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return (
        both.where("b > a")
        .join(least, "a")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (
        links.join(least, "a")
        .select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("x"))
        .select(F.col("x.a").alias("a"), F.col("x.least").alias("b"))
        .where("a <> b")
        .distinct()
    )
