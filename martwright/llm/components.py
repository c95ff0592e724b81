"""Connected components of a link table, as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): component is the smallest node reachable.

    Each round hands every node's neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones, until nothing changes; the rounds needed grow with the
    logarithm of the longest path. Links may repeat, point either way or lead from a node to
    itself; links with a null end are ignored. A node with very many links is only ever
    aggregated and joined, both of which Spark splits. Each round is checkpointed.
    """
    shared_dir(links.sparkSession)
    edges = (links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = (both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        larger = larger.where("u <> v").distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u")
        edges = (smaller.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(smallest.select("u", F.col("m").alias("v"))).where("u <> v").distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
