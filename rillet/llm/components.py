"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, path: str) -> DataFrame:
    """``(node, component)`` for every node of ``links`` ``(a, b)``; the
    component is its smallest node.

    Links are turned into stars around smaller and smaller nodes, alternately
    from both ends (Kiveris et al., 2014), until none changes; that takes a
    number of steps that grows with the logarithm of the longest chain.  Each
    step is written below the new folder ``path``, so a lost executor costs one
    step.  No step gathers a node's links in one place."""
    spark = links.sparkSession
    links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct() \
        .write.parquet(f"{path}/step=0")
    before, step = None, 0
    while True:
        links = spark.read.parquet(f"{path}/step={step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        # Every larger neighbour of a node goes to the smallest of its neighbours and itself.
        both = links.union(links.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        # Every smaller neighbour, and the node, go to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select("b", "m").union(least.select("a", "m"))
                 .toDF("a", "b").where("a <> b").distinct())
        step += 1
        small.write.parquet(f"{path}/step={step}")
