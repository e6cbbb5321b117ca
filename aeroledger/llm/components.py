"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.llm.storage import kept, passing_tables, stored


def components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id it is connected with) of every end of a link (a, b).

    Two steps alternate until nothing changes: first the larger neighbours of
    every node, then its smaller ones, are hung on the smallest node among them.
    Paths shrink by about half in each round, and no node's neighbours are ever gathered.
    """
    with passing_tables(links.sparkSession):
        return _components(links)


def _components(links: DataFrame) -> DataFrame:
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges), None
    while (now := edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        # As tables of their own, the minima don't tie the joins to their partitions, so Spark can split frequent nodes.
        hung = both.join(stored(least), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = stored(hung.distinct())
        least = stored(hung.groupBy("a").agg(F.min("b").alias("least")))
        onward = hung.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(onward.unionByName(least.withColumnRenamed("least", "b")).distinct())
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return kept(edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots))
