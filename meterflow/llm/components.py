"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it is linked with, of every node in `links`.

    `links` has two columns of node ids, in any order and with repeats; rows
    with a null are ignored. Every pass hangs each node's larger neighbours,
    then its smaller ones, on the smallest of them, until each component is a
    star around its smallest node. Only minima are gathered per node, so a node
    with very many links isn't held by one task, and the number of links never
    grows.
    """
    a, b = links.columns
    edges = checkpointed(links.where(F.col(a) != F.col(b))
                         .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = checkpointed(smaller.unionByName(smallest.withColumnRenamed("m", "v")).distinct())
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
