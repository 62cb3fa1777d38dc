"""Connected groups of a link table, by alternating star contraction.

Each round points every node's larger neighbours, then its smaller ones, at the
smallest node it sees; the number of rounds grows with the logarithm of the
longest chain. A node's smallest neighbour comes from a partial aggregation and
is joined back, so a node with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.sources.sinks import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``.

    ``links`` has two columns of one type, the ends of each link, in either
    order; repeated links, links of a node to itself and links with a null end
    are allowed and add nothing (a node with no other link isn't returned).
    ``component`` is the smallest node reachable.
    """
    spark = links.sparkSession
    left, right = links.columns
    edges = _written(spark, links.select(
        F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))))
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        stars = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = stars.groupBy("u").agg(F.min("v").alias("m"))
        edges = _written(spark, stars.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                         .union(smallest))


def _written(spark, edges: DataFrame) -> DataFrame:
    return cut_lineage(spark, edges.distinct(), "links")
