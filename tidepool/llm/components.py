"""Connected components of a link table by alternating large-star and small-star steps.

A step points every neighbour of a node at the smallest node nearby, so the depth of each component
shrinks by a constant factor. Minima are partial aggregates and the joins are plain equi-joins, which
adaptive execution splits where a node has very many links. Nothing but two totals per step reaches
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.store import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node id reachable from each linked node: node, component. ``links`` has columns a and b."""
    links = materialise(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        links = materialise(small.select("x.*").where("a <> b").distinct(), "links")
        total = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if total == seen:
            break
        seen = total
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))
