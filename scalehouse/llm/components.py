"""Connected components of a link table, as alternating large-star and small-star steps.

Each step points nodes at the smallest node among their neighbours with a grouped minimum and a join,
so no task ever holds a node's neighbours together and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scalehouse.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) in either direction: one row per linked node that is not its component's smallest.

    Returns id and component, the smallest id that the node reaches.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(moved.unionByName(low.withColumnRenamed("m", "v")).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state
