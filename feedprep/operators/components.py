"""Groups of rows that are linked, directly or over others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedprep.session import stage


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node it is linked with, for every
    node of ``links`` (a, b) that isn't the smallest of its group.

    Links are redirected to smaller and smaller nodes until each group is a
    star around its smallest one. A node with very many links is only ever
    asked for its smallest neighbour, and rounds grow with the logarithm of the
    longest chain.
    """
    star = stage(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct(), "links")
    before = None
    while True:
        # Larger neighbours of each node move to the smallest node near it.
        both = star.unionByName(star.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        moved = both.join(least, "high").where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
        moved = moved.distinct()
        # Smaller neighbours of each node, and the node, move to the smallest of them.
        least = moved.groupBy("high").agg(F.min("low").alias("least"))
        near = moved.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        star = stage(near.unionByName(least.withColumnRenamed("least", "low")).where("high > low").distinct(), "links")
        now = star.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return star.select(F.col("high").alias("node"), F.col("low").alias("group"))
        before = now
