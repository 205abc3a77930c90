"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.llm.common import durable


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Links
    never grow in number, and a node with very many links is only ever
    aggregated and joined on, never gathered.
    """

    def facts(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    stars = durable(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    )
    seen = facts(stars)
    while True:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(stars.select("low", "high"))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("first"))
        larger = (
            both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("first").alias("low")).where("high > low").distinct()
        )
        least = larger.groupBy("high").agg(F.min("low").alias("first"))
        stars = durable(
            larger.join(least, "high").select(F.col("low").alias("high"), F.col("first").alias("low"))
            .union(least).where("high > low").distinct()
        )
        before, seen = seen, facts(stars)
        if seen == before:
            return stars.toDF("node", "component").union(stars.select("low", "low").distinct())
