"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every node of edges ``(a, b)``; a component is named by its smallest id.

    Each round ties larger neighbours of a node to its smallest neighbour, then smaller
    ones likewise, until every node hangs directly on the smallest of its component.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .where("high != low").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        state = now
        ends = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        lowest = ends.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        larger = (ends.where("other > node").join(lowest, "node")
                  .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = stored(smaller.union(lowest).where("high != low").distinct(), "links")
