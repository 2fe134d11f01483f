"""Connected components of a large link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every node that has a link.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest
    neighbour, then its smaller ones. Each step replaces links by links to smaller nodes and keeps
    what is connected, so the number of links does not grow and stars are left at the end. Nodes are
    whole numbers; null ends and links of a node to itself are ignored. Each round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    low, high = F.least(a, b).alias("low"), F.greatest(a, b).alias("high")
    now = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).select(low, high).distinct().checkpoint()
    mark = None
    for _ in range(max_rounds):
        ends = now.select(F.col("low").alias("node"), F.col("high").alias("other")).union(now.select("high", "low"))
        least = ends.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = now.select(F.col("low").alias("node"), F.col("high").alias("other")).join(least, "node").select(F.col("least").alias("low"), F.col("other").alias("high"))
        large = large.distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high").select(F.explode(F.array(F.struct(F.col("least").alias("low"), F.col("high")), F.struct(F.col("least").alias("low"), F.col("low").alias("high")))).alias("link"))
        now = small.select("link.low", "link.high").where("low != high").distinct().checkpoint()
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(now.select("low", "low").distinct())
        mark = seen
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
