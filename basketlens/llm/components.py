"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the component's smallest node, for every node but the roots.

    ``links`` has columns ``a`` and ``b``.  Each pass first hangs a node's larger
    neighbours on its smallest one, then does the same for the smaller ones;
    the passes end when every node hangs on its root, after about log(n).
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, seen = stored(pairs, "links"), None
    while (now := pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = now
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low))
        pairs = stored(small.distinct(), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
