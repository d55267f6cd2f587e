"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.joins import join_one_per_key
from ratewise.session import stored


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``links``.

    ``links`` has two columns of one orderable type, in any order and with
    repeats. Alternates two steps until nothing changes: join every larger
    neighbour to a node's smallest neighbour, then every smaller one. Each step
    is a grouped minimum and a join, so a node with very many links is summed
    before the shuffle and split by the join. Each round is written to the
    shared folder.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()
        before = now
        both = links.union(links.select("b", "a"))
        low = _smallest_neighbour(both).select("a", F.least("a", "low").alias("low"))
        larger = join_one_per_key(both, low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _smallest_neighbour(larger)
        smaller = join_one_per_key(larger, low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        links = stored(smaller.union(low.select("a", "low")).distinct(), "links")
