"""Connected components of a large graph of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The links of one node are spread over up to so many join keys.
SPREAD = 64


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """``a, b`` and the smallest id among ``a`` and all its neighbours; a hub's links stay spread over many tasks."""
    part = F.pmod(F.xxhash64("b"), F.lit(SPREAD)).alias("part")
    links = links.select("a", "b", part)
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.collect_set("part").alias("parts"))
    return links.join(least.select("a", "least", F.explode("parts").alias("part")), ["a", "part"]).select("a", "b", "least")


def connected_components(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id, component`` for every id of ``links`` (columns ``a`` and ``b``): the smallest id it can reach.

    ``keep`` stores a table and returns what it stored; it cuts the lineage of
    every round. In a round every node first hands the smallest id it knows to
    its larger neighbours, then to its smaller ones. The number of links never
    grows, and chains halve, so a few rounds do. Ids linked with nothing but
    themselves are left out, and so are links with NULL.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = keep(links), None
    state = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    while (now := links.agg(*state).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        known = _with_least_neighbour(larger)
        moved = known.select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = keep(moved.unionByName(known.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
