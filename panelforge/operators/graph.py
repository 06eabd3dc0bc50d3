"""Connected components by alternating star contraction.

Every round replaces the links of a node by links to the smallest node it can
see, first among its larger neighbours and then among its smaller ones.  The
number of rounds grows with the logarithm of the longest chain, every step is a
combinable minimum plus an equi-join (so a node with very many links is split
by adaptive execution), and the loop ends only when no link changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.session import stored


def _contract(links: DataFrame) -> DataFrame:
    """One round over links (big, small) with big > small."""
    both = links.select(F.col("big").alias("x"), F.col("small").alias("y")).union(
        links.select(F.col("small").alias("x"), F.col("big").alias("y")))
    seen = both.groupBy("x").agg(F.min("y").alias("least")).select("x", F.least("least", "x").alias("least"))
    large = both.join(seen, "x").where(F.col("y") > F.col("x")).select(
        F.col("y").alias("big"), F.col("least").alias("small")).distinct()
    lowest = large.groupBy("big").agg(F.min("small").alias("least"))
    moved = large.join(lowest, "big").where(F.col("small") > F.col("least")).select(
        F.col("small").alias("big"), F.col("least").alias("small"))
    return lowest.select("big", F.col("least").alias("small")).union(moved).distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()
    return tuple(row)


def components_of_pairs(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of a pair that links two different nodes.

    ``component`` is the smallest node of the group.  Pairs with a null end or
    with equal ends link nothing and are left out.
    """
    a, b = F.col(left), F.col(right)
    links = stored(pairs.where(a != b).select(
        F.greatest(a, b).alias("big"), F.least(a, b).alias("small")).distinct(), "links")
    before = _state(links)
    while before[0]:
        links = stored(_contract(links), "links")
        now = _state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("big").alias("node"), F.col("small").alias("component")).union(
        links.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct())


def connected_components(edges: DataFrame, entity: str, attribute: str) -> DataFrame:
    """Label each entity with the smallest entity linked to it through shared attributes.

    ``edges`` holds (entity, attribute) pairs.  Returns (entity, component,
    size) for every entity with at least one edge.
    """
    e = stored(edges.select(F.col(entity).alias("v"), F.col(attribute).alias("a")).dropna().distinct(), "edges")
    first = e.groupBy("a").agg(F.min("v").alias("first"))
    groups = components_of_pairs(e.join(first, "a"), "v", "first")
    labels = e.select("v").distinct().join(groups, F.col("v") == F.col("node"), "left").select(
        "v", F.coalesce("component", "v").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("v").alias(entity), "component", "size")
