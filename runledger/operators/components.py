"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.session import reliable_checkpoint


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _star(links: DataFrame) -> DataFrame:
    """Link every ``b`` of ``links`` (a, b) to the least node beside its ``a``."""
    # Materialised, the minima are a plain input of the join, so that Spark can split the rows of a hub.
    least = reliable_checkpoint(links.groupBy("a").agg(F.min("b").alias("least")))
    return links.join(least, "a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"), F.col("a").alias("via"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); ``component`` is the
    least node that can be reached, the node itself included.

    Links are re-hung in turns to the least neighbour of their greater and of
    their lesser end, until every component is a star around its least node.
    That takes a number of turns that grows with the logarithm of the longest
    chain, and never more links than there were.
    """
    ordered = lambda df: df.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    links = reliable_checkpoint(ordered(links))
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Greater neighbours of each node move to the least node around it.
        large = ordered(_star(both).where(F.col("a") > F.col("via")).select("a", "b"))
        large = reliable_checkpoint(large)
        # Lesser neighbours of each node, and the node, move to the least of them.
        small = _star(large)
        own = small.select(F.col("via").alias("a"), "b")
        links = reliable_checkpoint(ordered(small.select("a", "b").unionByName(own)))
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
