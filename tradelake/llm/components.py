"""Connected components of a graph given as a table of links.

Large-star and small-star steps alternate: each replaces a node's links by links to the
smallest node it knows, so every component shrinks to a star around its smallest node in a few
steps. No step gathers a node's neighbours; only minima are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tradelake.llm.frames import settled


def _to_smallest(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per node ``a``, the smallest of itself and its neighbours, joined to its links.

    The join key is renamed through an expression, so that Spark deals out both sides anew
    and can split the partitions of a node with very many links.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select(
        F.hex("a").alias("node"), F.least("a", "low").alias("low"))
    return links.withColumn("node", F.hex("a")).join(smallest, "node"), smallest


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    joined, _ = _to_smallest(both)
    return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    joined, _ = _to_smallest(links)
    moved = joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    kept = links.groupBy("a").agg(F.min("b").alias("b"))
    return moved.unionByName(kept).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected(links: DataFrame) -> DataFrame:
    """``links`` has the long columns ``a`` and ``b``. Returns ``node`` and ``component`` (the
    smallest node reachable) for every node that has a link to another one."""
    links = settled(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _digest(links)
    while before[0]:
        links = settled(_small_star(_large_star(links)))
        after = _digest(links)
        if after == before:
            break
        before = after
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
