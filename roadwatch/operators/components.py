"""Connected components of a table of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it can reach.

    ``links`` has two BIGINT columns ``a`` and ``b``.  Returns ``node`` and
    ``component``, one row per node that has a link to another node; nulls
    and links of a node to itself are ignored, and repeated links count once.

    Each round hangs a node's larger neighbours on its smallest neighbour and
    then does the same with the smaller ones, until the links no longer
    change (Kiveris et al., "Connected Components in MapReduce and Beyond").
    The number of rounds grows with the logarithm of the longest chain.
    Smallest neighbours are found with a partial aggregate and joined back,
    so a node with very many links is not gathered in one task.  Every round
    is written to the session's checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = ends.distinct().checkpoint()
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.union(found.select("component", "component").distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()
