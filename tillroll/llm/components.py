"""Connected components of a link table, computed by alternating star contractions.

Links stay distributed: each round is two joins and one checkpoint, a hub with very many links is
pre-aggregated to its smallest neighbour before it is shuffled, and only a row count and a checksum
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import shared_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links(a, b)`` that is not the smallest of its component: ``(node, root)``.

    ``root`` is the smallest node that can be reached over links in either direction.  Repeated
    links and links from a node to itself change nothing, links with a null end are ignored, and
    an empty table gives an empty one.
    """
    shared_dir(links.sparkSession)
    edges = _downwards(links.select("a", "b").where("a is not null and b is not null"))
    edges = edges.checkpoint()
    seen = None
    while (now := _checksum(edges)) != seen:
        seen = now
        edges = _to_smallest(_to_smallest(edges, upwards=True), upwards=False).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downwards(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    ``upwards`` moves the larger neighbours (over links in both directions), else the smaller
    neighbours and the node itself.
    """
    around = edges.select("a", "b")
    if upwards:
        around = around.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = around.join(least, "a")
    if upwards:
        return _downwards(moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
    return _downwards(moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))))


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
