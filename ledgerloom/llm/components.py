"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(``vertex``, ``component``) for each vertex of an edge between two others.

    ``edges`` has the number columns ``u`` and ``v``.  The component is its
    smallest vertex.  Each round hooks every vertex's neighbours to its
    smallest neighbour, first the larger and then the smaller ones, until only
    stars are left; the rounds grow with the logarithm of the longest path.
    Each is written to the shared folder, so a lost executor costs one round.
    So are the smallest neighbours: Spark splits a skewed key only in a join of
    two tables, and the middle of a large star is such a key.
    """
    larger, smaller = F.greatest("u", "v"), F.least("u", "v")
    edges = stored(edges.where("u != v").select(larger.alias("u"), smaller.alias("v")).distinct(), "edges")
    before = _summary(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least")), "least")
        up = stored(both.join(least, "u").where("v > u").select(
            F.col("v").alias("u"), F.col("least").alias("v")).distinct(), "larger")
        least = stored(up.groupBy("u").agg(F.min("v").alias("least")), "least")
        down = up.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")),
        )).alias("e")).select("e.*").where("u != v").distinct()
        edges = stored(down, "edges")
        after = _summary(edges)
        if after == before:
            return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct())
        before = after


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
