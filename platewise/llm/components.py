"""Connected components of a link table, by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.sizing import join_measured, stored


def _all_stars(edges: DataFrame) -> bool:
    """True if every node points to one lower node that points to none."""
    roles = edges.selectExpr("stack(2, hi, 1, 0, lo, 0, 1) AS (node, up, down)")
    roles = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not roles.agg(F.max(F.expr("up > 1 or (up = 1 and down = 1)"))).first()[0]


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id it is linked to, directly or not) of every linked id.

    ``links`` holds pairs of ids in its first two columns. Each pass ties all
    neighbours of a node to their smallest, first those above it, then those below;
    long chains halve each time. A node may have any number of links.
    """
    a, b = links.columns[:2]
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    edges, rows = stored(edges.distinct())
    while not _all_stars(edges):
        both = edges.selectExpr("stack(2, hi, lo, lo, hi) AS (node, near)")
        smallest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        edges = join_measured(both.where("near > node"), smallest, "node", at_most=2 * rows).select(F.col("near").alias("hi"), F.col("root").alias("lo"))
        edges, rows = stored(edges.distinct())
        lowest = edges.groupBy("hi").agg(F.min("lo").alias("root"))
        edges = join_measured(edges, lowest, "hi", at_most=rows).selectExpr("stack(2, lo, root, hi, root) AS (hi, lo)")
        edges, rows = stored(edges.where("hi != lo").distinct())
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(edges.select("lo", "lo").distinct())
