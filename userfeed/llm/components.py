"""Connected components of links between documents, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userfeed.llm.lineage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) per linked node, root being the smallest node of its component.

    ``links`` holds pairs (a, b) in any direction. A step replaces a node's links by links to its smallest neighbour,
    found by a partial aggregate, so a node with very many links is no single task's work. Links stay spread over the
    cluster; the driver sees one number per step.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # Large star: a node's larger neighbours are linked to the smallest of it and its neighbours.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        # Small star: a node's smaller neighbours, and itself, are linked to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = cut_lineage(large.join(least, "a").select(F.inline(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
        ).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
        before = now
