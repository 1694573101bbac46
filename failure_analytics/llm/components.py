"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failure_analytics.llm.common import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to the smallest node around it."""
    if large:
        around = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        keep = F.col("b") > F.col("a")
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        keep = F.lit(True)
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = around.join(least, "a").where(keep)
    moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Alternates two steps that link nodes to ever smaller neighbours until every
    node is linked to the smallest of its component. No node's neighbours are
    gathered into one row. Each round is written to the shared folder.
    """
    links = written(links.where("a <> b"), "links")
    state = None
    while True:
        links = written(_star(_star(links, large=True), large=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct()
    )
