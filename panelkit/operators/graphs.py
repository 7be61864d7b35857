"""Connected components of graphs given as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.sources.stages import ScratchTable


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node next to it, or to the node itself."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("smallest"))
    return both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("smallest"))
    others = down.join(smallest, "a").filter("b > smallest").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    return others.unionAll(smallest.select("a", F.col("smallest").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Links have no direction; repeated ones, loops and nulls do no harm, and a node that is only linked to
    itself is left out. Two steps take turns: each node ties its larger neighbours, then its smaller
    ones, to the smallest node it knows. Components end as stars around their smallest node, after a
    number of rounds that grows with the logarithm of the longest chain. Every round is written to
    shared storage, which keeps the plan short and lets a lost executor cost one round at most.
    """
    table = ScratchTable(links.select("a", "b").filter("a <> b").distinct(), "links")
    before = None
    while True:
        mark = table.read().agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return table.read().select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                table.read().select(F.col("b"), F.col("b")).distinct())
        before = mark
        moved = ScratchTable(_small_star(_large_star(table.read()).distinct()).distinct(), "links")
        table.drop()
        table = moved
