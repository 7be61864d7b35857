"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is its smallest node.

    Every node takes the smallest label among its neighbours, then the label of its label, until
    nothing changes. The second step halves the distance to the smallest node each time, so long
    chains need few rounds. Each round is written to the shared folder, and only the count of
    changes reaches the driver.
    """
    scratch = Scratch(edges.sparkSession, "components")
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = scratch.save(both.filter("a <> b").distinct(), "edges")
    labels = scratch.save(both.groupBy("a").agg(F.min("b").alias("b"))
                          .select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels-0")
    step, changed = 0, labels.count()
    while changed:
        step += 1
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, labels.node == near.a).select(
            "node", "component", F.least("component", "near").alias("next"))
        target = labels.select(F.col("node").alias("at"), F.col("component").alias("further"))
        moved = closer.join(target, closer.next == target["at"]).select(
            "node", F.least("next", "further").alias("component"), (F.col("component") != F.least("next", "further"))
            .alias("changed"))
        moved = scratch.save(moved, f"labels-{step}")
        changed = moved.filter("changed").count()
        scratch.drop(f"labels-{step - 1}")
        labels = moved.drop("changed")
    scratch.drop("edges")
    return labels
