"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.tables import staged


def drawn_in(links: DataFrame) -> DataFrame:
    """Fewer links that connect the same nodes.

    Each node keeps the link to its smallest neighbour, and its other smaller neighbours are
    linked to that one instead. Where many nodes share their neighbours, as in a group of
    copies, these links are the same for all and fall together.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    down = down.withColumn("least", F.min("b").over(Window.partitionBy("a")))
    return down.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                       F.col("least").alias("b")).dropDuplicates()


def components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: ``node``, ``component``.

    ``links`` has the long columns ``a`` and ``b``. Every round points each node at the
    smallest node its neighbours point at, then follows the pointers once more, so the
    number of rounds grows with the logarithm of the longest path. Links and labels stay
    in tables; nodes with many links are combined before they are shuffled.
    """
    links = staged(drawn_in(links), "drawn-links")
    edges = staged(links.union(links.select("b", "a")), "links")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    labels = staged(labels, "components")
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        pulled = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        # The node that a label names may itself have learnt of a smaller one.
        hooks = pulled.groupBy("old").agg(F.min("component").alias("hooked"))
        merged = pulled.join(hooks, "old").select("node", F.col("old"), F.least("component", "hooked").alias("component"))
        merged = staged(merged, "components")
        ends = merged.select(F.col("node").alias("end"), F.col("component").alias("beyond"))
        jumped = staged(merged.join(ends, merged["component"] == ends["end"], "left").select(
            "node", "old", F.least("component", "beyond").alias("component")), "components")
        if jumped.where("component != old").isEmpty():
            return jumped.select("node", "component")
        labels = jumped.select("node", "component")
