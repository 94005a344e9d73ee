"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecraft.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each step gives a node the smallest label among its neighbours, then the label of that label, so
    the number of steps grows with the logarithm of a component's width rather than with the width.
    Steps are written to the shared folder. Links of a node with very many neighbours are reduced to
    minima before they are shuffled, and no step gathers the neighbours of a node.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(links.select(F.explode(ways).alias("way")).select("way.a", "way.b"), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("least"))
                    .select(F.col("a").alias("node"), F.least("a", "least").alias("label")), "labels")
    while True:
        seen = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("least"))
        nearer = stored(labels.join(seen, F.col("node") == F.col("a"))
                        .select("node", "label", F.least("label", "least").alias("next")), "nearer")
        jump = nearer.select(F.col("node").alias("__node"), F.col("next").alias("__next"))
        moved = stored(nearer.join(jump, F.col("next") == F.col("__node"))
                       .select("node", F.col("__next").alias("next"), (F.col("__next") != F.col("label")).alias("moved")), "labels")
        labels = moved.select("node", F.col("next").alias("label"))
        if moved.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
