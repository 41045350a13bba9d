"""Connected components of a graph held in a DataFrame, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored


def connected(links: DataFrame) -> DataFrame:
    """Smallest node of each linked node's component: (node, root), for nodes other than roots.

    ``links`` has two bigint columns, ``a`` and ``b``; direction, repeats and
    loops do not matter, and rows with a NULL are ignored. Each round hangs every
    node's neighbours onto the smallest one known, and the rounds needed grow
    with the logarithm of the longest chain.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        # Larger neighbours of a node move to the smallest neighbour (or the node itself) ...
        around = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = around.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = around.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        # ... then a node and its smaller neighbours move to the smallest of those.
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        moved = larger.join(least, "node")
        smaller = moved.where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")
