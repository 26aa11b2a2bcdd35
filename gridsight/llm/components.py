"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsight.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) for edges ``a``, ``b`` of longs.

    Each round takes the smallest label among a node's neighbours and then that label's own label,
    so that chains halve. Rounds end when no label changes; every round's labels are stored.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        step = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("next"))
        moved = stored(step.join(jump, "to").select("node", "old", F.least("to", "next").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
