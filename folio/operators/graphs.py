"""Graphs given as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import shared_folder


def connected(links: DataFrame) -> DataFrame:
    """Components of a graph: every node of ``links`` (a, b) with the smallest node it reaches.

    Labels spread along the links and then jump to their labels' labels, so
    the number of rounds grows with the logarithm of a component's width.
    """
    shared_folder(links.sparkSession)  # checkpoints go where all workers can read them
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        spread = labels.join(near, labels["node"] == near["a"]).select("node", "label", F.least("label", "near").alias("new"))
        far = labels.select(F.col("node").alias("new"), F.col("label").alias("far"))
        moved = spread.join(far, "new").select("node", F.least("new", "far").alias("label"), F.col("label").alias("old")).checkpoint()
        labels = moved.select("node", "label")
        if moved.where("label != old").isEmpty():
            return labels
