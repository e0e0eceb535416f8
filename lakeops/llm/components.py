"""Connected components of a graph of links, with DataFrame joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node and component.

    ``links`` has the columns a and b. In each round a node takes the smallest label around it and then that
    label's own label, so the rounds grow with the logarithm of the longest path. Rounds are checkpointed.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        around = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(around, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        jump = labels.select(F.col("node").alias("at"), F.col("component").alias("next"))
        after = lower.join(jump, F.col("low") == F.col("at")).select(
            "node", "old", F.least("low", "next").alias("component")).checkpoint()
        labels = after.select("node", "component")
        if after.where("old > component").isEmpty():
            return labels
