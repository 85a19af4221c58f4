"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in the columns ``a`` and ``b`` of ``edges``.

    Each round takes the smallest label among neighbours and then the label of that label, so long chains shrink quickly.
    Labels are written to the checkpoint folder after each round; only a count of changes reaches the driver.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    for _ in range(rounds):
        heard = both.join(labels, both["a"] == labels["id"]).select(F.col("b").alias("id"), "component")
        nearer = heard.union(labels).groupBy("id").agg(F.min("component").alias("component"))
        far = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        fresh = nearer.join(far, "component", "left").select("id", F.coalesce(F.least("next", "component"), "component").alias("component")).checkpoint()
        changed = fresh.join(labels.withColumnRenamed("component", "old"), "id").where("component <> old").limit(1).count()
        labels = fresh
        if not changed:
            return labels
    raise RuntimeError(f"components still change after {rounds} rounds")
