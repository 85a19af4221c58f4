"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.session import checkpoint_root


def connected_components(edges: DataFrame, rounds: int = 100) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in the columns ``a`` and ``b`` of ``edges``.

    Alternating stars: first every node links its larger neighbours to the smallest one, then its smaller neighbours and
    itself. Both steps keep components as they are, and after a few rounds (their number grows with the logarithm of the
    longest chain) each id links to its smallest one alone. Only minima are computed per node, which combine before the
    shuffle, so a node with very many neighbours never lands whole in one task. Each round is checkpointed; the driver
    sees two numbers of it.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    alone = pairs.where("a = b").select("a").distinct()
    stars, before = pairs.where("a <> b").distinct().checkpoint(), None
    for _ in range(rounds):
        both = stars.union(stars.select("b", "a"))
        centre = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("centre"))
        large = both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("centre").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("centre"))
        moved = large.join(smallest, "a").where("b <> centre").select(F.col("b").alias("a"), F.col("centre").alias("b"))
        stars = moved.union(smallest).distinct().checkpoint()
        # The sum of hashes changes unless the links are the same.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            centres = stars.select(F.col("b").alias("a")).union(alone).distinct()
            found = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
            own = centres.join(stars.select("a"), "a", "left_anti").select("a", F.col("a").alias("component"))
            return found.union(own)
        before = now
    raise RuntimeError(f"components still change after {rounds} rounds")
