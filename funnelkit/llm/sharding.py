"""Balanced shards by k-d tree partitioning.

Rows are points in a space of metadata dimensions. Each node of the tree is split at the weighted median of its widest
dimension until the wanted number of leaves is reached, so shards have nearly equal weight and hold neighbouring rows.
Medians come from histograms that are summed on the executors and refined, so no node is ever gathered in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BINS = 1024


@dataclass
class _Split:
    node: int
    leaves: int
    dimension: int
    low: float
    high: float
    wanted: float
    below: float = 0.0
    uncertain: float = float("inf")


def _lookup(values: list, kind: str) -> Column:
    """The entry of a constant array at the row's node."""
    return F.get(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("_node"))


def _position(splits: list[_Split], count: int) -> Column:
    by_node = {s.node: s for s in splits}
    return F.get(F.col("_point"), _lookup([by_node[n].dimension if n in by_node else None for n in range(count)], "int"))


def _refine(rows: DataFrame, splits: list[_Split], count: int) -> None:
    """Narrow the range of each split to the histogram bin in which its weighted median lies."""
    by_node = {s.node: s for s in splits}
    pick = lambda name: _lookup([getattr(by_node[n], name) if n in by_node else None for n in range(count)], "double")
    inside = rows.select("_node", "_weight", _position(splits, count).alias("at"), pick("low").alias("low"), pick("high").alias("high"))
    inside = inside.where((F.col("at") >= F.col("low")) & (F.col("at") <= F.col("high")))
    width = F.greatest((F.col("high") - F.col("low")) / _BINS, F.lit(1e-300))
    bins = inside.groupBy("_node", F.least(F.floor((F.col("at") - F.col("low")) / width), F.lit(_BINS - 1)).alias("bin")).agg(
        F.sum("_weight").cast("double").alias("weight"), F.count("*").alias("rows"))
    running = F.sum("weight").over(Window.partitionBy("_node").orderBy("bin"))
    crossed = bins.withColumn("upto", running).where(F.col("upto") >= pick("wanted") - pick("below"))
    for r in crossed.groupBy("_node").agg(F.min_by(F.struct("bin", "upto", "weight", "rows"), "bin").alias("x")).collect():
        s, x = by_node[r["_node"]], r["x"]
        step = (s.high - s.low) / _BINS
        s.below, s.uncertain = s.below + x["upto"] - x["weight"], x["weight"] if x["rows"] > 1 else 0.0
        s.low, s.high = s.low + x["bin"] * step, s.low + (x["bin"] + 1) * step


def kd_shards(rows: DataFrame, key: str, weight: str, dimensions: list[Column], shards: int,
              tolerance: float = 1e-3) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2 ... within the shard) to ``rows``.

    ``weight`` is the column whose sums are to be equal, null counting as nothing. Null dimensions count as 0. Ties in a
    dimension are spread by a hash of ``key``, so a value that holds a large part of the rows can be split. Medians are
    exact to ``tolerance`` of the weight, or to one row where rows are heavier. Columns named
    ``shard`` or ``slot`` are replaced. Pass only the columns that are needed next to the key: they are written to the
    checkpoint folder once per level of the tree.
    """
    spread = F.pmod(F.xxhash64(key), F.lit(1 << 20)) / float(1 << 20)
    point = F.array(*[F.coalesce(d.cast("double"), F.lit(0.0)) + spread for d in dimensions])
    rows = rows.withColumns({"_node": F.lit(0), "_weight": F.coalesce(F.col(weight), F.lit(0)), "_point": point}).checkpoint()
    leaves, whole = [shards], None
    while max(leaves) > 1:
        ends = [f(F.get("_point", F.lit(i))).alias(f"{n}{i}") for i in range(len(dimensions)) for n, f in (("a", F.min), ("b", F.max))]
        found = {r["_node"]: r for r in rows.groupBy("_node").agg(F.sum("_weight").alias("total"), *ends).collect()}
        whole = whole or [max(r[f"b{i}"] - r[f"a{i}"], 1e-300) for r in found.values() for i in range(len(dimensions))]
        splits = []
        for node, n in enumerate(leaves):
            if n > 1 and node in found:
                r = found[node]
                d = max(range(len(dimensions)), key=lambda i: (r[f"b{i}"] - r[f"a{i}"]) / whole[i])
                splits.append(_Split(node, n, d, r[f"a{d}"], r[f"b{d}"], r["total"] * (n // 2) / n))
        if not splits:
            break
        for _ in range(8):  # by then the bins are as narrow as doubles can tell apart
            _refine(rows, splits, len(leaves))
            if all(s.uncertain <= tolerance * s.wanted for s in splits):
                break
        by_node = {s.node: s for s in splits}
        first, after = [], []
        for node, n in enumerate(leaves):
            first.append(len(after))
            after += [n // 2, n - n // 2] if n > 1 else [n]
        cut = _lookup([by_node[n].high if n in by_node else None for n in range(len(leaves))], "double")
        right = F.coalesce((_position(splits, len(leaves)) >= cut).cast("int"), F.lit(0))
        rows = rows.withColumn("_node", _lookup(first, "int") + right).checkpoint()
        leaves = after
    return _number(rows.drop("_point", "_weight").withColumnRenamed("_node", "_shard"), key)


def _number(rows: DataFrame, key: str, group_rows: int = 100_000) -> DataFrame:
    """Number the rows of each shard without gaps: count small groups first, then number within them."""
    groups = max(16, rows.count() // group_rows)
    rows = rows.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(groups)))
    counts = rows.groupBy("_shard", "_group").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("_shard").orderBy("_group")) - F.col("_rows")
    counts = counts.select("_shard", "_group", before.alias("_before"))
    inner = F.row_number().over(Window.partitionBy("_shard", "_group").orderBy(key))
    out = rows.withColumn("_inner", inner).join(counts, ["_shard", "_group"])
    return out.withColumns({"shard": F.col("_shard"), "slot": (F.col("_before") + F.col("_inner") - 1).cast("long")}).drop(
        "_shard", "_group", "_before", "_inner")
