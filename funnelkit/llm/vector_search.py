"""Approximate nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then put into its leaf. A query visits leaves best-bin-first: a
priority queue holds the branches seen so far, and the one whose centre promises the largest product is opened next. The
number of leaves to visit is widened on sample queries until the wanted recall is reached with room to spare.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _two_means(x: np.ndarray, k: int, rng: np.random.Generator, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(steps):
        near = (2 * x @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)
        centres = np.stack([x[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(centres)])
    return centres, (2 * x @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)


@dataclass
class Tree:
    """Inner nodes hold the centres and numbers of their children; leaves have negative numbers."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0
    visits: int = 1
    #: Vectors in each leaf.
    held: dict[int, int] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, leaf_rows: int, branches: int = 8, seed: int = 7) -> Tree:
        tree, rng = cls(), np.random.default_rng(seed)

        def grow(rows: np.ndarray, depth: int) -> int:
            if len(rows) > leaf_rows and depth < 30:
                centres, near = _two_means(x[rows], branches, rng)
                parts = [rows[near == i] for i in range(len(centres))]
                if max(map(len, parts)) < len(rows):
                    number = len(tree.centres)
                    tree.centres.append(centres[[i for i, p in enumerate(parts) if len(p)]])
                    tree.children.append([])
                    tree.children[number] = [grow(p, depth + 1) for p in parts if len(p)]
                    return number
            tree.leaves += 1
            return -tree.leaves

        grow(np.arange(len(x)), 0)
        return tree

    def assign(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre at every level."""
        out = np.full(len(x), -1)
        waiting = [(0, np.arange(len(x)))] if self.centres else []
        while waiting:
            node, rows = waiting.pop()
            centres = self.centres[node]
            near = (2 * x[rows] @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)
            for i, child in enumerate(self.children[node]):
                mine = rows[near == i]
                if child < 0:
                    out[mine] = child
                elif len(mine):
                    waiting.append((child, mine))
        return out

    def best_leaves(self, query: np.ndarray, visits: int, least: int = 0) -> list[int]:
        """The first ``visits`` leaves in the order of the priority queue, and more until they hold ``least`` vectors."""
        if not self.centres:
            return [-1]
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < visits or held < least):
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(node)
                held += self.held.get(node, 0)
            else:
                for score, child in zip(self.centres[node] @ query, self.children[node]):
                    heapq.heappush(queue, (-float(score), child))
        return found


def calibrate(tree: Tree, x: np.ndarray, queries: np.ndarray, nearest: int, recall: float) -> None:
    """Double the leaf visits until sample queries find ``recall`` of their true neighbours in the sample."""
    leaf_of = tree.assign(x)
    truth = np.argsort(-(queries @ x.T), axis=1)[:, :nearest]
    order = [tree.best_leaves(q, tree.leaves) for q in queries]
    tree.visits = 1
    while tree.visits < tree.leaves:
        share = np.mean([np.isin(leaf_of[t], o[: tree.visits]).mean() for t, o in zip(truth, order)])
        if share >= recall:
            break
        tree.visits = min(tree.leaves, max(tree.visits + 1, tree.visits * 5 // 4))


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Key and vector as doubles, without vectors that are null, empty, zero or hold null or non-finite components."""
    good = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    return rows.where(F.forall("v", good) & F.exists("v", lambda v: v != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 20, key: str = "vec_id", vector: str = "embedding",
                    recall: float = 0.97, sample_rows: int = 20_000, salt_rows: int = 20_000) -> DataFrame:
    """For each query its ``nearest`` vectors: ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (exact inner product).

    A query does not find the row with its own key. Ties go to the smaller key. All vectors must have one length; rows
    that cannot be compared (see ``usable``) take no part. Equal vectors are searched once, with their ``nearest`` + 1
    smallest keys, which is all that can be asked for. Repeated rows count once. The tree comes from at most ``sample_rows`` vectors.
    """
    spark = vectors.sparkSession
    rank = F.dense_rank().over(Window.partitionBy("v").orderBy("id"))
    points = usable(vectors, key, vector).withColumn("_n", rank).where(F.col("_n") <= nearest + 1).drop("_n")
    points = points.groupBy("v").agg(F.sort_array(F.collect_set("id")).alias("ids")).checkpoint()
    # Vectors are distinct here, so a share of their hashes is a share of the rows, and few of them need sorting.
    share = min(1.0, 2 * sample_rows / max(points.count(), 1))
    few = points.where(F.pmod(F.xxhash64("v"), F.lit(1 << 40)) <= int(share * (1 << 40)))
    drawn = few.orderBy(F.xxhash64("v")).limit(sample_rows).select("v").toArrow()["v"].to_pylist()
    x = np.array(drawn) if drawn else np.zeros((0, 1))
    tree = Tree.fit(x, leaf_rows=max(32, len(x) // 128))
    if tree.leaves > 1:
        calibrate(tree, x, x[:200], nearest + 1, recall)
    shared = spark.sparkContext.broadcast(tree)

    def dense(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                leaf = pa.array(shared.value.assign(dense(b.column("v"))), pa.int32())
                yield pa.RecordBatch.from_arrays([leaf, b.column("v"), b.column("ids")], ["leaf", "v", "ids"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                found = [counted.value.best_leaves(q, counted.value.visits, nearest + 1) for q in dense(b.column("v"))]
                yield pa.RecordBatch.from_arrays([b.column("id"), b.column("v"), pa.array(found, pa.list_(pa.int32()))], ["id", "v", "leaves"])

    kind = dict(points.select(F.col("ids")[0].alias("id")).dtypes)["id"]
    placed = points.mapInArrow(place, f"leaf int, v array<double>, ids array<{kind}>").checkpoint()
    tree.held = dict(map(tuple, placed.groupBy("leaf").count().collect()))
    counted = spark.sparkContext.broadcast(tree)
    sought = usable(queries, key, vector).distinct().mapInArrow(visit, f"id {kind}, v array<double>, leaves array<int>")
    return _search(placed, sought, nearest, kind, salt_rows)


def _search(placed: DataFrame, sought: DataFrame, nearest: int, kind: str, salt_rows: int) -> DataFrame:
    """Compare each query with the vectors of its leaves.

    Where a leaf holds more than ``salt_rows`` vectors, or is visited by more queries, both sides are cut into blocks and
    every pair of blocks is compared in a call of its own.
    """
    sought = sought.checkpoint()
    asked = sought.select("id", "v", F.explode("leaves").alias("leaf"))
    cuts = lambda rows, name: rows.groupBy("leaf").agg(F.ceil(F.count("*") / salt_rows).cast("int").alias(name))
    # One row per leaf of the tree, whose size is bounded by its sample.
    sizes = F.broadcast(cuts(placed, "blocks").join(cuts(asked, "crowds"), "leaf"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    parts = placed.join(sizes, "leaf").withColumn("block", F.pmod(F.hash("v"), F.col("blocks"))).withColumn("crowd", every("crowds"))
    asked = asked.join(sizes, "leaf").withColumn("crowd", F.pmod(F.hash("id"), F.col("crowds"))).withColumn("block", every("blocks"))
    pair = ["leaf", "block", "crowd"]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(left) and len(right):
            dense = lambda c: c.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(c), -1)
            points, ids = dense(right["v"]), right["ids"].to_pylist()
            names = left["id"].to_pylist()
            asked_v = dense(left["v"])
            for i in range(0, len(names), 256):
                scores = asked_v[i : i + 256] @ points.T
                width = min(nearest + 1, len(ids))
                floor = np.partition(scores, len(ids) - width, axis=1)[:, len(ids) - width]
                for name, row, low in zip(names[i : i + 256], scores, floor):
                    at = np.flatnonzero(row >= low)
                    found = sorted((-row[j], v) for j in at for v in ids[j] if v != name)[:nearest]
                    out["query_id"] += [name] * len(found)
                    out["vec_id"] += [v for _, v in found]
                    out["score"] += [-s for s, _ in found]
        return pa.table(out, schema=_arrow(kind))

    found = asked.select("id", "v", *pair).groupBy(*pair).cogroup(parts.select("ids", "v", *pair).groupBy(*pair)).applyInArrow(
        compare, f"query_id {kind}, vec_id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _arrow(kind: str) -> pa.Schema:
    key = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    return pa.schema([("query_id", key), ("vec_id", key), ("score", pa.float64())])
