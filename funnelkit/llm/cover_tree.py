"""Near duplicates among embeddings by dual traversal of cover trees.

Vectors are compared as points on the unit sphere, where a cosine is a distance. A cover tree holds them in nested levels
whose radii halve. Two trees are descended together: a pair of nodes is dropped when their covering radii show that no two
of their points can link, counted whole when they show that all must, and opened otherwise. The result is exact.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.components import connected_components
from funnelkit.llm.vectors import dense, finite, hash_sample

#: More than distances between unit vectors can be wrong by rounding.
_SLACK = 1e-6


def cover(x: np.ndarray, radius: float) -> list[np.ndarray]:
    """Groups of rows within ``radius`` of the group's first row; first rows are farther than that from each other."""
    free, groups = np.ones(len(x), dtype=bool), []
    for at in range(0, len(x), 256):
        block = at + np.flatnonzero(free[at : at + 256])
        for i, near in zip(block.tolist(), x[block] @ x.T >= 1 - radius**2 / 2):
            if free[i]:
                near &= free
                near[i] = True
                free &= ~near
                groups.append(np.flatnonzero(near))
    return groups


class CoverTree:
    """Node 0 is the root. A node's points are ``order[start:stop]``, of which the first is its centre; its first child has
    the same centre. ``radius`` is the distance of its farthest point. Single points are their own only child."""

    def __init__(self, x: np.ndarray) -> None:
        self.x, self.order = x, np.arange(len(x))
        start, stop, radius, self.children = [0], [len(x)], [0.0], [np.zeros(1, dtype=int)]
        waiting = [(0, 2.0)]
        while waiting:
            node, level = waiting.pop()
            rows = self.order[start[node] : stop[node]]
            if len(rows) == 1:
                continue
            far = sqrt(max(0.0, 2 - 2 * float((x[rows] @ x[rows[0]]).min())))
            radius[node] = far + _SLACK
            while level >= far > _SLACK:
                level /= 2
            groups = cover(x[rows], level) if far > _SLACK else np.arange(len(rows))[:, None]
            self.order[start[node] : stop[node]] = rows[np.concatenate(groups)]
            ends = start[node] + np.cumsum([len(g) for g in groups])
            self.children[node] = len(start) + np.arange(len(groups))
            waiting += [(child, level) for child in self.children[node].tolist()]
            start += [start[node], *ends[:-1].tolist()]
            stop += ends.tolist()
            radius += [0.0] * len(groups)
            self.children += [np.array([child]) for child in self.children[node]]
        self.start, self.stop, self.radius = np.array(start), np.array(stop), np.array(radius)

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.x[self.order[self.start[nodes]]]


def smallest_linked(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` gives the smallest number that each number is connected with; the same after adding links from ``a`` to ``b``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        root = root.copy()
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, root[root]):
            root = root[root]


def links_between(a: CoverTree, b: CoverTree, weights: np.ndarray, cosine: float, cells: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """For each point of ``a`` the weight of the points of ``b`` with at least ``cosine``; and for the points of ``a`` and
    then ``b`` the first one that they are connected with by these links. At most about ``cells`` pairs are held at once."""
    reach, change, ends, held = sqrt(2 - 2 * cosine), np.zeros(len(a.x) + 1, dtype=np.int64), ([], []), 0
    total, root = np.concatenate([[0], np.cumsum(weights[b.order])]), np.arange(len(a.x) + len(b.x))
    waiting = [(0, 0)]
    while waiting:
        i, j = waiting.pop()
        right = b.children[j]
        width = max(1, cells // len(right))
        for left in (a.children[i][at : at + width] for at in range(0, len(a.children[i]), width)):
            near = a.centres(left) @ b.centres(right).T
            apart = np.sqrt(np.maximum(2 - 2 * near, 0))
            spread = a.radius[left][:, None] + b.radius[right]
            points = spread == 0
            linked = np.where(points, near >= cosine, apart + spread <= reach - _SLACK)
            p, q = np.nonzero(~linked & ~points & (apart - spread <= reach + _SLACK))
            waiting += zip(left[p].tolist(), right[q].tolist())
            p, q = np.nonzero(linked)
            several = ~points[p, q]
            p, q = left[p], right[q]
            whole = total[b.stop[q]] - total[b.start[q]]
            np.add.at(change, a.start[p], whole)
            np.add.at(change, a.stop[p], -whole)
            # The first points of both nodes are linked, and every other one with the first of the other node.
            pairs = [(a.order[a.start[p]], b.order[b.start[q]])]
            for m, n in zip(p[several].tolist(), q[several].tolist()):
                of_a, of_b = a.order[a.start[m] : a.stop[m]], b.order[b.start[n] : b.stop[n]]
                pairs += [(of_a, np.full(len(of_a), of_b[0])), (np.full(len(of_b), of_a[0]), of_b)]
            for x, y in pairs:
                ends[0].append(x)
                ends[1].append(y + len(a.x))
                held += len(x)
            if held > cells or not waiting:
                root, ends, held = smallest_linked(root, *map(np.concatenate, ends)), ([], []), 0
    counts = np.zeros(len(a.x), dtype=np.int64)
    counts[a.order] = np.cumsum(change[:-1])
    return counts, root


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.98,
                    block_rows: int = 4000, most_cells: int = 1024) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` and ``component_id``, the smallest key reachable over links.

    Vectors link when their labels are equal and not null and their cosine is at least ``cosine``. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing. Keys must be unique, and all vectors of one length.

    Equal vectors are compared once. If a label has more than ``block_rows`` vectors, all are put into cells around centres
    from a sample. A vector is compared with those of its own cell and of all cells that can hold a partner. Both sides are
    cut into blocks of about ``block_rows``, each pair of which is one call, so no group is too large for a task.
    """
    # Adding zero turns a negative zero into a positive one, which is equal but has another hash.
    plain = F.transform(vector, lambda v: v + F.lit(0).cast(vectors.schema[vector].dataType.elementType))
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), plain.alias("v"))
    able = F.col("label").isNotNull() & finite(F.col("v")) & F.exists("v", lambda v: v != 0)
    hashes = [F.xxhash64("label", "v").alias("h"), F.xxhash64(F.lit(1), "label", "v").alias("g")]
    points = rows.where(able).groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("n")).checkpoint()
    sizes = points.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    wanted = min(most_cells, ceil((sizes[0] or 0) / block_rows))
    found = _compare(_place(points, _centres(points, wanted, sizes[1] or 0), cosine), cosine, block_rows).checkpoint()
    parts = connected_components(found.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.where("linked > 0").groupBy("id").agg(F.sum("linked").alias("linked"))
    of_point = points.select("id", *hashes).join(counts, "id", "left").join(parts, "id", "left").select(
        "h", "g", "linked", F.coalesce("component", "id").alias("component"))
    keyed = rows.select("id", F.when(able, hashes[0]).otherwise(F.xxhash64("id")).alias("h"), F.when(able, hashes[1]).alias("g"))
    return keyed.join(of_point, ["h", "g"], "left").select(
        F.col("id").alias(key), (F.coalesce("linked", F.lit(1)) - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))


def _unit(v: np.ndarray) -> np.ndarray:
    # Scaled first, so that very large and very small components neither overflow nor vanish when squared.
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v**2).sum(axis=1, keepdims=True))


def _centres(points: DataFrame, wanted: int, total: int, sample_rows: int = 20_000) -> np.ndarray:
    """Centres of the largest groups at the first level of the sample's cover that has enough of them."""
    if wanted < 2:
        return np.zeros((0, 1))
    x, radius = _unit(dense(hash_sample(points.select("id", "v"), "id", min(sample_rows, 16 * wanted), total)["v"])), 1.0
    groups = cover(x, radius)
    while len(groups) < wanted and radius > 0.01:
        radius /= 2
        groups = cover(x, radius)
    return x[[g[0] for g in sorted(groups, key=len, reverse=True)[:wanted]]]


def _place(points: DataFrame, centres: np.ndarray, cosine: float) -> DataFrame:
    """Each point with its own cell, that of the nearest centre, and all cells that can hold points linked to it."""
    if not len(centres):
        return points.withColumns({"cell": F.lit(0), "visits": F.array(F.lit(0))})
    shared = points.sparkSession.sparkContext.broadcast(centres)

    def place(batches):
        c, reach = shared.value, sqrt(2 - 2 * cosine)
        apart = np.sqrt(np.maximum(2 - 2 * c @ c.T, 0))
        for b in batches:
            if len(b):
                near = _unit(dense(b.column("v"))) @ c.T
                home = near.argmax(axis=1)
                # A partner moves the difference of two products by at most its distance times that of the centres.
                open_ = near[np.arange(len(b)), home][:, None] - near <= reach * apart[home] + _SLACK
                at, cells = np.nonzero(open_)
                ends = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(b)))])
                visits = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cells, pa.int32()))
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(home, pa.int32()), visits], [*b.schema.names, "cell", "visits"])

    schema = ", ".join(f"{name} {kind}" for name, kind in points.dtypes)
    return points.mapInArrow(place, f"{schema}, cell int, visits array<int>")


def _compare(placed: DataFrame, cosine: float, block_rows: int) -> DataFrame:
    """Rows ``id``, ``linked`` (vectors linked with it in one call, itself included) and ``other`` (a link to a smaller one)."""
    kind = dict(placed.dtypes)["id"]
    placed = placed.checkpoint()
    others = placed.select("id", "label", "v", "n", F.explode("visits").alias("cell"))
    cuts = lambda rows, name: rows.groupBy("label", "cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))
    blocks = cuts(placed, "lefts").join(cuts(others, "rights"), ["label", "cell"]).checkpoint()
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    mine = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    call = ["label", "cell", "i", "j"]
    left = placed.join(blocks, ["label", "cell"]).withColumn("i", mine("lefts")).withColumn("j", every("rights")).select("id", "v", *call)
    right = others.join(blocks, ["label", "cell"]).withColumn("j", mine("rights")).withColumn("i", every("lefts")).select("id", "v", "n", *call)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, other, linked = left["id"].slice(0, 0).to_pylist(), [], []
        if len(left) and len(right):
            names = np.array(left["id"].to_pylist() + right["id"].to_pylist(), dtype=object)
            counts, first = links_between(CoverTree(_unit(dense(left["v"]))), CoverTree(_unit(dense(right["v"]))), right["n"].to_numpy(), cosine)
            distinct, number = np.unique(names, return_inverse=True)
            root = smallest_linked(np.arange(len(distinct)), number, number[first])
            more = np.flatnonzero(root < np.arange(len(root)))
            ids = names[: len(left)].tolist() + distinct[more].tolist()
            linked = counts.tolist() + [0] * len(more)
            other = [None] * len(left) + distinct[root[more]].tolist()
        key = left["id"].type
        return pa.table({"id": pa.array(ids, key), "linked": pa.array(linked, pa.int64()), "other": pa.array(other, key)})

    right = right.toDF(*right.columns)  # columns of its own, as both sides come from one table
    return left.groupBy(*call).cogroup(right.groupBy(*call)).applyInArrow(search, f"id {kind}, linked bigint, other {kind}")
