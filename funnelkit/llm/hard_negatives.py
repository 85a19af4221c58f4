"""Hard negatives for contrastive training: vectors of another label that score almost as high as a positive.

Candidates are sorted along a Hilbert curve, so that neighbours lie together, and written as Parquet in blocks. A zone map
keeps the smallest and largest value of every dimension in a block. From these, interval arithmetic bounds the scores that a
block can hold for an anchor, and only blocks that can hold a score in the wanted window are read for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.vectors import dense, finite, hash_sample
from funnelkit.session import fresh_dir

_BITS = 7
_LOWEST = -(1 << 62)


def hilbert_index(places: np.ndarray, bits: int) -> np.ndarray:
    """The position on the Hilbert curve of points with whole coordinates of ``bits`` bits each (at most 63 in all)."""
    x = places.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            # In the upper half the first axis is turned round, in the lower half it changes places with this one.
            swap = np.where(axis >> bit & 1, 0, (x[0] ^ axis) & below)
            turn = np.where(axis >> bit & 1, below, 0)
            axis ^= swap
            x[0] ^= swap | turn
    x = np.bitwise_xor.accumulate(x, axis=0)
    odd = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        odd ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= odd
    index = np.zeros_like(odd)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis >> bit & 1)
    return index


class Curve:
    """The Hilbert curve through the (at most eight) dimensions in which sample vectors differ most."""

    def __init__(self, sample: np.ndarray) -> None:
        self.axes = np.argsort(-sample.std(axis=0), kind="stable")[:8]
        self.low, self.high = np.quantile(sample[:, self.axes], [0.01, 0.99], axis=0)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        share = (x[:, self.axes] - self.low) / np.maximum(self.high - self.low, 1e-9)
        return hilbert_index(np.clip(share * (1 << _BITS), 0, (1 << _BITS) - 1), _BITS)


def _in_blocks(rows: DataFrame, curve, block_rows: int, name: str) -> DataFrame:
    """Rows along the curve, written as Parquet, with the number of their block as column ``name``.

    Blocks are full whatever the number of partitions, because a partition counts on from the one before.
    """

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(curve.value(dense(b.column("v"))))], [*b.schema.names, "curve"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = 0, TaskContext.get().partitionId()
        for b in batches:
            numbers = [pa.array(np.full(len(b), part, np.int32)), pa.array(np.arange(seen, seen + len(b)))]
            seen += len(b)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], *numbers], [*b.schema.names[:-1], "_part", "_row"])

    schema = ", ".join(f"{column} {kind}" for column, kind in rows.dtypes)
    # Keys split places on the curve that many rows share.
    placed = rows.mapInArrow(along, f"{schema}, curve bigint").repartitionByRange("curve", "id").sortWithinPartitions("curve", "id")
    path = fresh_dir(rows.sparkSession, f"{name}s")
    placed.mapInArrow(number, f"{schema}, _part int, _row bigint").write.parquet(path)
    written = rows.sparkSession.read.parquet(path)
    before = F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each partition that was written.
    parts = written.groupBy("_part").agg(F.count("*").alias("n")).select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    block = F.floor((F.col("_row") + F.col("_before")) / block_rows).alias(name)
    return written.join(F.broadcast(parts), "_part").select(*rows.columns, block)


def zone_maps(blocks: DataFrame) -> DataFrame:
    """The smallest and largest value of each dimension (``least``, ``most``) for every block, or for parts of it."""

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                names, x = b.column("block").to_numpy(), dense(b.column("v"), np.int64)
                starts = np.concatenate([[0], np.flatnonzero(np.diff(names)) + 1])
                sides = [pa.array(list(side.reduceat(x, starts, axis=0)), pa.list_(pa.int64())) for side in (np.minimum, np.maximum)]
                yield pa.RecordBatch.from_arrays([pa.array(names[starts]), *sides], ["block", "least", "most"])

    return blocks.select("block", "v").mapInArrow(bounds, "block bigint, least array<bigint>, most array<bigint>")


def score_bounds(asks: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest inner product that each vector can have with any vector between ``least`` and ``most``."""
    up, down = np.maximum(asks, 0), np.minimum(asks, 0)
    return up @ least.T + down @ most.T, up @ most.T + down @ least.T


def _numbers(a: pa.ChunkedArray, b: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of both columns as numbers that are equal where the values are."""
    codes = pa.chunked_array([*a.chunks, *b.chunks], a.type).combine_chunks().dictionary_encode().indices.to_numpy()
    return codes[: len(a)], codes[len(a) :]


def best_in_window(asks: pa.Table, rows: pa.Table, same: bool, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each ask its ``count`` best rows with a score from ``low`` to ``high``: numbers of asks and rows, and scores.

    Rows have the label of the ask (``same``) or another one, and another key. Equal scores are ordered by key.
    """
    rows = rows.take(pc.sort_indices(rows["id"]))
    x, y = dense(asks["v"]), dense(rows["v"])
    if np.abs(x).max() * np.abs(y).max() * x.shape[1] * len(y) >= 1 << 61:
        raise ValueError("components are too large for exact scores")
    (my_label, label), (my_id, id_) = _numbers(asks["label"], rows["label"]), _numbers(asks["id"], rows["id"])
    low, high = asks["low"].to_numpy()[:, None], asks["high"].to_numpy()[:, None]
    found, take = [], min(count, len(y))
    for at in range(0, len(x), 256):
        part = slice(at, at + 256)
        scores = (x[part] @ y.T).astype(np.int64)
        able = (scores >= low[part]) & (scores <= high[part]) & ((my_label[part, None] == label) == same) & (my_id[part, None] != id_)
        # Scores and places in one number each, so that all differ.
        order = np.where(able, scores * len(y) + np.arange(len(y))[::-1], _LOWEST)
        best = np.argpartition(order, len(y) - take, axis=1)[:, len(y) - take :]
        p, q = np.nonzero(np.take_along_axis(order, best, axis=1) > _LOWEST)
        found.append((p + at, best[p, q], scores[p, best[p, q]]))
    ask, row, score = (np.concatenate(c) for c in zip(*found))
    return ask, pc.take(rows["id"], pa.array(row)), score


def _search(asks: DataFrame, blocks: DataFrame, zones: DataFrame, curve, sample, same: bool, count: int, block_rows: int) -> DataFrame:
    """``ask``, ``high``, ``rank``, ``id`` and ``score`` of the best rows in each window from ``low`` to ``high``."""

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """No score below the last of ``count`` ones that the sample already has can be wanted."""
        for b in batches:
            low = b.column("low").to_numpy().copy()
            if len(b) and len(sample.value):
                ask, _, score = best_in_window(pa.Table.from_batches([b]), sample.value, same, count)
                worst = np.full(len(b), 1 << 62)
                np.minimum.at(worst, ask, score)
                full = np.bincount(ask, minlength=len(b)) == count
                low[full] = worst[full]
            yield b.set_column(b.schema.get_field_index("low"), "low", pa.array(low))

    def choose(asks: pa.Table, zones: pa.Table) -> pa.Table:
        pairs = np.zeros((2, 0), dtype=np.int64)
        if len(asks) and len(zones):
            least, most = score_bounds(dense(asks["v"]), dense(zones["least"]), dense(zones["most"]))
            at, zone = np.nonzero((most >= asks["low"].to_numpy()[:, None]) & (least <= asks["high"].to_numpy()[:, None]))
            pairs = np.unique([asks["tile"].to_numpy()[at], zones["block"].to_numpy()[zone]], axis=1)
        return pa.table({"tile": pairs[0], "block": pairs[1]})

    def compare(asks: pa.Table, rows: pa.Table) -> pa.Table:
        asks = asks if len(rows) else asks.slice(0, 0)
        if not len(asks):
            return pa.table({"ask": asks["id"], "high": asks["high"], "id": asks["id"], "score": asks["high"]})
        ask, ids, score = best_in_window(asks, rows, same, count)
        ask = pa.array(ask)
        return pa.table({"ask": asks["id"].take(ask), "high": asks["high"].take(ask), "id": ids, "score": score})

    schema, kind = ", ".join(f"{column} {kind}" for column, kind in asks.dtypes), dict(asks.dtypes)["id"]
    asks = _in_blocks(asks.mapInArrow(narrow, schema), curve, block_rows, "tile")
    shares = [max(1, ceil(table.count() / size)) for table, size in ((asks, block_rows), (zones, 1000))]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asks.withColumn("i", F.pmod(F.xxhash64("tile"), F.lit(shares[0])).cast("int")).withColumn("j", every(shares[1]))
    right = zones.withColumn("j", F.pmod(F.xxhash64("block"), F.lit(shares[1])).cast("int")).withColumn("i", every(shares[0]))
    chosen = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(choose, "tile bigint, block bigint").distinct().checkpoint()
    call = ["tile", "block"]
    seen, read = asks.join(chosen, "tile"), blocks.join(chosen.toDF(*call), "block")
    found = seen.groupBy(*call).cogroup(read.groupBy(*call)).applyInArrow(compare, f"ask {kind}, high bigint, id {kind}, score bigint")
    order = Window.partitionBy("ask", "high").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 5, percent: int = 80, block_rows: int = 2000, sample_rows: int = 4000) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest vectors of the same label the ``negatives`` nearest ones of another
    label that score at least ``percent`` of the positive's score and no more than it: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    Vectors hold whole numbers, so that inner products are exact; higher ones come first, equal ones by key. Rows whose label
    or vector is null, or whose vector is empty or has null components, take no part. Keys must be unique, vectors of one
    length. A positive with a negative score has no negatives. If fewer vectors qualify, all of them are returned.
    """
    def able(table: DataFrame) -> DataFrame:
        return table.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("v")).where(
            F.col("label").isNotNull() & finite(F.col("v")))

    spark, rows = vectors.sparkSession, able(vectors)
    drawn = hash_sample(rows, "id", sample_rows, rows.count())
    sample, curve = spark.sparkContext.broadcast(drawn), spark.sparkContext.broadcast(Curve(dense(drawn["v"])) if len(drawn) else None)
    blocks = _in_blocks(rows, curve, block_rows, "block")
    zones = zone_maps(blocks).checkpoint()
    asks = able(anchors).checkpoint()
    wide = {"low": F.lit(_LOWEST), "high": F.lit(-_LOWEST)}
    near = _search(asks.withColumns(wide), blocks, zones, curve, sample, True, positives, block_rows).select(
        "ask", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    windows = near.select(F.col("ask").alias("id"), F.ceil(F.col("positive_score") * percent / 100).alias("low"), F.col("positive_score").alias("high"))
    windows = asks.join(windows.where("low <= high").distinct(), "id")
    hard = _search(windows, blocks, zones, curve, sample, False, negatives, block_rows).withColumnsRenamed({"id": "negative_id", "high": "positive_score"})
    return near.join(hard, ["ask", "positive_score"]).select(
        F.col("ask").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
