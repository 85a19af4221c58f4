"""Similarity join on word n-grams by T-occurrence search.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold, which bounds the number of shingles
they must share. Texts that can link meet in groups: both must have one of their rarest shingles in common and similar
sizes. Each group keeps inverted lists. For each text the short lists are merged and counted, and only texts found often
enough there are looked up in the long lists by binary search (DivideSkip).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.batches import column_function, slices
from funnelkit.llm.components import connected_components
from funnelkit.llm.shingles import shingle_set

_BITS = 22
#: Beyond the rarest shingles of which similar texts must share one, this percentage more of a text's shingles is compared,
#: and similar texts must then share as many more.
_MORE = 10


def _needed(size, percent: int):
    """The fewest shared shingles with which a set of ``size`` can link to any other."""
    return -(-percent * size // 100)


def shingle_weights(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """For each of 2^22 hash ranges, how much more often than usual its shingles occur (0 to 15, logarithmic).

    It only orders shingles from rare to frequent, so that texts do not meet because of a passage that many share. Its
    size does not depend on the data.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _BITS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                found = np.concatenate([np.empty(0, np.uint64), *(shingle_set(t, words) for t in part.to_pylist())])
                total += np.bincount((found >> np.uint64(64 - _BITS)).astype(np.int64), minlength=1 << _BITS)
        at = np.flatnonzero(total >= 2 + total.mean())
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], ["bucket", "n"])
        yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([total.sum()])], ["bucket", "n"])

    counts = docs.select(text).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = counts.toArrow()
    buckets, n = rows["bucket"].to_numpy(), rows["n"].to_numpy()
    mean = max(n[buckets < 0].sum() / (1 << _BITS), 1e-9)
    frequent = (buckets >= 0) & (n > mean + 6 * np.sqrt(mean) + 4)
    weights = np.zeros(1 << _BITS, dtype=np.uint8)
    weights[buckets[frequent]] = np.clip(np.log2(n[frequent] / max(mean, 1)), 1, 15)
    return weights


def search_group(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets that connect all that are similar, without repeating what other links already connect."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    group = np.arange(len(sets))
    links = []
    for x in range(1, len(sets)):
        low, high = np.searchsorted(values, sets[x], "left"), np.searchsorted(values, sets[x], "right")
        lengths = high - low
        least = _needed(int(sizes[x]), percent)
        by_length = np.argsort(lengths, kind="stable")
        long = min(least - 1, int((lengths > 8).sum())) if len(sets) > 16 else 0
        short, rest = by_length[: len(by_length) - long], by_length[len(by_length) - long :]
        merged = np.sort(np.concatenate([owners[a:b] for a, b in zip(low[short].tolist(), high[short].tolist())]))
        found, count = np.unique(merged, return_counts=True)
        shares = (100 + percent) * (count + long) >= percent * (sizes[x] + sizes[found])
        open_ = shares & (found < x) & (group[found] != group[x])
        found, count = found[open_], count[open_]
        for a, b in zip(low[rest].tolist(), high[rest].tolist()):
            if not len(found):
                break
            at = np.searchsorted(owners[a:b], found)
            count = count + (owners[a:b][np.minimum(at, b - a - 1)] == found)
        similar = (100 + percent) * count >= percent * (sizes[x] + sizes[found])
        for y in found[similar].tolist():
            if group[y] != group[x]:
                links.append((x, y))
                group[group == group[y]] = group[x]
    return links


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
                  group_rows: int = 2000, broadcast_rows: int = 1_000_000) -> DataFrame:
    """One row per text: ``key``, ``n_shingles`` and ``component_id``, the smallest key reachable over links.

    Texts link when ``percent`` or more of all their distinct shingles are shared. Words are separated by ASCII white
    space and A-Z are lower-cased; a text with fewer than ``words`` words is one shingle; null texts and texts without
    words have none and link with nothing. Keys must be unique. Equal sets are joined once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    weights = spark.sparkContext.broadcast(shingle_weights(docs, "text", words))

    def describe(texts: pa.Array) -> pa.Array:
        sizes, prints, rare = [], [], []
        for t in texts.to_pylist():
            s = shingle_set(t, words)
            mixed = s * np.uint64(0xD6E8FEB86659FD93)
            sizes.append(len(s))
            prints.append(int((s ^ (mixed >> np.uint64(32))).sum(dtype=np.uint64)) >> 1)
            order = (weights.value[(s >> np.uint64(64 - _BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(59)) | (s >> np.uint64(5))
            take = len(s) - _needed(len(s), percent) + 1 + _MORE * len(s) // 100 if len(s) else 0
            rare.append(np.partition(order, take - 1)[:take].astype(np.int64) if take else order.astype(np.int64))
        ends = np.cumsum([0, *map(len, rare)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *rare])))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), lists], ["n", "print", "rare"])

    described = docs.select("id", column_function(describe, "n bigint, print bigint, rare array<bigint>", docs["text"]).alias("s"))
    described = described.select("id", "s.*").checkpoint()
    # Equal sets have equal fingerprints and equal rarest shingles.
    same = ["n", "print", F.xxhash64("rare").alias("rare_print")]
    first = described.where("n > 0").groupBy(*same).agg(F.min("id").alias("id"))
    sole = described.join(first.select("id"), "id", "left_semi")
    by_size = Window.partitionBy("gram").orderBy("n", "id")
    lists = sole.select("id", "n", F.explode("rare").alias("gram")).withColumns(
        {"before": F.lag("n").over(by_size), "after": F.lead("n").over(by_size)})
    begins = F.coalesce(100 * F.col("before") < percent * F.col("n"), F.lit(True))
    ends = F.coalesce(100 * F.col("n") < percent * F.col("after"), F.lit(True))
    meeting = F.last(F.when(begins, F.col("id")), ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, 0))
    met = lists.withColumn("meeting", meeting).where(~(begins & ends)).groupBy("meeting", "id", "n").agg(F.count("*").alias("shared")).checkpoint()
    # A link partner can be smaller, and then adds fewer shingles.
    least = 1 + F.floor(F.floor(F.col("n") * percent / 100) * _MORE / 100)
    able = met.groupBy("id", "n").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= least).select("id")
    members = met.join(able, "id", "left_semi").select("meeting", "id")
    several = members.groupBy("meeting").agg(F.count("*").alias("size")).where("size > 1")
    members = members.join(several, "meeting").checkpoint()
    links = _links(docs, members, words, percent, group_rows, broadcast_rows)
    parts = connected_components(links)
    of_first = first.join(parts, "id", "left").select("n", "print", "rare_print", F.coalesce("component", "id").alias("component_id"))
    keyed = described.select("id", *same)
    out = keyed.join(of_first, ["n", "print", "rare_print"], "left")
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _links(docs: DataFrame, members: DataFrame, words: int, percent: int, group_rows: int, broadcast_rows: int) -> DataFrame:
    """Search every group; one with more than ``group_rows`` texts is cut into parts, and each pair of parts is searched."""
    wanted = members.select("id").distinct()
    wanted = F.broadcast(wanted) if wanted.count() <= broadcast_rows else wanted

    def shingle(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t, words).tobytes() for t in texts.to_pylist()], pa.binary())

    chosen = docs.join(wanted, "id", "left_semi")
    sets = chosen.select("id", column_function(shingle, "binary", chosen["text"]).alias("grams"))
    placed = members.withColumn("cuts", F.ceil(F.col("size") / group_rows).cast("int"))
    placed = placed.withColumn("cut", F.pmod(F.xxhash64("id"), F.col("cuts")).cast("int"))
    placed = placed.select("id", "meeting", "cut", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("other"))
    placed = placed.select("id", "meeting", F.least("cut", "other").alias("i"), F.greatest("cut", "other").alias("j"))
    tasks = max(1, members.count() // 500)
    # Many small groups share one call; a large one fills a call of its own.
    rows = placed.withColumn("call", F.pmod(F.xxhash64("meeting", "i", "j"), F.lit(tasks)))

    def search(rows: pa.Table) -> pa.Table:
        groups: dict[tuple, list[int]] = {}
        for at, name in enumerate(zip(*(rows[c].to_pylist() for c in ("meeting", "i", "j")))):
            groups.setdefault(name, []).append(at)
        ids, grams, found = rows["id"].to_pylist(), rows["grams"], []
        for at in groups.values():
            if len(at) > 1:
                at.sort(key=ids.__getitem__)
                group = [np.frombuffer(grams[k].as_buffer(), dtype=np.uint64) for k in at]
                found += [(ids[at[x]], ids[at[y]]) for x, y in search_group(group, percent)]
        return pa.table({"a": pa.array([a for a, _ in found], rows["id"].type), "b": pa.array([b for _, b in found], rows["id"].type)})

    kind = dict(members.dtypes)["id"]
    return rows.join(sets, "id").groupBy("call").applyInArrow(search, f"a {kind}, b {kind}")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that are linked to one with a smaller key, with their own columns."""
    found = similar_texts(docs, key, text)
    return docs.join(found.where(F.col(key) != F.col("component_id")).select(key), key, "left_anti").select(docs.columns)
