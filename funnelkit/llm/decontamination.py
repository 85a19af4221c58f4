"""Benchmark decontamination with suffix arrays over the training text.

Documents are processed in shards of a few megabytes. Each shard sorts its suffixes by their leading words, and every
suffix of every benchmark item is binary-searched in that order, which gives all places where at least ``window`` words
are copied verbatim, and from there the longest copy.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.batches import column_function

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
RESULT = ("n_words bigint, hits array<struct<start:int,stop:int>>, items array<string>, "
          "longest struct<words:int,start:int,item:string>")
_RESULT_TYPE = pa.struct([
    ("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
    ("items", pa.list_(pa.string())),
    ("longest", pa.struct([("words", pa.int32()), ("start", pa.int32()), ("item", pa.string())])),
])


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).lower().split()


class TestSuffixes:
    """The suffixes of benchmark items, as numbers of words known to the benchmark (0: any other word)."""

    __test__ = False

    def __init__(self, items: list[tuple[str, str | None]], window: int) -> None:
        texts = [(name, w) for name, w in ((n, words(t)) for n, t in items) if w]
        self.window = window
        self.number = {w: i + 1 for i, w in enumerate(sorted({w for _, ws in texts for w in ws}))}
        self.names = [n for n, _ in texts]
        flat, owner, starts, sizes = [0], [-1], [], []
        for k, (_, ws) in enumerate(texts):
            size = min(window, len(ws))
            starts += range(len(flat), len(flat) + len(ws) - size + 1)
            sizes += [size] * (len(ws) - size + 1)
            flat += [self.number[w] for w in ws] + [0]
            owner += [k] * len(ws) + [-1]
        self.flat, self.owner = np.array(flat + [0] * window, dtype=np.uint32), np.array(owner)
        self.starts, self.sizes = np.array(starts, dtype=np.int64), np.array(sizes, dtype=np.int64)
        # The fewest words that must follow for a suffix beginning with a word to match anything.
        self.need = np.full(len(self.number) + 1, 1 << 30)
        if starts:
            np.minimum.at(self.need, self.flat[self.starts], self.sizes)

    @cached_property
    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes as keys; which ones are shorter than a window, and the last key that begins like each of these.

        Each worker builds them once.
        """
        short = np.flatnonzero(self.sizes < self.window)
        return (_keys(self.flat, self.starts, self.sizes, self.window, 0), short,
                _keys(self.flat, self.starts[short], self.sizes[short], self.window, 0xFFFFFFFF))


def _keys(flat: np.ndarray, at: np.ndarray, sizes: np.ndarray | None, window: int, fill: int) -> np.ndarray:
    """The leading words of suffixes as byte strings that sort like the words; ``fill`` follows after ``sizes`` words."""
    columns = np.arange(window)
    rows = flat[at[:, None] + columns]
    if sizes is not None:
        rows = np.where(columns < sizes[:, None], rows, np.uint32(fill))
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * window}").ravel()


def search_shard(texts: list[str | None], tests: TestSuffixes) -> list[dict]:
    """All benchmark passages in the documents of a shard."""
    get, split = tests.number.get, [words(t) for t in texts]
    counts = np.array([len(w) for w in split])
    ends = np.cumsum(counts + 1)  # a gap after each document
    flat = np.zeros(int(ends[-1]) + tests.window, dtype=np.uint32)
    for end, ws in zip(ends.tolist(), split):
        flat[end - 1 - len(ws) : end - 1] = np.fromiter((get(w, 0) for w in ws), np.uint32, len(ws))
    gaps = np.flatnonzero(flat == 0)
    positions = np.flatnonzero(flat)
    known = gaps[np.searchsorted(gaps, positions)] - positions
    positions = positions[known >= tests.need[flat[positions]]]
    keys = _keys(flat, positions, None, tests.window, 0)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = positions[order], keys[order]
    wanted, short, short_ends = tests.keys
    low, high = np.searchsorted(keys, wanted, side="left"), np.searchsorted(keys, wanted, side="right")
    high[short] = np.searchsorted(keys, short_ends, side="right")
    change = np.zeros(len(flat) + 1, dtype=np.int64)
    items: list[set[str]] = [set() for _ in texts]
    longest: list[tuple[int, int, str] | None] = [None] * len(texts)
    for t in np.flatnonzero(high > low).tolist():
        start, size = int(tests.starts[t]), int(tests.sizes[t])
        places = suffixes[low[t] : high[t]]
        change[places] += 1
        change[places + size] -= 1
        name = tests.names[tests.owner[start]]
        for d in np.unique(np.searchsorted(ends, places, side="right")).tolist():
            items[d].add(name)
        # A copy that also has the word before is measured from there.
        places = places[(tests.flat[start - 1] == 0) | (flat[places - 1] != tests.flat[start - 1])]
        while len(places):
            going = (flat[places + size] == tests.flat[start + size]) & (flat[places + size] != 0)
            for p in places[~going].tolist():
                d = int(np.searchsorted(ends, p, side="right"))
                found = (size, p - int(ends[d] - 1 - counts[d]), name)
                if longest[d] is None or (-found[0], *found[1:]) < (-longest[d][0], *longest[d][1:]):
                    longest[d] = found
            places, size = places[going], size + 1
    covered = np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)
    edges = np.diff(covered)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    hits: list[list[dict]] = [[] for _ in texts]
    for a, b in zip(starts.tolist(), stops.tolist()):
        d = int(np.searchsorted(ends, a, side="right"))
        begin = int(ends[d] - 1 - counts[d])
        hits[d].append({"start": a - begin, "stop": b - begin})
    return [
        {"n_words": int(n), "hits": h, "items": sorted(i),
         "longest": dict(zip(("words", "start", "item"), x)) if x else None}
        for n, h, i, x in zip(counts, hits, items, longest)
    ]


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", to: str = "overlap", block_bytes: int = 16 << 20) -> DataFrame:
    """Add a struct column ``to``: the words of each document, ranges of words copied from the benchmark, the items they
    come from, and the longest copy.

    A copy is ``window`` consecutive words of an item, or a whole shorter item. Null texts have no words and items without
    words match nothing. The benchmark is broadcast in blocks of at most about ``block_bytes`` of text, whose keys take about
    seven times as much in a worker; with more than one block the documents are passed once for each, and the results are
    merged between passes. A column of ``docs`` named like ``to`` is replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block)
        tests = docs.sparkSession.sparkContext.broadcast(TestSuffixes(sorted((r[0], r[1] or "") for r in part.collect()), window))

        def search(texts: pa.Array, tests=tests) -> pa.Array:
            return pa.array(search_shard(texts.to_pylist(), tests.value) if len(texts) else [], _RESULT_TYPE)

        found = column_function(search, RESULT, F.col(text))
        if block == 0:
            docs = docs.withColumn(to, found)
        else:
            docs = docs.checkpoint().withColumn("_more", found).withColumn(to, _merged(F.col(to), F.col("_more"))).drop("_more")
    return docs


def _merged(a, b):
    longer = F.coalesce(b["longest"]["words"], F.lit(0)) > F.coalesce(a["longest"]["words"], F.lit(0))
    return F.struct(a["n_words"].alias("n_words"), F.concat(a["hits"], b["hits"]).alias("hits"),
                    F.array_sort(F.array_union(a["items"], b["items"])).alias("items"),
                    F.when(longer, b["longest"]).otherwise(a["longest"]).alias("longest"))


def words_hit(hits):
    """Words covered by ranges that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(hits), start, lambda s, h: F.struct(
        (s["n"] + F.greatest(h["stop"] - F.greatest(h["start"], s["end"]), F.lit(0))).alias("n"),
        F.greatest(s["end"], h["stop"]).alias("end")), lambda s: s["n"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that copy nothing from the benchmark, with their own columns."""
    return find_overlaps(docs, benchmark, window, to="_overlap").where(F.size("_overlap.hits") == 0).drop("_overlap")
