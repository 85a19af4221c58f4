"""The prefix trie of conversations: which ones begin with the same turns, and what storing those turns once would save.

Conversations are sorted by their turns and cut into ranges. Each range numbers its distinct turns and puts its
conversations into a ternary search tree, the middle one first, so that the trees of siblings stay balanced. Counts are
then added up from the last node to the first. Only nodes on the first and the last path of a range can go on in another
one; these are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn in a path: 16 bytes of its digest and the number of its characters in 4 bytes.
_TURN = 20
#: Totals of a node. For one that other ranges may share, ``children``, ``leaves`` and ``saved`` leave out such children.
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_chars"]


def ordered_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation with its ``turns``, an array of structs ``role`` and ``text``.

    Turns are ordered by number (null first), then role and text; repeated rows are kept. Null roles and texts are empty.
    Rows without a conversation are left out.
    """
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    part = F.struct(F.col(turn).alias("turn"), empty(role).alias("role"), empty(text).alias("text"))
    talks = turns.where(F.col(conversation).isNotNull()).groupBy(conversation).agg(F.array_sort(F.collect_list(part)).alias("_turns"))
    return talks.select(conversation, F.transform("_turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _path(turns: Column) -> Column:
    """The turns as one byte string, in which equal first turns are equal first bytes."""
    def written(t: Column) -> Column:
        whole = F.concat(F.length(t["role"]).cast("string"), F.lit(" "), t["role"], t["text"])
        return F.concat(F.substring(F.sha2(whole, 256), 1, 32), F.lpad(F.hex(F.length(t["text"])), 8, "0"))

    return F.unhex(F.array_join(F.transform(turns, written), ""))


class TernaryTree:
    """Nodes are numbered in the order of their insertion, so that parents come before children; 0 is the root.

    The children of a node form a binary search tree: ``first`` is its top, ``low`` and ``high`` lead to its branches.
    """

    def __init__(self) -> None:
        self.code, self.parent, self.first, self.low, self.high = [-1], [-1], [0], [0], [0]

    def _add(self, code: int, parent: int) -> int:
        for column, value in ((self.code, code), (self.parent, parent), (self.first, 0), (self.low, 0), (self.high, 0)):
            column.append(value)
        return len(self.code) - 1

    def insert(self, codes: list[int]) -> list[int]:
        """Add a sequence; return the nodes on its path, without the root."""
        node, path = 0, []
        for code in codes:
            at, came, branch = self.first[node], node, self.first
            while at and self.code[at] != code:
                came, branch = at, self.low if code < self.code[at] else self.high
                at = branch[at]
            if not at:
                at = branch[came] = self._add(code, node)
            node = at
            path.append(node)
        return path


def middle_first(count: int) -> Iterator[int]:
    """0 to ``count`` - 1, the middle before both halves."""
    waiting = [(0, count)]
    while waiting:
        start, stop = waiting.pop()
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            waiting += [(middle + 1, stop), (start, middle)]


def _keys(path: bytes) -> list[bytes]:
    """Digests of all beginnings of a path, from the empty one on."""
    so_far, keys = sha256(), [sha256().digest()[:16]]
    for i in range(0, len(path), _TURN):
        so_far.update(path[i : i + _TURN])
        keys.append(so_far.copy().digest()[:16])
    return keys


def trie_of_range(paths: list[bytes], counts: list[int], least: list) -> dict[str, list]:
    """The nodes of sorted distinct paths, each held by ``counts`` conversations of which ``least`` is the smallest.

    ``key`` is set for nodes that may go on in another range, ``up`` for the children of such nodes, ``ends`` for nodes
    where a conversation ends (its path's digest).
    """
    turns = [[p[i : i + _TURN] for i in range(0, len(p), _TURN)] for p in paths]
    distinct = sorted({t for ts in turns for t in ts})
    number = {t: i for i, t in enumerate(distinct)}
    tree, last, edge = TernaryTree(), [0] * len(paths), {}
    for i in middle_first(len(paths)):
        nodes = [0, *tree.insert([number[t] for t in turns[i]])]
        last[i] = nodes[-1]
        if i in (0, len(paths) - 1):
            edge.update(zip(nodes, _keys(paths[i])))
    size = len(tree.code)
    conv, n, children, leaves, saved, ends = [None] * size, [0] * size, [0] * size, [0] * size, [0] * size, [None] * size
    for path, node, count, smallest in zip(paths, last, counts, least):
        n[node], conv[node], ends[node] = count, smallest, sha256(path).digest()[:16]
    chars = [0] + [int.from_bytes(distinct[c][16:]) for c in tree.code[1:]]
    depth = [0] * size
    for node in range(1, size):
        depth[node] = depth[tree.parent[node]] + 1
    for node in range(size - 1, 0, -1):
        up = tree.parent[node]
        n[up] += n[node]
        conv[up] = conv[node] if conv[up] is None else min(conv[up], conv[node])
        if node not in edge:
            leaves[node] = leaves[node] or 1
            saved[node] += (n[node] - 1) * chars[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    own = range(size)
    return {
        "conv": conv, "depth": depth, "parent": [None if p in edge or p < 0 else conv[p] for p in tree.parent],
        "n_convs": n, "n_children": children, "n_leaves": leaves, "saved_chars": saved, "ends": ends, "chars": chars,
        "key": [edge.get(i) for i in own], "up": [edge.get(tree.parent[i]) for i in own],
    }


def prefix_trie(talks: DataFrame, conversation: str = "conv_id", turns: str = "turns", range_turns: int = 200_000) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    ``talks`` has one row per conversation: a unique key and an array of structs ``role`` and ``text`` (see
    ``ordered_turns``); null or empty arrays are conversations without turns. A node is a sequence of first turns that at
    least one conversation has, from the empty one at depth 0 on. Nodes: ``conv``, the smallest key of its conversations,
    which with ``depth`` identifies it; ``parent``, the same of the node above (null at the root); ``n_convs``;
    ``n_children``; ``n_leaves``, childless nodes at or below it; ``saved_chars``, what storing each turn at or below it once
    instead of once a conversation saves; ``ends``, set where conversations end. The second table gives ``conversation``
    and ``ends``. Without conversations both are empty.

    Ranges hold about ``range_turns`` turns. Equal conversations are counted before they are sorted, so a common one is
    one row. The nodes that ranges share, at most two a range and depth, pass through one task as a stream.
    """
    kind = dict(talks.dtypes)[conversation]
    paths = talks.select(F.col(conversation).alias("id"), _path(F.coalesce(turns, F.array().cast(dict(talks.dtypes)[turns]))).alias("path")).checkpoint()
    distinct = paths.groupBy("path").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    schema = (f"conv {kind}, depth int, parent {kind}, n_convs bigint, n_children bigint, n_leaves bigint, saved_chars bigint, "
              "ends binary, chars bigint, key binary, up binary")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = ([], [], []), 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                for column, value in zip(held, row):
                    column.append(value)
                size += len(row[0]) // _TURN + 1
                if size >= range_turns:
                    yield from _batch(trie_of_range(*held), kind)
                    held, size = ([], [], []), 0
        if size:
            yield from _batch(trie_of_range(*held), kind)

    found = distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(build, schema).checkpoint()
    same = [F.first(c).alias(c) for c in ("depth", "up", "chars")]
    shared = found.where("key IS NOT NULL").groupBy("key").agg(
        *same, F.min("conv").alias("conv"), F.min("ends").alias("ends"), *[F.sum(c).alias(c) for c in _SUMS])
    order = ["key", "up", "depth", "chars", "conv", "ends", *_SUMS]
    shared = shared.select(order).repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(
        _add_up, f"key binary, up binary, depth int, chars bigint, conv {kind}, ends binary, " + ", ".join(f"{c} bigint" for c in _SUMS)).checkpoint()
    columns = ["conv", "depth", "parent", *_SUMS, "ends"]
    every = found.where("key IS NULL").select(*columns, "up").unionByName(shared.withColumn("parent", F.lit(None).cast(kind)).select(*columns, "up"))
    above = shared.select(F.col("key").alias("above"), F.col("conv").alias("_parent"))
    nodes = every.join(above, _or_nothing("up") == F.col("above"), "left").withColumn("parent", F.coalesce("parent", "_parent")).select(columns)
    return nodes, paths.select(F.col("id").alias(conversation), F.unhex(F.substring(F.sha2("path", 256), 1, 32)).alias("ends"))


def _or_nothing(key: str) -> Column:
    """A digest of 16 bytes, or a longer value that equals none, other for each node, so that nulls don't meet in one task."""
    return F.coalesce(F.col(key), F.concat_ws(" ", F.lit("nothing for the node"), "conv", "depth").cast("binary"))


def _batch(columns: dict[str, list], kind: str) -> Iterator[pa.RecordBatch]:
    key = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    types = {"conv": key, "parent": key, "depth": pa.int32(), "ends": pa.binary(), "key": pa.binary(), "up": pa.binary()}
    yield pa.RecordBatch.from_pydict({c: pa.array(v, types.get(c, pa.int64())) for c, v in columns.items()})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the totals of shared nodes, which come deepest first: each passes its own on to the node above."""
    below: dict[bytes, list[int]] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for r in rows:
            children, leaves, saved = below.pop(r["key"], (0, 0, 0))
            r["n_children"] += children
            r["n_leaves"] = r["n_leaves"] + leaves if r["n_children"] else 1
            r["saved_chars"] += saved + (r["n_convs"] - 1) * r["chars"]
            if r["up"] is not None:
                totals = below.setdefault(r["up"], [0, 0, 0])
                for i, value in enumerate((1, r["n_leaves"], r["saved_chars"])):
                    totals[i] += value
        yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)


def joined_digests(members: DataFrame, group: str, key: str) -> DataFrame:
    """For each value of ``group`` the SHA-256 digest, as ``sha256``, of its keys in ascending order, joined by commas.

    Keys are sorted and written in parallel, in pieces; one task then reads the pieces of a group as a stream, because
    this digest can't be computed in parts.
    """
    kinds = dict(members.dtypes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [(g, [k for _, k in run]) for g, run in groupby(zip(*(c.to_pylist() for c in batch.columns)), lambda r: r[0])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([g for g, _ in runs], batch.column(0).type), pa.array([k[0] for _, k in runs], batch.column(1).type),
                 pa.array([",".join(map(str, k)) for _, k in runs], pa.string())], ["g", "first", "keys"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.column(0).type
            for g, keys in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if state is not None and g == now:
                    state.update(b"," + keys.encode())
                    continue
                if state is not None:
                    done.append((now, state.hexdigest()))
                now, state = g, sha256(keys.encode())
            yield _pairs(done, kind)
        if state is not None:
            yield _pairs([(now, state.hexdigest())], kind)

    def _pairs(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([g for g, _ in done], kind), pa.array([d for _, d in done], pa.string())], [group, "sha256"])

    rows = members.select(F.col(group).alias("g"), F.col(key).alias("k")).repartitionByRange("g", "k").sortWithinPartitions("g", "k")
    pieces = rows.mapInArrow(write, f"g {kinds[group]}, first {kinds[key]}, keys string")
    return pieces.repartition("g").sortWithinPartitions("g", "first").mapInArrow(digest, f"{group} {kinds[group]}, sha256 string")
