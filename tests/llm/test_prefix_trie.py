"""The conversation trie against a plain dictionary of all beginnings."""

from hashlib import sha256

import numpy as np
import pytest

from funnelkit.llm.prefix_trie import TernaryTree, middle_first, ordered_turns, prefix_trie
from funnelkit.llm.queries import trie_nodes


def plain_trie(talks):
    """Every node by its turns: the same columns as ``trie_nodes``."""
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_talks(count=250):
    """Made up: short texts that often repeat, one very common conversation, one that is long."""
    rng, texts = np.random.default_rng(1), ["", "a", "bb", "é日", "long " * 9]
    talks = {i: [(str(rng.choice(["user", "assistant"])), str(rng.choice(texts))) for _ in range(rng.integers(1, 6))] for i in range(count)}
    talks |= {i: [("user", "hello"), ("assistant", "hello")] for i in range(count, count + 90)}
    return talks | {999: [("user", "hello")] * 60}


@pytest.mark.parametrize("range_turns", [7, 100_000])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, range_turns):
    from funnelkit.llm import queries
    monkeypatch.setattr(queries, "prefix_trie", lambda talks: prefix_trie(talks, range_turns=range_turns))
    talks = made_up_talks()
    rows = [(c, i, r, t, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    found = trie_nodes(ordered_turns(turns)).collect()
    assert sorted(map(tuple, found), key=str) == plain_trie(talks)


def test_null_repeated_and_missing_turns(spark):
    rows = [(1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (None, 1, "user", "lost"), (2, 0, "", "")]
    talks = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in talks.collect()} == {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]}
    none = spark.sql("SELECT 7L AS conv_id, CAST(NULL AS array<struct<role: string, text: string>>) AS turns")
    found = trie_nodes(none).collect()
    assert [tuple(r) for r in found] == [(7, 0, None, 1, 0, 1, 0, sha256(b"7").hexdigest())]
    assert trie_nodes(talks.limit(0)).count() == 0


def test_siblings_stay_balanced():
    tree, order = TernaryTree(), list(middle_first(1000))
    assert sorted(order) == list(range(1000))
    for i in order:
        tree.insert([i])
    steps = {tree.first[0]: 1}
    for node in range(1, 1001):
        for branch in (tree.low[node], tree.high[node]):
            if branch:
                steps[branch] = steps[node] + 1
    assert max(steps.values()) == 10
