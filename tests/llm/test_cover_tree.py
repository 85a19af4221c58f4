"""Near duplicates by cover trees against all pairs."""

import numpy as np
import pytest

from funnelkit.llm.cover_tree import CoverTree, links_between, near_duplicates, smallest_linked


def plain_result(ids, x, labels, cosine):
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (u @ u.T >= cosine) & (labels[:, None] == labels)
    a, b = np.nonzero(linked)
    root = np.arange(len(ids))
    for _ in ids:
        np.minimum.at(root, a, root[b])
    return {int(i): (int(n) - 1, int(ids[r])) for i, n, r in zip(ids, linked.sum(axis=1), root)}


def clustered(rng, rows, dims, noise=0.12):
    """Groups of near copies of all sizes, chains between them, and single vectors."""
    centres = rng.normal(size=(rows // 8, dims))
    x = centres[np.minimum(rng.geometric(0.03, rows), len(centres)) - 1] * rng.uniform(0.1, 9, (rows, 1))
    return x * (1 + noise * rng.normal(size=x.shape))


@pytest.mark.parametrize("dims", [2, 8, 40])
def test_dual_traversal_finds_all_pairs(dims):
    x = clustered(np.random.default_rng(dims), 900, dims)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b, weights = CoverTree(x[:500]), CoverTree(x[300:]), np.arange(600)
    for node in range(len(a.start)):
        points = a.order[a.start[node] : a.stop[node]]
        assert np.linalg.norm(x[points] - x[points[0]], axis=1).max() <= a.radius[node] + 1e-7
    counts, root = links_between(a, b, weights, 0.98, cells=500)
    linked = x[:500] @ x[300:].T >= 0.98
    assert (counts == linked @ weights).all()
    p, q = np.nonzero(linked)
    assert (root == smallest_linked(np.arange(1100), p, 500 + q)).all()


@pytest.mark.parametrize("block_rows", [60, 4000])
def test_groups_equal_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    x, labels = clustered(rng, 700, 6), rng.integers(0, 3, 700)
    x[100:300], labels[100:300] = x[0], labels[0]  # one vector holds many rows
    ids = rng.permutation(1000)[:700]
    order = np.argsort(ids)
    ids, x, labels = ids[order], x[order], labels[order]
    odd = [(2000, None, 1), (2001, [0.0] * 6, 1), (2002, [float("nan")] * 6, 1), (2003, [None] * 6, 1), (2004, [], 1), (2005, x[0].tolist(), None)]
    rows = [(int(i), v.tolist(), int(n)) for i, v, n in zip(ids, x, labels)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS id", "2 AS v")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicates(df, block_rows=block_rows).collect()}
    assert found == plain_result(ids, x, labels, 0.98) | {i: (0, i) for i, _, _ in odd}


def test_negative_zeros_and_no_rows(spark):
    df = spark.createDataFrame([(1, [0.0, 1.0], "a"), (2, [-0.0, 1.0], "a"), (3, [0.0, 1e-200], "a"), (4, [0.0, -1.0], "a")],
                               "vec_id long, embedding array<double>, label string")
    assert sorted(map(tuple, near_duplicates(df).collect())) == [(1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 0, 4)]
    assert near_duplicates(df.limit(0)).count() == 0
