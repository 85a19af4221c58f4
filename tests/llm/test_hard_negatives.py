"""Hard negatives against all pairs, the curve against its definition, bounds against the scores."""

import numpy as np
import pytest

from funnelkit.llm.hard_negatives import hard_negatives, hilbert_index, score_bounds


@pytest.mark.parametrize(("dims", "bits"), [(1, 3), (2, 1), (2, 4), (3, 3), (5, 2)])
def test_curve_visits_each_place_once_and_moves_one_step(dims, bits):
    places = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
    index = hilbert_index(places, bits)
    assert sorted(index) == list(range(len(places)))
    assert (np.abs(np.diff(places[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_for_all_rows():
    rng = np.random.default_rng(1)
    x, block = rng.integers(-9, 9, (20, 5)), rng.integers(-9, 9, (30, 5))
    least, most = score_bounds(x, block.min(axis=0)[None], block.max(axis=0)[None])
    assert (least <= x @ block.T).all() and (x @ block.T <= most).all()


def plain_result(ids, x, labels, anchors):
    out = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            hard = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(int(ids[a]), int(ids[p]), r, int(ids[i]), int(scores[p]), int(scores[i])) for r, i in enumerate(hard[:5], 1)}
    return out


@pytest.mark.parametrize(("block_rows", "sample_rows", "spread"), [(40, 50, 2), (2000, 4000, 40)])
def test_negatives_equal_brute_force(spark, block_rows, sample_rows, spread):
    rng = np.random.default_rng(7)
    centres = rng.integers(-60, 60, (12, 6))
    x = centres[rng.integers(0, 12, 600)] + rng.integers(-spread, spread + 1, (600, 6))
    x[50:200] = x[0]  # one vector holds a quarter of the rows
    ids, labels = rng.permutation(3000)[:600], rng.integers(0, 4, 600)
    odd = [(5000, None, 1), (5010, [None] * 6, 1), (5020, [], 1), (5030, x[0].tolist(), None)]
    rows = [(int(i), v.tolist(), int(n)) for i, v, n in zip(ids, x, labels)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<int>, label int").selectExpr("*", "1 AS id", "2 AS low", "3 AS block")
    found = hard_negatives(df, df.where("vec_id % 10 = 0"), block_rows=block_rows, sample_rows=sample_rows).collect()
    expected = plain_result(ids, x, labels, ids[ids % 10 == 0])
    assert len(found) == len(expected) > 100 and set(map(tuple, found)) == expected


def test_blocks_are_full_and_their_zones_narrow(spark):
    from funnelkit.llm import hard_negatives as module
    rows = [(i, [i // 100 * 1000 + i % 7, 1], i % 2) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, v array<int>, label int")
    curve = spark.sparkContext.broadcast(module.Curve(np.array([v for _, v, _ in rows])))
    blocks = module._in_blocks(df, curve, 50, "block")
    assert sorted(map(tuple, blocks.groupBy("block").count().collect())) == [(i, 50) for i in range(20)]
    zones = {(tuple(r["least"]), tuple(r["most"])) for r in module.zone_maps(blocks).collect()}
    assert all(high[0] - low[0] <= 1006 for low, high in zones)


def test_no_rows_and_no_partners(spark):
    df = spark.createDataFrame([(0, [3, 4], "a"), (1, [-3, 4], "b")], "vec_id long, embedding array<int>, label string")
    assert hard_negatives(df, df).count() == 0
    assert hard_negatives(df.limit(0), df.limit(0)).count() == 0
