"""Vector search against brute force, and the balance of shards."""

import numpy as np
from pyspark.sql import functions as F

from funnelkit.llm import vector_search
from funnelkit.llm.sharding import kd_shards
from funnelkit.llm.vector_search import nearest_vectors


def test_neighbours_reach_the_wanted_recall_with_exact_scores(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 8))
    x = centres[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 8))
    x[2000:2600] = x[0]  # one vector holds a fifth of the rows
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3000, None), (3001, [0.0] * 8), (3002, [float("nan")] * 8), (3003, [None] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(df, df.where("vec_id % 20 = 0"), nearest=10, sample_rows=1000, salt_rows=100).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert len(by_query) == 150
    hits = 0
    for q, got in by_query.items():
        scores = x @ x[q]
        assert np.allclose([s for _, s in got], scores[[v for v, _ in got]]) and len(got) == 10
        order = [i for i in np.lexsort((np.arange(len(x)), -scores.round(9))) if i != q][:10]
        hits += len(set(order) & {v for v, _ in got})
    assert hits >= 0.9 * 1500


def test_small_leaves_do_not_shorten_the_result(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "calibrate", lambda *_: None)  # one leaf a query, of at most 32 vectors
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(5).normal(size=(300, 4)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(df, df.where("vec_id < 20"), nearest=40).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [40] * 20


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    rows = nearest_vectors(df, df.where("vec_id = 1")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in rows] == [(1, 2, 1.0), (2, 3, 0.0)]
    assert nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_repeated_rows_count_once(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0])] * 30 + [(2, [1.0, 0.0]), (3, [2.0, 1.0]), (3, [2.0, 1.0])], "vec_id long, embedding array<double>")
    rows = nearest_vectors(df, df.where("vec_id = 3")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in rows] == [(1, 1, 2.0), (2, 2, 2.0)]


def test_shards_have_equal_weight_and_gapless_slots(spark):
    rows = spark.range(4000).select(F.col("id").alias("key"), (F.col("id") % 7 * 10 + 1).alias("size"), F.when(F.col("id") % 3 > 0, 5).alias("same"), F.lit("x").alias("shard"))
    placed = kd_shards(rows, "key", "size", [F.col("same"), F.col("key")], 6).toPandas()
    by_shard = placed.groupby("shard").agg(size=("size", "sum"), n=("slot", "size"), top=("slot", "max"), kinds=("slot", "nunique"))
    assert list(by_shard.index) == list(range(6)) and len(placed) == 4000
    assert (by_shard["n"] == by_shard["top"] + 1).all() and (by_shard["n"] == by_shard["kinds"]).all()
    assert by_shard["size"].max() - by_shard["size"].min() < 400
    assert kd_shards(rows.limit(0), "key", "size", [F.col("key")], 4).count() == 0
