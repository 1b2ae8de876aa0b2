"""Recall of the prefix forest against brute force, with equal vectors and odd rows."""

from __future__ import annotations

import numpy as np

from ticketlens.llm.neighbours import nearest_neighbours
from ticketlens.llm.queries import embedding_neighbours


def brute(ids, points, query, own, k=10):
    rows = sorted((float(np.sqrt(((p - own) ** 2).sum())), i) for i, p in zip(ids, points) if i != query)
    return rows[:k]


def test_recall_and_exact_scores(spark, data_root):
    base = f"{data_root}/sf0.1"
    rows = spark.read.parquet(f"{base}/embeddings.parquet").collect()
    points = {r["vec_id"]: np.array(r["embedding"], np.float64) for r in rows}
    got = {}
    for r in embedding_neighbours(spark, base).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["score"], r["vec_id"])
    assert set(got) == {i for i in points if i % 100 == 0}
    hits = 0
    for query, near in got.items():
        assert sorted(near) == list(range(1, 11)) and [near[i] for i in range(1, 11)] == sorted(near.values())
        want = brute(points, points.values(), query, points[query])
        assert all(abs(s - np.linalg.norm(points[i] - points[query])) < 1e-12 for s, i in near.values())
        hits += len({i for _, i in want} & {i for _, i in near.values()})
    assert hits / len(got) / 10 >= 0.9


def test_equal_vectors_and_odd_rows(spark):
    rows = [(i, [1.0, 2.0]) for i in range(40)] + [(50, [1.0, 2.5]), (60, None), (61, [0.0, 0.0]), (62, [None, 1.0]),
                                                   (63, [float("nan"), 1.0]), (64, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest_neighbours(vectors, "vec_id in (3, 50, 61)", k=5).collect()}
    assert [got[3, i] for i in range(1, 6)] == [0, 1, 2, 4, 5]
    assert [got[50, i] for i in range(1, 6)] == [0, 1, 2, 3, 4] and len(got) == 10
    assert nearest_neighbours(vectors.limit(2), "true", k=5).count() == 2
    assert nearest_neighbours(vectors.where("false"), "true").count() == 0
