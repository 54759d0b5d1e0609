"""Vector search against exact inner products."""

from __future__ import annotations

import math

import numpy as np

from lakeworks.llm import vector_search as vs


def exact(ids, values, query, own, count):
    scores = values @ query
    order = sorted((-s, i) for i, s in zip(ids, scores.tolist(), strict=True) if i != own)
    return [i for _, i in order[:count]]


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(vs, "SHARD_ROWS", 1500)
    monkeypatch.setattr(vs, "BLOCK_QUERIES", 60)
    rng = np.random.default_rng(1)
    values = rng.standard_normal((4000, 48)) * rng.uniform(0.5, 2, (4000, 1))
    values[3900:] = values[:100]  # ties
    odd = [None, [0.0] * 48, [math.nan] * 48, [math.inf] * 48, [None] * 48, [1.0, 2.0], [2.0, 1.0]]
    rows = [(k, v) for k, v in enumerate([*values.tolist(), *odd])]
    df = spark.createDataFrame([(i, v, i) for i, v in rows] + [(None, values[0].tolist(), 0)], "vec_id long, embedding array<double>, shard long")
    got = {}
    for r in vs.nearest_vectors(df, df.filter("vec_id % 20 = 0 or vec_id > 4004")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert [v[1] for v in got.pop(4005)] == [4006] and [v[1] for v in got.pop(4006)] == [4005]
    assert set(got) == set(range(0, 4000, 20))
    hits = 0
    for q, found in got.items():
        found.sort()
        assert [f[0] for f in found] == list(range(1, 21)) and q not in [f[1] for f in found]
        assert found == sorted(found, key=lambda f: (-f[2], f[1]))
        assert all(abs(values[i] @ values[q] - s) < 1e-9 for _, i, s in found)
        hits += len({f[1] for f in found} & set(exact(range(4000), values, values[q], q, 20)))
    assert hits >= 0.93 * 20 * len(got)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (20, [3.0, 0.0])], "vec_id long, embedding array<float>")
    got = [(r["rank"], r.vec_id) for r in vs.nearest_vectors(df, df.filter("vec_id = 20")).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 2)]
    repeated = df.filter("vec_id = 20").union(df.filter("vec_id = 20"))
    assert [r.vec_id for r in vs.nearest_vectors(df, repeated, 1).collect()] == [1]
    assert vs.nearest_vectors(df, repeated).count() == 2
    assert vs.nearest_vectors(df.filter("vec_id = 0"), df).collect() == []


def test_a_very_common_vector(spark, monkeypatch):
    monkeypatch.setattr(vs, "SHARD_ROWS", 500)
    values = np.random.default_rng(2).standard_normal((1500, 16))
    values[::3] = values[0] * 3
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values.tolist())], "vec_id long, embedding array<double>")
    got = {}
    for r in vs.nearest_vectors(df, df.filter("vec_id % 60 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    common = list(range(0, 66, 3))
    assert got == {q: [i for i in common if i != q][:20] for q in range(0, 1500, 60)}
