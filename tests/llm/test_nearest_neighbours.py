"""Nearest neighbours against the inner products of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdledger.llm import nearest_neighbours
from crowdledger.llm.nearest_neighbours import nearest

SCHEMA = "vec_id long, embedding array<double>, rank string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [float(x) for x in v], "clash") for i, v in enumerate(vectors)], SCHEMA)


def neighbours(vectors, query, k):
    scores = vectors @ vectors[query]
    order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:k]
    return order, scores[order]


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_most_neighbours_are_found(spark, monkeypatch, spread):
    # Small parts, so that cells are divided; lengths differ, and a vector is there many times.
    monkeypatch.setattr(nearest_neighbours, "VECTOR_BLOCK", 300)
    monkeypatch.setattr(nearest_neighbours, "QUERY_BLOCK", 50)
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((12, 32))[rng.integers(0, 12, 4000)] + spread * rng.standard_normal((4000, 32))
    vectors *= rng.uniform(0.5, 2, (4000, 1))
    vectors[100:500] = vectors[100]
    found = nearest(table(spark, vectors), is_query=F.col("vec_id") % 20 == 0, k=10).toPandas()
    assert found.groupby("query_id")["rank"].apply(lambda r: sorted(r) == list(range(1, 11))).all() and found.query_id.nunique() == 200
    hits = 0
    for query, rows in found.sort_values("rank").groupby("query_id"):
        ids, scores = neighbours(vectors, query, 10)
        assert np.allclose(rows.score, vectors[rows.vec_id] @ vectors[query]) and (np.diff(rows.score) <= 0).all()
        hits += (rows.score.to_numpy() >= scores[-1] - 1e-9).sum()
    assert hits / 2000 >= 0.9


def test_odd_vectors(spark):
    nan = float("nan")
    vectors = [[1, 0], None, [0, 0], [nan, 1], [float("inf"), 1], [], [0.5, 0.5], [1, 2, 3], [0.5, 0.5], [-1, 0]]
    found = nearest(table(spark, vectors), is_query=F.lit(True), k=5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found)[:3] == [(0, 1, 6, 0.5), (0, 2, 8, 0.5), (0, 3, 9, -1.0)]
    assert {r.query_id for r in found} == {0, 6, 8, 9} and len(found) == 12
    assert nearest(table(spark, [None]), is_query=F.lit(True)).count() == 0
    assert nearest(table(spark, [[1.0]]), is_query=F.lit(True)).count() == 0
