"""Nearest neighbours against a full comparison."""

import numpy as np
from pyspark.sql import functions as F

from marquee.llm.neighbours import best_first, exact_scores, nearest, search_block

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    data = rng.standard_normal((1500, 48)).astype(np.float32)
    data[100:140] = data[0]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [None] * 48, [1.0] * 3]
    rows += [(2000 + 20 * i, v, "x") for i, v in enumerate(odd)]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=10, block_rows=400, query_rows=30).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 1500, 20))
    exact = data.astype(float)
    hits = 0
    for q, ids in found.items():
        score = exact @ exact[q]
        score[q] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(len(score)), -score))[:10].tolist()))
    assert hits / (10 * len(found)) >= 0.97
    assert found[0] == list(range(100, 110))


def test_fewer_vectors_than_asked_for(spark):
    rows = [(0, [1.0, 0.0], "x"), (1, [0.5, 1.0], "x"), (2, [-1.0, 0.0], "x")]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 1, 0.5), (2, 2, -1.0)]
    assert nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_best_first_keeps_ties_at_the_cut_for_the_ids_to_decide():
    ids = np.array([9, 8, 7, 6, 5, 4, 4])
    scores = np.array([1.0, 2.0, 1.0, 3.0, 1.0, np.nan, 0.5])
    everything = np.lexsort((ids, -scores))
    for k in range(9):
        assert best_first(ids, scores, k).tolist() == everything[:k].tolist()


def test_scores_are_the_same_however_many_rows_are_chosen():
    vectors = np.random.default_rng(1).standard_normal((1500, 51))
    whole = np.einsum("ij,j->i", vectors, vectors[3])
    for rows in (np.arange(1500), np.arange(1, 1500, 2), np.array([7]), np.array([], int)):
        assert exact_scores(vectors, rows, vectors[3]).tolist() == whole[rows].tolist()


def test_a_block_with_repeated_ids_and_many_ties():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-1, 2, (900, 12)) + 0.25
    ids = rng.integers(0, 400, 900)
    query_id, vec_id, score = search_block(ids, vectors, np.array([5, 5]), vectors[:2], 20, 1e9)
    assert query_id.tolist() == [5] * 40
    for i, query in enumerate(vectors[:2]):
        exact = vectors @ query
        # A vector with the query's own id can't be its neighbour.
        order = [j for j in np.lexsort((ids, -exact)) if ids[j] != 5][:20]
        assert vec_id[20 * i : 20 * i + 20].tolist() == ids[order].tolist()
        assert np.allclose(score[20 * i : 20 * i + 20], exact[order])
