import numpy as np
import pytest

from topicgraph.operators import graph as G

EDGES = [("a", "b"), ("a", "c"), ("b", "c"), ("b", "a"), ("c", "d"), ("a", "b"), ("e", "d"), ("d", "f")]


def test_scores_solve_the_equation(spark):
    ids = {w: k for k, w in enumerate("abcdef")}
    edges = spark.createDataFrame([(ids[s], s, ids[d], d) for s, d in EDGES], "src_id long, src string, dst_id long, dst string")
    seeds = spark.createDataFrame([("a", 3.0), ("e", 1.0)], "word string, weight double")
    got = {r["word"]: r for r in G.rank_words(edges, seeds).collect()}
    w = np.array([0.75, 0, 0, 0, 0.25, 0])
    move = np.zeros((6, 6))
    for s, d in EDGES:
        move[ids[d], ids[s]] += 1
    out = move.sum(axis=0)
    move[:, out > 0] /= out[out > 0]
    move[:, out == 0] = w[:, None]
    want = np.linalg.solve(np.eye(6) - 0.85 * move, 0.15 * w)
    for word, k in ids.items():
        assert got[word]["score"] == pytest.approx(want[k], rel=1e-3)
        assert (got[word]["word_id"], got[word]["is_seed"]) == (k, word in "ae")


def test_no_seeds(spark):
    edges = spark.createDataFrame([], "src_id long, src string, dst_id long, dst string")
    assert G.rank_words(edges, spark.createDataFrame([], "word string, weight double")).count() == 0
