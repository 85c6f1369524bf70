import math
import random
from collections import Counter

import numpy as np
import pytest

from topicgraph.operators.associations import association_vectors, near_pairs


def sentences():
    """Made-up sentences of words that keep to their own group of ten."""
    rng = random.Random(4)
    found = []
    for _ in range(250):
        group = rng.randrange(6)
        found.append([f"w{group}{rng.randrange(10)}" for _ in range(rng.randrange(12))])
    return [*found, ["rare", "w00"], [], ["w00"]]


def plain_pairs(texts, window):
    count = Counter()
    for t in texts:
        for a in range(len(t)):
            for b in range(a + 1, min(len(t), a + window + 1)):
                weight = (window + 1 - (b - a)) / window
                count[t[a], t[b]] += weight
                count[t[b], t[a]] += weight
    return count


def test_pairs_and_vectors_equal_a_dense_factorisation(spark):
    texts = sentences()
    corpus = spark.createDataFrame([(t,) for t in texts], "tokens array<string>").repartition(3)
    count = Counter()
    for r in near_pairs(corpus, 3).collect():
        count[r["a"], r["b"]] += r["weight"]
    plain = plain_pairs(texts, 3)
    assert count.keys() == plain.keys() and all(math.isclose(count[k], plain[k]) for k in plain)

    found = {r["word"]: r["vector"] for r in association_vectors(corpus, size=6, window=3).collect()}
    words = sorted(w for w, n in Counter(w for t in texts for w in t).items() if n >= 5)
    assert sorted(found) == words and {len(v) for v in found.values()} == {6}
    table = np.array([[plain[a, b] for b in words] for a in words])
    with np.errstate(divide="ignore"):
        table = np.maximum(np.log(table * table.sum() / np.outer(table.sum(0), table.sum(1))), 0)
    u, s, _ = np.linalg.svd(table)
    want, got = u[:, :6] * np.sqrt(s[:6]), np.array([found[w] for w in words])
    assert np.allclose(want @ want.T, got @ got.T, atol=0.02)


@pytest.mark.parametrize("texts", [[], [["a"]] * 6, [["a", "b"]] * 6])
def test_few_words(spark, texts):
    corpus = spark.createDataFrame([(t,) for t in texts], "tokens array<string>")
    rows = association_vectors(corpus, size=4).collect()
    assert {r["word"] for r in rows} == {w for t in texts for w in t}
    assert all(len(r["vector"]) == 4 and np.isfinite(r["vector"]).all() for r in rows)
