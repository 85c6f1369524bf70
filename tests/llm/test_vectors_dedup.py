import numpy as np
import pytest

from topicgraph.llm import vectors as V


def plain(rows, least=0.98):
    """n_links and component_id by comparing all pairs."""
    good = {}
    for i, (_, v, label) in enumerate(rows):
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            good[i] = np.array(v, np.float32).astype(float)
    links = {i: set() for i in range(len(rows))}
    for i in good:
        for j in good:
            if i < j and rows[i][2] == rows[j][2] and len(good[i]) == len(good[j]):
                cos = good[i] @ good[j] / np.linalg.norm(good[i]) / np.linalg.norm(good[j])
                if cos >= least:
                    links[i].add(j)
                    links[j].add(i)
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        out[rows[i][0]] = (len(links[i]), min(rows[j][0] for j in seen))
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented vectors: chains of near copies, dense groups, exact copies, other scales and unusable ones."""
    rng = np.random.default_rng(4)
    vectors = []
    for _ in range(12):
        v = rng.normal(size=16)
        for _ in range(rng.integers(1, 25)):
            vectors.append(v * rng.uniform(0.1, 10))
            v = v + rng.normal(size=16) * rng.choice([0, 0.05, 0.13])
    vectors += list(rng.normal(size=(150, 16)))
    rows = [(5 * i, [float(np.float32(x)) for x in v], int(rng.integers(2))) for i, v in enumerate(vectors)]
    nan = float("nan")
    odd = [None, [], [0.0] * 16, [nan] * 16, [1.0, None], [float("inf")] + [0.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows += [(10_000 + i, v, 1) for i, v in enumerate(odd)]
    return rows + [(20_000 + i, rows[0][1], None) for i in range(2)]


def test_links_equal_a_comparison_of_all_pairs(spark, rows, monkeypatch):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    want = plain(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in V.near_duplicate_vectors(table).collect()}
    assert got == want
    whole = V.vector_links
    monkeypatch.setattr(V, "vector_links", lambda n, least, blocks: whole(n, least, blocks, bucket_rows=5))
    rows_ = V.near_duplicate_vectors(table, blocks=3).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows_} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows_)


def test_empty_table(spark):
    assert V.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
