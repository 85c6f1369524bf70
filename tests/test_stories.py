import datetime as dt
import random

from topicgraph.operators import stories as S


def reach(links):
    """The least node of each node's component, by walking."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return {n: c for n, c in found.items() if n != c}


def test_components_equal_a_walk(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(k, k + 1) for k in range(1000, 1060)] + [(2000, k) for k in range(2001, 2100)] + [(7, 7), links[0]]
    rows = S.components(spark.createDataFrame(links, "a int, b int")).collect()
    assert len(rows) == len({r["node"] for r in rows})
    assert {r["node"]: r["component"] for r in rows} == reach(links)
    assert S.components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_stories_of_a_day(spark):
    # a - b - c lie along an arc, and x, y far from them; only b connects a and c.
    vectors = {"a": [1.0, 0.0], "b": [0.9, 0.4], "c": [0.6, 0.8], "x": [-1.0, 0.1], "y": [-1.0, 0.12]}
    one, two = dt.date(2018, 7, 15), dt.date(2018, 7, 16)
    seeds = [(one, w, n) for w, n in (("a", 2.0), ("b", 1.0), ("c", 2.0), ("x", 5.0))] + [(two, "a", 1.0), (two, "c", 3.0)]
    rows = S.daily_stories(
        spark.createDataFrame(seeds, "day date, word string, weight double"),
        spark.createDataFrame(list(vectors.items()), "word string, vector array<float>"), 1,
    ).collect()
    assert {(r["day"], r["word"]): (r["story"], r["story_weight"]) for r in rows} == {
        (one, "a"): ("a", 5.0), (one, "b"): ("a", 5.0), (one, "c"): ("a", 5.0), (one, "x"): ("x", 5.0),
        (two, "a"): ("a", 1.0), (two, "c"): ("c", 3.0),
    }
