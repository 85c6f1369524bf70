import math
import random
import re
from collections import Counter

import numpy as np

from topicgraph.llm import search as S


def terms_of(text):
    low = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def plain(docs, items, k=20):
    """The ranking by its definition, one query and document at a time."""
    held = [(i, Counter(terms_of(t))) for i, t in docs]
    many, length = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for name, text in items:
        scores = []
        for doc, counts in held:
            m, score = 75 + 25 * sum(counts.values()) * many // max(length, 1), 0
            for term in terms_of(text):
                if tf := counts[term]:
                    weight = math.floor(1000 * math.log((2 * many + 2) / (2 * df[term] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(name, r, doc, -score) for r, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_shared_sums_equal_plain_sums():
    """Invented queries over few terms, so that they share many."""
    rng = random.Random(3)
    queries = [[rng.randrange(40) for _ in range(rng.choice([0, 1, 9, 30, 150]))] for _ in range(60)]
    graph = S.SharedSums(queries, 40)
    values = np.random.default_rng(3).integers(0, 1000, (40, 17))
    want = np.stack([values[q].sum(axis=0) if q else np.zeros(17, int) for q in queries])
    assert (graph.scores(values) == want).all()
    assert graph.pairs and len(graph.pairs) + sum(map(len, graph.parts)) < sum(map(len, queries)) / 2


def test_ranking_equals_the_plain_one(spark):
    """Invented documents and items, with ties, repeated rows, nulls, odd characters and one very long text."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "漢字", "7", "A", "a"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 5, 40]))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "..."), (303, text(60_000)), (5, docs[5][1]), (None, text(9)), (900, docs[7][1])]
    items = [(f"i{i}", text(rng.choice([1, 3, 12]))) for i in range(25)]
    items += [("none", None), ("empty", " - "), ("absent", "zzz"), ("long", text(2_000))]
    d = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id long, text string, terms string, n int").repartition(7)
    i = spark.createDataFrame([(*r, "x") for r in items], "item_id string, text string, score string")
    want = sorted(plain(docs, items))
    assert sorted(map(tuple, S.rank_documents(d, i).collect())) == want
    assert sorted(map(tuple, S.rank_documents(d, i, block_words=400).collect())) == want
    assert S.rank_documents(d.limit(0), i).count() == S.rank_documents(d, i.limit(0)).count() == 0
