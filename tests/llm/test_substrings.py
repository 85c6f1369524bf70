import random
import re

import pytest

from topicgraph.llm import substrings as S


def plain(docs, window):
    """Words kept of each document, by a table of every window."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    least = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            least.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, ws in words.items():
        gone = set()
        for k in range(len(ws) - window + 1):
            if least[tuple(ws[k : k + window])] < i:
                gone |= set(range(k, k + window))
        out[i] = (len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone))
    return out


@pytest.fixture(scope="module")
def docs():
    """Invented texts that share passages, whole or in part, with copies, loops and odd white space."""
    rng = random.Random(9)
    pick = lambda n: [rng.choice("ab é cd, 漢 E".split()) + str(rng.randrange(9)) for _ in range(n)]
    passages = [pick(n) for n in (11, 12, 13, 30, 60, 200)] + [["x"] * 40, ["x", "y"] * 30]
    rows = []
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(passages)
            a = rng.randrange(4)
            words += pick(rng.randrange(20)) + passage[a : len(passage) - rng.randrange(4)]
        rows.append(rng.choice([" ", " \n", "\t"]).join(words))
    rows += rows[:20] + [None, "", " ", "word", "long " * 100_000]
    return [(rng.random(), t) for t in rows]


@pytest.mark.parametrize("anchor_segments", [5_000, 3])
def test_kept_words_equal_a_plain_search(spark, docs, anchor_segments, monkeypatch):
    docs = [(i * 2, t) for i, (_, t) in enumerate(sorted(docs, key=lambda d: d[0]))]
    whole = S.repeated_passages
    monkeypatch.setattr(S, "repeated_passages", lambda d, w: whole(d, w, anchor_segments))
    monkeypatch.setattr(S, "INDEX_WORDS", 2_000)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as ranges")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in S.without_repeated_passages(table, window=12).collect()}
    assert got == plain(docs, 12)


def test_empty_table(spark):
    assert S.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
