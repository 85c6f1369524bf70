import random
import re
from collections import Counter, defaultdict

import pytest

from topicgraph.operators.recurring import recurring_terms


def plain(texts, known, least):
    """Counts every substring of every run."""
    count, docs = Counter(), defaultdict(set)
    for k, text in enumerate(texts):
        for run in re.findall("[一-鿿]+", re.sub("[ \t\n\x0b\f\r　]", "", text or "")):
            for i in range(len(run)):
                for j in range(i + 2, len(run) + 1):
                    count[run[i:j]] += 1
                    docs[run[i:j]].add(k)
    longest = Counter()
    for s, n in count.items():
        for part in (s[1:], s[:-1]):
            longest[part] = max(longest[part], n)
    return {(s, n, len(docs[s])) for s, n in count.items() if n >= least and s not in known and longest[s] < n}


@pytest.mark.parametrize("width", [4, 16])
def test_equals_a_plain_count(spark, width):
    rng = random.Random(3)
    name = "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(41))
    texts = ["".join(rng.choice("股市上涨下跌，。a ") for _ in range(rng.randrange(90))) for _ in range(60)]
    texts += [f"{rng.choice('股市上')}{name}{rng.choice('涨下，')}" for _ in range(9)]  # longer than a piece
    texts += [texts[3]] * 6 + ["", None, "no Han", "哈" * 30, "股 市　上\n涨", "鿿一" * 5]
    known = {"股市", "上涨"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    rows = recurring_terms(docs, spark.createDataFrame([(w,) for w in known], "word string"), 5, width).collect()
    assert len({r["word"] for r in rows}) == len(rows)
    assert {tuple(r) for r in rows} == plain(texts, known, 5)


def test_small_batches_add_up(spark):
    """Terms go on from one batch of sorted pieces to the next."""
    texts = ["股市上涨，股市下跌，股市上涨了"] * 4 + ["涨了股市上", "跌股市"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        rows = recurring_terms(docs, spark.createDataFrame([], "word string"), 3).collect()
    finally:
        spark.conf.set(size, before)
    assert {tuple(r) for r in rows} == plain(texts, set(), 3)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert recurring_terms(docs, spark.createDataFrame([], "word string")).count() == 0
