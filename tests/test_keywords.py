import math

from topicgraph.operators import keywords as K
from topicgraph.operators import ranking as R


def test_share_of_total_guard(spark):
    df = spark.createDataFrame([(1, 3.0), (1, 1.0), (2, 0.03), (2, 0.01)], "g long, v double")
    got = {(r["g"], r["v"]): r["s"] for r in R.share_of_total(df, "v", ["g"], "s").collect()}
    assert got[(1, 3.0)] == 0.75 and got[(1, 1.0)] == 0.25
    assert got[(2, 0.03)] == 0.03 and got[(2, 0.01)] == 0.01


def test_tfidf_keywords(spark):
    toks = [(1, "a"), (1, "a"), (1, "b"), (1, "，"), (2, "b"), (2, "c"), (3, "c")]
    df = spark.createDataFrame(toks, "doc_id long, word string")
    got = {(r["doc_id"], r["word"]): (r["rank"], r["score_share"], r["freq_share"]) for r in K.keywords(df, ["doc_id"], 2).collect()}
    n = 3
    sa = 2 * math.log((n + 1) / 2)
    sb = 1 * math.log((n + 1) / 3)
    assert got[(1, "a")][0] == 1 and abs(got[(1, "a")][1] - sa / (sa + sb)) < 1e-12
    assert abs(got[(1, "b")][2] - 1 / 3) < 1e-12
    assert (1, "，") not in got


def test_word_counts(spark):
    toks = spark.createDataFrame([(1, "a"), (1, "a"), (1, "，"), (2, "a"), (2, "b")], "doc_id long, word string")
    d = spark.createDataFrame([("a",)], "word string")
    got = {r["word"]: (r["count"], r["docs"], r["in_dictionary"]) for r in K.word_counts(toks, d).collect()}
    assert got == {"a": (3, 2, True), "，": (1, 1, False), "b": (1, 1, False)}
