"""The small graph: five words in two dimensions and a hand-checked topic log."""

import datetime as dt

import numpy as np
import pandas as pd

from topicgraph.operators import corpus as C
from topicgraph.operators import graph as G
from topicgraph.operators import neighbours as N
from topicgraph.operators import topics as T

VECTORS = [
    ("天气", [-1.0, 0.0]),
    ("改革", [0.0, 1.0]),
    ("股市", [1.0, 0.0]),
    ("货币", [3.0, 4.0]),
    ("金融", [4.0, 3.0]),
]
LOG = [
    (1, dt.datetime(2018, 7, 15, 0, 0, 0), "股市#a#b"),
    (2, dt.datetime(2018, 7, 15, 23, 59, 59), "股市"),
    (3, dt.datetime(2018, 7, 15, 12, 0, 0), "金融#"),
    (4, dt.datetime(2018, 7, 15, 12, 0, 0), "#金融#"),
    (5, dt.datetime(2018, 7, 15, 12, 0, 0), "火星"),
    (6, dt.datetime(2018, 7, 15, 12, 0, 0), None),
    (7, dt.datetime(2018, 7, 16, 0, 0, 0), "天气"),
    (2, dt.datetime(2018, 7, 15, 23, 59, 59), "股市"),
]


def vectors(spark):
    return spark.createDataFrame(VECTORS, "word string, vector array<float>")


def log(spark):
    return spark.createDataFrame(LOG, "id long, create_time timestamp_ntz, name string")


def test_daily_seeds(spark):
    seeds = {r["word"]: r["weight"] for r in T.daily_seeds(log(spark), vectors(spark), "2018-07-15").collect()}
    assert seeds == {"股市": 2.0, "金融": 1.0}


def test_daily_topic_counts_count_ids_once(spark):
    rows = {(r["day"], r["topic"]): r["weight"] for r in T.daily_topic_counts(log(spark)).collect()}
    assert rows[(dt.date(2018, 7, 15), "股市")] == 2.0
    assert rows[(dt.date(2018, 7, 15), "")] == 1.0
    assert sum(v for (d, _), v in rows.items() if d == dt.date(2018, 7, 15)) == 5.0


def test_two_hop_graph(spark):
    seeds = T.daily_seeds(log(spark), vectors(spark), "2018-07-15")
    edges = G.topic_graph(seeds, vectors(spark), (2, 1)).collect()
    got = sorted((r["hop"], r["src"], r["dst"], r["rank"], r["similarity"]) for r in edges)
    want = sorted(
        [
            (1, "股市", "金融", 1, 0.8),
            (1, "股市", "货币", 2, 0.6),
            (1, "金融", "货币", 1, 0.96),
            (1, "金融", "股市", 2, 0.8),
            (2, "股市", "金融", 1, 0.8),
            (2, "货币", "金融", 1, 0.96),
            (2, "金融", "货币", 1, 0.96),
        ]
    )
    assert got == want
    ids = {r["src"]: r["src_id"] for r in edges}
    assert ids == {"股市": 2, "金融": 4, "货币": 3}


def test_ties_break_by_word(spark):
    nn = N.nearest_words(spark.createDataFrame([("改革",)], "word string"), vectors(spark), 3).collect()
    assert [(r["neighbour"], r["similarity"]) for r in sorted(nn, key=lambda r: r["rank"])] == [
        ("货币", 0.8),
        ("金融", 0.6),
        ("天气", 0.0),
    ]


def test_vocabulary_index_is_dense_code_point_order(spark):
    words = ["b", "a", "AI", "ai", "中", "Ａ", ",", '"']
    df = spark.createDataFrame([(w, [1.0]) for w in words], "word string, vector array<float>")
    got = {r["word"]: r["word_id"] for r in N.vocabulary_index(df, partitions=3).collect()}
    assert got == {w: i for i, w in enumerate(sorted(words))}


def brute_force(words, vecs, k):
    v = np.array(vecs, dtype=np.float64)
    n = np.linalg.norm(v, axis=1)
    out = {}
    for i, w in enumerate(words):
        sims = []
        for j, u in enumerate(words):
            if i == j:
                continue
            s = 0.0 if n[i] == 0 or n[j] == 0 else float(v[i] @ v[j] / (n[i] * n[j]))
            sims.append((round(s, 6), u))
        sims.sort(key=lambda t: (-t[0], t[1]))
        out[w] = [u for _, u in sims[:k]]
    return out


def test_block_search_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    vecs = rng.normal(size=(300, 8)).astype(np.float32)
    vecs[5] = 0.0  # a zero vector has similarity 0 with everything
    vecs[9] = vecs[10]  # equal vectors tie at 1
    words = [f"w{i:03d}" for i in range(300)]
    df = spark.createDataFrame([(w, v.tolist()) for w, v in zip(words, vecs)], "word string, vector array<float>")
    got = {}
    for r in N.all_nearest_words(df, 5, block_rows=64).collect():
        got.setdefault(r["word"], []).append((r["rank"], r["neighbour"]))
    got = {w: [n for _, n in sorted(v)] for w, v in got.items()}
    assert got == brute_force(words, vecs.astype(np.float64), 5)


def test_each_block_emits_at_most_k_rows_per_query_when_many_words_tie():
    n, k = 500, 5
    words = [f"w{i:03d}" for i in range(n)]
    vecs = [[0.0, 0.0] if i % 3 else [1.0, 2.0] for i in range(n)]
    queries = pd.DataFrame({"qword": words, "qvector": vecs})
    vocab = pd.DataFrame({"word": words, "vector": vecs}).sample(frac=1, random_state=1)
    found = N._local_topk(k)(queries, vocab).sort_values(["word", "similarity", "neighbour"], ascending=[True, False, True])
    assert found.groupby("word")["neighbour"].apply(list).to_dict() == brute_force(words, vecs, k)


def test_approximate_search_recall(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(20, 16))
    vecs = np.concatenate([c + 0.3 * rng.normal(size=(30, 16)) for c in centres]).astype(np.float32)
    words = [f"w{i:03d}" for i in range(len(vecs))]
    df = spark.createDataFrame([(w, v.tolist()) for w, v in zip(words, vecs)], "word string, vector array<float>")
    exact = brute_force(words, vecs.astype(np.float64), 10)
    approx = {}
    for r in N.approx_nearest_words(df.select("word"), df, 10).collect():
        approx.setdefault(r["word"], set()).add(r["neighbour"])
    recall = np.mean([len(set(exact[w]) & approx.get(w, set())) / 10 for w in words])
    assert recall >= 0.9
    assert sum(len(v) == 10 for v in approx.values()) >= 0.99 * len(words)


def test_hot_topics_rank_by_weight_then_topic(spark):
    rows = [(i, dt.datetime(2018, 7, 15, 1), n) for i, n in enumerate(["b", "a", "a", "c", "", "", ""])]
    df = spark.createDataFrame(rows, "id long, create_time timestamp_ntz, name string")
    got = [(r["rank"], r["topic"], r["weight"]) for r in T.hot_topics_per_day(df, 2).orderBy("rank").collect()]
    assert got == [(1, "a", 2.0), (2, "b", 1.0)]


def test_rising_topics_compare_with_previous_calendar_day(spark):
    rows = [
        (1, dt.datetime(2018, 7, 1, 1), "a"),
        (2, dt.datetime(2018, 7, 2, 1), "a"), (3, dt.datetime(2018, 7, 2, 2), "a"), (4, dt.datetime(2018, 7, 2, 3), "b"),
        (5, dt.datetime(2018, 7, 4, 1), "a"),  # 3 July has no rows: a grows from 0
    ]
    df = spark.createDataFrame(rows, "id long, create_time timestamp_ntz, name string")
    got = {(r["day"], r["topic"]): (r["rank"], r["prev_weight"], r["growth"]) for r in T.rising_topics(df, 2).collect()}
    assert got[(dt.date(2018, 7, 2), "a")] == (1, 1.0, 1.0)
    assert got[(dt.date(2018, 7, 2), "b")] == (2, 0.0, 1.0)
    assert got[(dt.date(2018, 7, 4), "a")] == (1, 0.0, 1.0)


def test_days_do_not_move_with_the_session_time_zone(spark, data_dir):
    from topicgraph.plans import catalog

    folder, seen = f"{data_dir}/sf0.001", []
    for zone in ("UTC", "Asia/Shanghai"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        jobs = (catalog.topics_on_day, catalog.daily_seeds, lambda s, f: C.recent_articles(catalog.S.articles(s, f), "2018-07-15"))
        seen.append([sorted(job(spark, folder).drop("create_time").collect(), key=str) for job in jobs])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seen[0] == seen[1] and all(seen[0])
