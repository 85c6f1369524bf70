"""New words against a direct Python count on made-up text."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from topicgraph.operators import newwords as NW

# Made-up documents: a planted four-character word recurs in varied contexts.
DOCS = [
    "甲乙丙丁戊己庚辛壬癸龙凤呈祥天地玄黄",
    "龙凤呈祥宇宙洪荒龙凤呈祥日月盈昃",
    "辰宿列张龙凤呈祥寒来暑往秋收冬藏",
    "闰余成岁龙凤呈祥律吕调阳云腾致雨",
    "露结为霜金生丽水龙凤呈祥玉出昆冈",
    "剑号巨阙珠称夜光龙凤呈祥果珍李柰",
]


def python_scores(texts, dictionary, min_count):
    runs = [r for t in texts for r in re.findall("[一-鿿]+", t)]
    H = sum(len(r) for r in runs)
    cnt, left, right = Counter(), defaultdict(Counter), defaultdict(Counter)
    edges_l, edges_r = Counter(), Counter()
    for r in runs:
        for i in range(len(r)):
            for n in range(1, 5):
                if i + n > len(r):
                    break
                g = r[i : i + n]
                cnt[g] += 1
                if i > 0:
                    left[g][r[i - 1]] += 1
                else:
                    edges_l[g] += 1
                if i + n < len(r):
                    right[g][r[i + n]] += 1
                else:
                    edges_r[g] += 1

    def ent(c, e, n):
        return -sum(v / n * math.log(v / n) for v in c.values()) + e * (1 / n) * math.log(n)

    out = {}
    for g, c in cnt.items():
        if len(g) < 2 or c < min_count or g in dictionary:
            continue
        coh = min(math.log(c * H / (cnt[g[:k]] * cnt[g[k:]])) for k in range(1, len(g)))
        free = min(ent(left[g], edges_l[g], c), ent(right[g], edges_r[g], c))
        if coh * free > 0:
            out[g] = coh * free
    return out


def test_scores_match_direct_count(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(DOCS)], "doc_id long, text string")
    d = spark.createDataFrame([("天地",)], "word string")
    got = {r["word"]: r["score"] for r in NW.new_word_scores(docs, d, [], 2).collect()}
    want = python_scores(DOCS, {"天地"}, 2)
    assert set(got) == set(want)
    for w in want:
        assert abs(got[w] - want[w]) < 1e-9
    top = NW.new_words(docs, d, [], 1, 2).collect()
    assert top[0]["word"] == "龙凤呈祥"


def test_per_group_scores(spark):
    docs = spark.createDataFrame([(i % 2, t) for i, t in enumerate(DOCS)], "g long, text string")
    d = spark.createDataFrame([], "word string")
    got = {(r["g"], r["word"]): r["score"] for r in NW.new_word_scores(docs, d, ["g"], 2).collect()}
    for g in (0, 1):
        want = python_scores([t for i, t in enumerate(DOCS) if i % 2 == g], set(), 2)
        assert {w for (gg, w) in got if gg == g} == set(want)


def test_rows_scored_alone_equal_their_groups(spark):
    docs = spark.createDataFrame([(i, t * 2 + "，" + DOCS[i - 1]) for i, t in enumerate(DOCS)] + [(98, None), (99, "")], "g long, text string")
    d = spark.createDataFrame([("天地",)], "word string")
    key = lambda df: sorted((r["g"], r["word"], round(r["score"], 9), r["count"]) for r in df.collect())
    found = key(NW.new_word_scores(docs, d, ["g"], 2, unique=True))
    assert found and found == key(NW.new_word_scores(docs, d, ["g"], 2))


def test_a_character_moves_once(spark):
    """A text without repeats is moved as one window and one single character for each of its characters."""
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 3000)))
    docs = spark.createDataFrame([(text,)], "text string")
    moved = NW.window_counts(docs, F.lit(0)).agg(F.sum(F.size("gram"))).first()[0]
    assert moved == 2 * len(text)


def test_cut_happens_before_known_filter(spark):
    words = spark.createDataFrame([(1, "A", 3.0), (1, "B", 2.0), (1, "C", 1.0)], "doc_id long, word string, score double")
    top2 = NW.top_new_words(words, ["doc_id"], 2)
    known = spark.createDataFrame([("A",)], "word string")
    assert [r["word"] for r in NW.without_known(top2, known).collect()] == ["B"]


def test_entries_are_added_up_in_order():
    draw = np.random.default_rng(1)
    for groups in (1, 3, 70_000):
        columns = [draw.integers(0, groups, 5000), draw.integers(0, 1 << 60, 40)[draw.integers(0, 40, 5000)], draw.integers(-1, 3, 5000), draw.integers(1, 9, 5000)]
        want = Counter()
        for *key, n in zip(*(c.tolist() for c in columns)):
            want[tuple(key)] += n
        assert list(zip(*(c.tolist() for c in NW._add_up(*columns)))) == [(*key, n) for key, n in sorted(want.items())]
