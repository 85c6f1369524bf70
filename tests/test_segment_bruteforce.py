"""Segmentation against a direct Python walk on random text over a small alphabet."""

import math
import random

from topicgraph.operators import segment as SG

ALPHABET = "天地玄黄宇宙洪荒日月"


def walk_base(run, words, max_len):
    out, p = [], 0
    while p < len(run):
        step = 1
        for n in range(min(max_len, len(run) - p), 1, -1):
            if run[p : p + n] in words:
                step = n
                break
        out.append(run[p : p + step])
        p += step
    return out


def walk_precise(run, words, total):
    n = len(run)
    best = [(0.0, 0)] * (n + 1)
    for i in range(n - 1, -1, -1):
        top = None
        for ln in range(1, n - i + 1):
            piece = run[i : i + ln]
            if ln > 1 and piece not in words:
                continue
            v = math.log(max(words.get(piece, 1), 1)) - math.log(total) + best[i + ln][0]
            key = (round(v, 9), ln)
            if top is None or key > top[0]:
                top = (key, v, ln)
        best[i] = (top[1], top[2])
    out, p = [], 0
    while p < n:
        out.append(run[p : p + best[p][1]])
        p += best[p][1]
    return out


def test_random_runs(spark):
    rng = random.Random(3)
    words = {}
    while len(words) < 25:
        w = "".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 4)))
        words[w] = rng.choice([1, 3, 10, 50, 200])
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    d = spark.createDataFrame(list(words.items()), "word string, freq long")
    total = sum(words.values())
    max_len = max(len(w) for w in words)
    for mode, walk in (("base", lambda t: walk_base(t, words, max_len)), ("precise", lambda t: walk_precise(t, words, total))):
        got = {}
        for r in SG.segment(docs, d, mode).collect():
            got.setdefault(r["doc_id"], []).append((r["pos"], r["word"]))
        for i, t in enumerate(texts):
            assert [w for _, w in sorted(got[i])] == walk(t), (mode, t)


def test_a_dictionary_in_several_blocks_gives_the_same(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 4)))
    words = {word(): rng.choice([1, 10, 200]) for _ in range(40)}
    docs = spark.createDataFrame([(i, ",".join("".join(word() for _ in range(9)) for _ in range(i % 4))) for i in range(40)], "doc_id long, text string")
    d = spark.createDataFrame(list(words.items()), "word string, freq long")
    rules = spark.createDataFrame(
        [(i, p, [(p[0], "a"), (p[1:], "b")]) for i, p in enumerate({word() + word() for _ in range(12)})],
        "line_no long, phrase string, parts array<struct<word:string,tag:string>>",
    )
    for mode in SG.MODES:
        whole = sorted(map(tuple, SG.token_lists(docs, d, mode, rules).collect()))
        with monkeypatch.context() as m:
            m.setattr(SG, "BLOCK_CHARACTERS", 40)
            m.setattr(SG, "BATCH_CHARACTERS", 50)
            assert sorted(map(tuple, SG.token_lists(docs, d, mode, rules).collect())) == whole
