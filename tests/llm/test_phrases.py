import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from topicgraph.llm import phrases as P


def plain(docs, least, top):
    """The phrases by their definition, from counts of all runs of up to four words."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                f[lang].update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if " " in p and a >= least}
        rows = []
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                l, r = counts[" ".join(words[:k])], counts[" ".join(words[k:])]
                cuts.append((2_000_000 * a // (l + r), k, l, r))
            score, _, l, r = min(cuts)
            if not any(f" {phrase} " in f" {q} " and 100 * b >= 80 * a for q, b in candidates.items() if q != phrase):
                rows.append((-score, -a, phrase.encode(), phrase, a, l, r, n[lang], score))
        out += [(lang, k, *row[3:]) for k, row in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_pairs_are_counted_in_tiles_and_by_sorting():
    rng = np.random.default_rng(1)
    left = np.r_[rng.integers(0, 40, 200_000), rng.integers(0, 50_000, 5_000), np.full(9, -7)]
    right = np.r_[rng.integers(0, 2_000, 200_000), rng.integers(0, 50_000, 5_000), np.full(9, 3)]
    got = Counter()
    for a, b, n in P.count_pairs(left, right):
        got.update(dict(zip(zip(a.tolist(), b.tolist(), strict=True), n.tolist(), strict=True)))
    assert got == Counter(zip(left.tolist(), right.tolist(), strict=True))
    for some in (slice(None), left >= 0, slice(0, 0)):
        sums = P.add_up(left[some], right[some], right[some] + 1)
        want = Counter()
        for a, b in zip(left[some].tolist(), right[some].tolist(), strict=True):
            want[a, b] += b + 1
        assert {(a, b): n for a, b, n in zip(*(x.tolist() for x in sums), strict=True)} == want


@pytest.mark.parametrize("numbered", [5, 1_000_000])
def test_phrases_equal_the_plain_ones(spark, numbered):
    """Invented texts with set phrases, in three languages, with odd blanks and signs, nulls and repeated rows."""
    rng = random.Random(4)
    words = ["a", "B", "É", "\x00", "漢", "x'", " ", "-"]
    sets = ["new york city", "b a b a", "a a a", "São Paulo", "in spite of it"]
    docs = []
    for i in range(400):
        parts = [rng.choice(sets) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.choice([0, 2, 30]))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for p in parts)
        docs.append((rng.choice(["en", None, "und", "de"]), text))
    docs += [("en", None), ("fr", "one two"), ("en", "new york " * 30_000), docs[3], docs[3]]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "lang string, text string, phrase string, n int").repartition(5)
    got = sorted(map(tuple, P.fixed_phrases(table, least=12, top=25, numbered=numbered).collect()))
    assert got == plain(docs, 12, 25)
    if numbered > 5:
        assert P.fixed_phrases(table.limit(0)).count() == 0


def test_equally_frequent_keys_are_numbered_together_or_not_at_all(spark):
    found = spark.createDataFrame([(11, 9), (12, 5), (13, 5), (14, 7)], "key long, f long")
    for numbered, want in ((3, {9: 0, 7: 1}), (4, {9: 0, 7: 1, 5: 3})):
        named, find = P._number(found, numbered)
        assert {r["f"]: r["no"] for r in named.orderBy("no").collect() if r["no"] >= 0} == want
        assert find.whole == (numbered == 4)
    assert P._number(found.limit(0), 4)[0].count() == 0
