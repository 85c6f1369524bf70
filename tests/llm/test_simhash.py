import random
import re

import numpy as np
import pytest
import xxhash

from topicgraph.llm import simhash


def plain_fingerprint(text, k=4):
    low = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    grams = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=4):
    """Smallest id reachable, by comparing all pairs."""
    ids = sorted(prints)
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = top(i), top(j)
                parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


@pytest.fixture(scope="module")
def texts():
    """Invented texts: near copies, exact copies, odd white space, empty, null and very long ones."""
    rng = random.Random(3)
    out = []
    for _ in range(40):
        words = [rng.choice(["Ab", "cé", "d,", "EF", "漢字", "x"]) + str(rng.randrange(50)) for _ in range(rng.randrange(1, 400))]
        out.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "new"
            out.append("\t\n ".join(words) + " ")
    return out + ["", None, " \n ", "one", "one", "ONE two", "w " * 200_000, out[0]]


def test_groups_equal_a_comparison_of_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = simhash.near_duplicates(docs).collect()
    prints = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == plain_components(prints)
    kept = simhash.distinct_documents(docs.union(docs)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(plain_components(prints).values()))
    assert set(kept[0].asDict()) == {"doc_id", "text", "fingerprint"}


def test_every_group_keeps_a_document(spark):
    """Of unrelated texts none is lost, whether they share a doc_id or have none."""
    unrelated = [" ".join(f"{letter}{i}" for i in range(60)) for letter in "abcd"]
    rows = [(None, unrelated[0]), (None, unrelated[0]), (None, unrelated[1]), (5, unrelated[1]), (7, unrelated[2]), (7, unrelated[3]), (7, unrelated[3])]
    kept = simhash.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == list(zip(unrelated, [None, 5, 7, 7], strict=True))


def test_dense_fingerprints_and_split_buckets(spark):
    rng = np.random.default_rng(1)
    keys = set()
    for base in rng.integers(0, 2**63, 6):
        for _ in range(60):
            flips = rng.integers(0, 64, rng.integers(0, 4))
            keys.add(int(base) ^ sum(1 << int(b) for b in set(flips)))
    keys |= {int(x) for x in rng.integers(0, 2**63, 200)}
    prints = dict(enumerate(sorted(keys)))
    nodes = spark.createDataFrame([(i, int(np.uint64(k).view(np.int64))) for i, k in prints.items()], "node long, fingerprint long")
    want = plain_components(prints)
    for bucket_rows in (100_000, 7):
        named = simhash.components(simhash.fingerprint_links(nodes, bucket_rows=bucket_rows)).collect()
        got = {i: i for i in prints} | {r.node: r.component for r in named}
        assert got == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
