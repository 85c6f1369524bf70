import random
import re

import pytest

from topicgraph.llm import decontaminate as D


def words_of(text):
    low = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain(text, items, window=13):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        n = min(window, len(item))
        grams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i : i + n]) in grams:
                hit |= set(range(i, i + n))
                names.add(str(name))
    return len(words), sorted(hit), sorted(names)


@pytest.fixture(scope="module")
def case():
    """Invented items over few words, so that runs overlap, and texts that quote them."""
    rng = random.Random(5)
    pick = lambda n: [rng.choice("a b c É 7 漢".split()) for _ in range(n)]
    items = [(i, " ".join(pick(rng.choice([2, 5, 12, 13, 14, 30])))) for i in range(30)]
    items += [(100, None), (101, " .. "), (102, items[3][1]), (103, items[3][1].upper())]
    texts = [None, "", " ,. ", "a", "q " * 100_000]
    for _ in range(60):
        words = pick(rng.randrange(40)) + ["zz"] * rng.randrange(3)
        for _ in range(rng.randrange(3)):
            quote = words_of(rng.choice(items)[1])
            a = rng.randrange(len(quote) + 1)
            words += quote[a:] + pick(2)
        texts.append(rng.choice([" ", "--", ", "]).join(words))
    return items, texts


@pytest.mark.parametrize("block_words", [250_000, 40])
def test_hits_equal_a_plain_search(spark, case, block_words):
    items, texts = case
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as n_words")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for r in D.find_items(docs, bench, block_words=block_words).collect():
        got = [i for s in r.hit_spans for i in range(s.start, s.end)]
        assert (r.n_words, got, r.hit_items) == plain(texts[r.doc_id], items)


def test_clean_documents_stay_and_spans_are_cut(spark):
    item = " ".join(f"w{i}" for i in range(20))
    texts = {1: "so " * 500 + item, 2: "so " * 100 + item + " end", 3: "clean text", 4: None, 5: " é, " + item + "! rest"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted(r.doc_id for r in D.clean_documents(docs, bench).collect()) == [1, 3, 4]
    cut = {r.doc_id: r.text for r in D.cut_spans(docs, bench).collect()}
    assert cut == {1: "so " * 500, 2: "so " * 100 + " end", 3: "clean text", 4: None, 5: " é, ! rest"}
    assert D.clean_documents(docs, bench.limit(0)).count() == 5
    assert D.clean_documents(docs.limit(0), bench).count() == 0
