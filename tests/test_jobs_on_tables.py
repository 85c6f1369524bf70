"""Properties of the jobs that have no reference SQL, on the smallest test tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from topicgraph.plans import catalog


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def check_graph_shape(edges, fanouts=(10, 5)):
    hop1 = [r for r in edges if r["hop"] == 1]
    hop2 = [r for r in edges if r["hop"] == 2]
    seeds = {r["src"] for r in hop1}
    targets = {r["dst"] for r in hop1}
    assert len(hop1) == fanouts[0] * len(seeds)
    assert {r["src"] for r in hop2} == targets
    assert len(hop2) == fanouts[1] * len(targets)
    assert all(r["src"] != r["dst"] for r in edges)
    ids = {}
    for r in edges:
        for w, i in ((r["src"], r["src_id"]), (r["dst"], r["dst_id"])):
            assert ids.setdefault(w, i) == i and i >= 0


def test_trained_graph(spark, folder):
    edges = catalog.trained_topic_graph(spark, folder).collect()
    check_graph_shape(edges)
    vocab = {r["word"] for r in catalog.model_vocabulary(spark, folder).collect()}
    vectors = catalog.train_word_vectors(spark, folder).collect()
    assert {r["word"] for r in vectors} == vocab
    assert {len(r["vector"]) for r in vectors} == {100}


def test_approximate_graph_shape(spark, folder):
    check_graph_shape(catalog.approx_topic_graph(spark, folder).collect())


def test_default_segmentation_reconstructs_text(spark, folder):
    toks = {}
    for r in catalog.segment_nlp(spark, folder).collect():
        toks.setdefault(r["doc_id"], []).append((r["pos"], r["word"]))
    texts = {
        r["id"]: r["content"]
        for r in spark.read.parquet(f"{folder}/news_articles.parquet").where(F.col("content").isNotNull()).collect()
    }
    for doc_id, text in texts.items():
        norm = re.sub("[ \t\n\x0b\x0c\r　]", "", text).lower()
        got = "".join(w for _, w in sorted(toks.get(doc_id, [])))
        assert got == norm
        assert [p for p, _ in sorted(toks.get(doc_id, []))] == list(range(len(toks.get(doc_id, []))))


def test_tags_are_never_empty(spark, folder):
    rows = catalog.tagged_tokens(spark, folder).collect()
    assert rows and all(r["word"] and r["tag"] for r in rows)
    assert {"x", "w"} & {r["tag"] for r in rows}


def test_short_line_sentence(spark, folder):
    corpus = catalog.merged_training_corpus(spark, folder).collect()
    short = [r for r in corpus if r["source"] == "short_lines"]
    words = [r["word"] for r in catalog.short_lines(spark, folder).orderBy("line_id").collect()]
    assert len(short) == (1 if words else 0)
    if words:
        assert short[0]["tokens"] == words and short[0]["doc_key"] == "0"
    keys = Counter((r["source"], r["doc_key"]) for r in corpus)
    assert max(keys.values()) == 1
