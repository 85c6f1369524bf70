"""The corpus operators one after the other, as a chain of stages uses them."""

import os
import random

from topicgraph.llm import decontaminate, languages, mixing, simhash, tokens


def test_stages_keep_clean_documents(spark, scratch):
    """Invented texts in two languages, with copies, a benchmark passage, empty texts and columns with clashing names."""
    rng = random.Random(1)
    words = {"en": "the of and house river water small green stone walk".split(), "de": "der und das haus fluss wasser klein gruen stein gehen".split()}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(60)), lang, "web", "x") for i, lang in enumerate(["en", "de"] * 40)]
    item = " ".join(f"question{k}" for k in range(20))
    rows += [(100, rows[0][1], "en", "web", "x"), (101, item, "en", "web", "x"), (102, None, None, None, None), (103, "", "en", "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard string")
    items = spark.createDataFrame([("q", item)], "item_id string, text string")
    kept = languages.documents_in_a_language(docs, languages.learn(docs))
    assert {r.doc_id for r in kept.collect()} >= set(range(80))
    kept = simhash.distinct_documents(kept, shingle=4, distance=4)
    assert {r.doc_id for r in kept.collect()} & {0, 100} == {0}
    kept = decontaminate.clean_documents(kept, items, window=13, max_share=0.05)
    clean = {r.doc_id for r in kept.collect()}
    assert clean >= set(range(80)) and 101 not in clean
    mixed = mixing.mix(kept, weights=(1, 2, 3), most=3)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= clean
    tokens.write_tokens(mixed, f"{scratch}/ids", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, ordered=False)
    assert tokens.read_documents(spark, f"{scratch}/ids").count() == mixed.count()
