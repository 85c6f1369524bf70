import random

import pytest
from pyspark.sql import functions as F

from topicgraph.llm import languages as L

SYLLABLES = {"aa": "ba be bi lo la".split(), "bb": "kzt ptk grr zik kro".split(), "cc": "né çé où eau ré".split()}


def made_up(rng, lang, words):
    """Words of an invented language."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, lang, 80), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    rows += [(900, None, "aa"), (901, "text", None)]
    return L.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


@pytest.mark.parametrize("top", [8, 2])
def test_shares_of_mixed_texts(spark, model, top):
    rng = random.Random(2)
    half = made_up(rng, "aa", 150) + "\n" + made_up(rng, "bb", 50)
    texts = [made_up(rng, "cc", 30), half, None, "", "12 34 !!", "。。 —", "BE LO", "lo " * 100_000, made_up(rng, "bb", 1)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in L.identify(docs, model, top=top).collect()}
    assert [got[i].lang_pred for i in range(9)] == ["cc", "aa", "und", "und", "und", "und", "aa", "aa", "bb"]
    assert got[0].languages == {"cc": 1.0} and set(got[1].languages) == {"aa", "bb"}
    assert got[1].score == pytest.approx(0.75, abs=0.05)
    assert got[2].score == got[4].score == 0 and got[5].languages == {}
    kept = L.documents_in_a_language(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 6, 7, 8]
    assert L.identify(docs.limit(0), model).count() == 0


def test_texts_in_balanced_languages_stay(spark, model):
    rng = random.Random(3)
    text = "\n".join(made_up(rng, lang, 100) for lang in SYLLABLES)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert L.identify(docs, model).first().score < 0.5
    assert L.documents_in_a_language(docs, model).count() == 1


@pytest.mark.parametrize("top", [1, 2])
def test_a_small_part_in_another_language_is_found(spark, model, top):
    rng = random.Random(4)
    text = " ".join(made_up(rng, lang, words) for lang, words in (("aa", 200), ("cc", 150), ("bb", 50)))
    docs = spark.createDataFrame([(1, text), (2, made_up(rng, "bb", 40)), (3, "")], "doc_id long, text string")
    few, every = ([r.languages for r in L.identify(docs, model, top=n).orderBy("doc_id").collect()] for n in (top, 8))
    assert set(few[0]) == {"aa", "bb", "cc"} and few[0]["bb"] == pytest.approx(0.125, abs=0.04)
    assert few[0] == pytest.approx(every[0]) and set(few[1]) == {"bb"} and few[2] == {}


def test_no_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert L.identify(docs, L.learn(docs)).first().lang_pred == "und"


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    known = L.learn(docs.where("doc_id % 3 > 0"))
    right = L.identify(docs.where("doc_id % 3 = 0 and text rlike '[a-z]{3}'"), known).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
