import random

from pyspark.sql import functions as F

from topicgraph.llm import severity as S


def test_expected_severity_follows_ordered_words(spark):
    """Invented texts in which some made-up words are bad and others worse."""
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words = [f"w{rng.randrange(200)}" for _ in range(30)]
        grade = i % 3
        for _ in range(grade * 2):
            words[rng.randrange(30)] = rng.choice(["grim", "vile"])
        rows.append((i, " ".join(words), sum(w in ("grim", "vile") for w in words) // 2 if grade else 0))
    rows += [(1000, None, 2), (1001, "grim", None)]
    model = S.learn(spark.createDataFrame(rows, "doc_id long, text string, grade int"))
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all() and len(model.thresholds) == 2
    texts = ["w1 w2 w3", "w1 grim w2", "VILE, grim w3", None, "", "w5 " * 300_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, severity string")
    got = [r.severity for r in S.grade(docs, model).orderBy("doc_id").collect()]
    assert got[0] < 0.3 and got[0] < got[1] < got[2] and got[3] == got[4] == 0 and got[5] < 0.3
    assert S.grade(docs.limit(0), model).count() == 0


def test_one_grade_or_none(spark):
    docs = spark.createDataFrame([(1, "a b", 0)], "doc_id long, text string, grade int")
    for rows in (docs, docs.limit(0)):
        assert S.grade(docs, S.learn(rows)).first().severity == 0


def test_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    docs = docs.where("text is not null").withColumnRenamed("toxic", "grade")
    model = S.learn(docs.where("doc_id % 3 > 0"), levels=3)
    assert len(model.thresholds) == 3
    found = S.grade(docs.where("doc_id % 3 = 0"), model).groupBy((F.col("harmful") >= S.HARMFUL).alias("found"), "grade").count().collect()
    n = {(r.found, r.grade): r["count"] for r in found}
    assert n[True, 1] >= 0.9 * (n[True, 1] + n.get((False, 1), 0))
    assert n.get((True, 0), 0) <= 0.01 * n[False, 0]
