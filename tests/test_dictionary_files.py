from pathlib import Path

from topicgraph.operators import dictionary as D
from topicgraph.plans import catalog
from topicgraph.plans import training as TR


def test_dictionary_folder(spark, scratch):
    # Made-up dictionary files with all three line ends.
    Path(scratch, "user").mkdir()
    Path(scratch, "core.dic").write_bytes("研究\tv\t5\r\n生命\tn\tmany\n研究\tvn\t7\r起源\n".encode())
    Path(scratch, "user", "tech.dic").write_bytes("AI\tn\t3\n".encode())
    rows = {tuple(r) for r in catalog.dictionary_files(spark, scratch).collect()}
    assert rows == {
        ("core.dic", "研究", "vn", 7), ("core.dic", "起源", "userDefine", 10), ("user/tech.dic", "AI", "n", 3)
    }
    Path(scratch, "newwords.dic").write_bytes("新词\tnw\t9\n没有\n 新词\tnw\t1\n".encode())
    rows = [tuple(r) for r in catalog.dictionary_files(spark, scratch).collect()]
    assert len(rows) == 4 and ("newwords.dic", "新词", None, None) in rows


def test_known_word_list_grows_once(spark):
    lines = spark.createDataFrame([(3, "旧词\tnw\t4"), (7, "没有制表符")], "line_no bigint, line string")
    learned = spark.createDataFrame([("乙词", 6), ("旧词", 5), ("丁词", 8)], "word string, freq bigint")
    first = D.extended_known_words(lines, learned)
    assert sorted(map(tuple, first.collect())) == [
        (3, "旧词\tnw\t4", False), (7, "没有制表符", False), (8, "丁词\tnw\t8", True), (9, "乙词\tnw\t6", True)
    ]
    again = D.extended_known_words(first.select("line_no", "line"), learned)
    assert again.where("added").count() == 0 and again.count() == 4
    empty = D.extended_known_words(lines.limit(0), learned)
    assert sorted(r["line_no"] for r in empty.collect()) == [1, 2, 3]


def test_training_from_a_dictionary_folder(spark, scratch):
    # Made-up dictionary files; the forced split cuts a word of the dictionary.
    Path(scratch, "user").mkdir()
    Path(scratch, "core.dic").write_text("研究\tv\t50\n生命\tn\t40\n起源\tn\t9\n")
    Path(scratch, "user", "more.dic").write_text("生命起源\tn\t90\n")
    articles = spark.createDataFrame([(i, None, "研究生命起源。", None) for i in range(6)], "id bigint, title string, content string, create_time timestamp_ntz")
    rows = TR.train_from_folder(articles, scratch, f"{scratch}/model", vectorSize=4).collect()
    assert {(r["word"], r["count"]) for r in rows} == {("研究", 6), ("生命起源", 6), ("。", 6)}
    Path(scratch, "ambiguity.dic").write_text("生\tx\t命起源\ty\n")
    rows = TR.train_from_folder(articles, scratch, f"{scratch}/model", vectorSize=4).collect()
    assert {(r["word"], r["count"]) for r in rows} == {("研究", 6), ("生", 6), ("命起源", 6), ("。", 6)}
    assert {len(r["vector"]) for r in rows} == {4}
