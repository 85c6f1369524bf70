from topicgraph.operators import dictionary as D

SCHEMA = "dict_name string, layer int, line_no long, line string"


def lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_dictionary_lines(spark):
    df = lines(
        spark,
        [
            ("core.dic", 0, 1, "云计算\tn\t500"),
            ("core.dic", 0, 2, "区块链"),
            ("core.dic", 0, 3, "人工\tn"),
            ("core.dic", 0, 4, "智能\tn\t"),
            ("core.dic", 0, 5, ""),
            ("core.dic", 0, 6, "大数据\tn\tmany"),
            ("core.dic", 0, 7, "小数据\tn\t12.5"),
            ("core.dic", 0, 8, " 空格 \tv\t7\r"),
            ("core.dic", 0, 9, "云计算\tvn\t600\textra"),
        ],
    )
    got = {r["word"]: (r["tag"], r["freq"], r["line_no"]) for r in D.load_dictionary(df).collect()}
    assert got == {
        "云计算": ("vn", 600, 9),
        "区块链": ("userDefine", 10, 2),
        "人工": ("userDefine", 10, 3),
        "智能": ("userDefine", 10, 4),
        "空格": ("v", 7, 8),
    }
    rejects = {(r["line_no"], r["reason"]) for r in D.dictionary_rejects(df).collect()}
    assert rejects == {(5, "empty_word"), (6, "bad_freq"), (7, "bad_freq")}


def test_higher_layer_wins(spark):
    df = lines(
        spark,
        [
            ("core.dic", 0, 1, "股市\tn\t100"),
            ("core.dic", 0, 2, "AI\tn\t5"),
            ("user/finance.dic", 1, 1, "股市\tnz\t300"),
            ("user/tech.dic", 2, 1, "ＡＩ\tnz\t9"),
        ],
    )
    got = {r["word"]: (r["tag"], r["freq"], r["layer"]) for r in D.merged_dictionary(df).collect()}
    assert got == {"股市": ("nz", 300, 1), "AI": ("n", 5, 0), "ＡＩ": ("nz", 9, 2)}


def test_known_words(spark):
    df = spark.createDataFrame(
        [(1, "云计算\tn"), (2, "区块链"), (3, "\t骂懃"), (4, " 云计算 \tnw\t3"), (5, "　稀　\tnw")], "line_no long, line string"
    )
    assert {r["word"] for r in D.known_words(df).collect()} == {"云计算", "", "　稀　"}


def test_ambiguity_rules(spark):
    df = spark.createDataFrame(
        [(1, "研究\tv\t生命\tn"), (2, "研究\tv\t生命"), (3, ""), (4, " 起\tv\t源\tn"), (5, "甲\t\t乙\tn")],
        "line_no long, line string",
    )
    got = {r["line_no"]: (r["phrase"], [(p["word"], p["tag"]) for p in r["parts"]]) for r in D.ambiguity_rules(df).collect()}
    assert got == {1: ("研究生命", [("研究", "v"), ("生命", "n")]), 4: ("起源", [("起", "v"), ("源", "n")])}
