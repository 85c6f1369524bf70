import datetime as dt


from topicgraph.functions import text as X


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_strip_whitespace_deletes_ascii_space_and_ideographic_space(spark):
    assert one(spark, X.strip_whitespace("s"), "a b　c d") == "abc d"
    assert one(spark, X.strip_whitespace("s"), "\t\n\x0b\x0c\r x") == "x"


def test_han_initial_and_length_filters(spark):
    keep = lambda s: one(spark, X.starts_with_han("s") & X.longer_than("s", 5), s)
    assert keep("今天天气很好")
    assert keep("天气 很 好")
    assert not keep("今天天气好")
    assert not keep("2018年天气很好")
    assert not keep("　今天天气很好啊")
    assert not keep("")
    assert not keep(None)


def test_days_before_is_calendar_subtraction(spark):
    d = spark.range(1).select(
        X.days_before("2018-07-15", 10).alias("a"), X.days_before("2020-03-01", 1).alias("b")
    ).first()
    assert d["a"] == dt.date(2018, 7, 5)
    assert d["b"] == dt.date(2020, 2, 29)


def test_topic_name_cuts_at_first_ascii_hash(spark):
    cases = {"股市#a#b": "股市", "金融#": "金融", "#金融#": "", "": "", " 股市#x": " 股市", "股市＃x": "股市＃x"}
    for name, want in cases.items():
        assert one(spark, X.topic_name("s"), name) == want


def test_java_trim_keeps_ideographic_space(spark):
    assert one(spark, X.java_trim("s"), " \t云计算\r ") == "云计算"
    assert one(spark, X.java_trim("s"), "　云　") == "　云　"


def test_edge_line_quotes_only_when_needed(spark):
    df = spark.createDataFrame([(1864, ",", 1777, '"')], "a long, b string, c long, d string")
    quoted = df.select(X.edge_line("a", "b", "c", "d")).first()[0]
    raw = df.select(X.edge_line("a", "b", "c", "d", quoted=False)).first()[0]
    assert quoted == '1864,",",1777,""""'
    assert raw == '1864,,,1777,"'


def test_topic_line_has_one_decimal(spark):
    df = spark.createDataFrame([("上海", 18.0), ("股市", 12345678.0), ("火星", 0.3)], "w string, x double")
    got = [r[0] for r in df.select(X.topic_line("w", "x")).collect()]
    assert got == ["(上海,18.0)", "(股市,12345678.0)", "(火星,0.3)"]


def test_int32_check(spark):
    for v, ok in [("500", True), ("+5", True), ("-7", True), ("many", False), ("12.5", False), ("99999999999", False)]:
        assert one(spark, X.is_int32("s"), v) is ok, v


def test_trim_and_fields_anchor_at_the_very_end(spark):
    # Line terminators above U+0020 (U+0085, U+2028) at the end are kept, and a tab before one is no trailing tab.
    assert one(spark, X.java_trim("s"), "词 \u0085") == "词 \u0085"
    fields = spark.createDataFrame([("词\tn\t\u2028",)], "s string").select(X.tab_fields("s")).first()[0]
    assert fields == ["词", "n", "\u2028"]  # U+2028 is a line separator, not trimmed
