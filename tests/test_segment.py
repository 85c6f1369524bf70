import pyarrow as pa
import pytest

from topicgraph.operators import segment as SG

DICT = [("研究", 100), ("研究生", 20), ("生命", 80), ("命", 5), ("起源", 50)]


def seg(spark, text, mode="base", rules=None, dictionary=DICT):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    d = spark.createDataFrame(dictionary, "word string, freq long")
    rows = SG.segment(docs, d, mode, rules=rules).collect()
    return [r["word"] for r in sorted(rows, key=lambda r: r["pos"])]


def test_longest_match(spark):
    assert seg(spark, "研究生命起源") == ["研究生", "命", "起源"]


def test_most_probable_path(spark):
    assert seg(spark, "研究生命起源", "precise") == ["研究", "生命", "起源"]


def test_forced_split(spark):
    rules = spark.createDataFrame(
        [(1, "研究生命", [("研究", "v"), ("生命", "n")])],
        "line_no long, phrase string, parts array<struct<word:string,tag:string>>",
    )
    assert seg(spark, "研究生命起源", "base", rules) == ["研究", "生命", "起源"]


def test_chunks_and_law(spark):
    # Made-up text mixing full-width digits, Latin, markup and spaces.
    text = "　　２０１８年 AI 研究<br>生命 起源, \"ok\"１２%"
    toks = seg(spark, text)
    assert "".join(toks) == "２０１８年ai研究<br>生命起源,\"ok\"１２%"
    assert toks[:3] == ["２０１８", "年", "ai"]
    assert "<" in toks and "br" in toks


def test_unknown_mode(spark):
    with pytest.raises(ValueError):
        seg(spark, "研究", "fast")


def test_tags(spark):
    docs = spark.createDataFrame([(1, "研究生命12ab,不")], "doc_id long, text string")
    d = spark.createDataFrame([("研究", 100, "vn"), ("生命", 80, "n")], "word string, freq long, tag string")
    toks = SG.segment(docs, d, "precise")
    got = [(r["word"], r["tag"]) for r in sorted(SG.token_tags(toks, d).collect(), key=lambda r: r["pos"])]
    assert got == [("研究", "vn"), ("生命", "n"), ("12", "m"), ("ab", "en"), (",", "w"), ("不", "x")]


def test_forced_splits_keep_their_own_tags(spark):
    docs = spark.createDataFrame([(1, "生命研究生命起源"), (2, "")], "doc_id long, text string")
    d = spark.createDataFrame([("研究", 100, "vn"), ("生命", 80, "n"), ("起源", 50, "n")], "word string, freq long, tag string")
    rules = spark.createDataFrame(
        [(1, "研究生命", [("研究", "x")]), (2, "研究生命", [("研", "a "), ("究生", "b"), ("命", "c")]), (3, "生命起", [("生命起", "z")])],
        "line_no long, phrase string, parts array<struct<word:string,tag:string>>",
    )
    toks = SG.segment(docs, d, "precise", rules=rules)
    got = [(r["word"], r["tag"]) for r in sorted(SG.token_tags(toks, d).collect(), key=lambda r: r["pos"])]
    assert got == [("生命", "n"), ("研", "a"), ("究生", "b"), ("命", "c"), ("起源", "n")]


def test_texts_are_cut_a_bounded_number_of_characters_at_a_time():
    """Lists of tokens take far more memory than the text, so a large batch is handled in slices."""
    batch = pa.record_batch({"doc_id": list(range(900)), "chunks": [["研究" * 500, "，"]] * 899 + [[]]})
    parts = list(SG._slices(iter([batch])))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    assert max(sum(map(len, sum(p.column("chunks").to_pylist(), []))) for p in parts) <= SG.BATCH_CHARACTERS + 1001


def test_neighbouring_texts_and_long_runs(spark, monkeypatch):
    # Texts are searched together, but no word and no forced split may reach from one into the next.
    texts = ["起源研究", "生命起源", "", "生命起源研究生" * 50, "a研", "究生命"]
    want = {0: ["起源", "研究"], 1: ["生命", "起源"], 2: [], 3: ["生命", "起源", "研究生"] * 50, 4: ["a", "研"], 5: ["究", "生命"]}
    entries = SG.Entries([w for w, _ in DICT] + ["究生"], [*(n for _, n in DICT), 0], [None] * len(DICT) + [["究", "生"]])
    chunks = pa.array([[t] if t and t[0] != "a" else list(t) for t in texts], pa.list_(pa.string()))
    plain = SG.Entries(*zip(*((w, n, None) for w, n in DICT)))
    for length in (1, 10, 1000):
        monkeypatch.setattr(SG, "LONG_RUN", length)
        assert dict(enumerate(SG._cut(chunks, None, plain, "precise", 5.5).to_pylist())) == want
    forced = SG._cut(chunks, None, entries, "precise", 5.5).to_pylist()
    assert forced[0] == want[0] and forced[1] == want[1] and forced[5] == ["究", "生", "命"]
