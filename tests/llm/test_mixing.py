import numpy as np
import pytest
from pyspark.sql import functions as F

from topicgraph.llm import mixing as M


def test_targets_share_out_the_excess():
    assert M.source_targets([100, 100, 100], [1, 2, 3], 3) == [50, 100, 150]
    # The second source may give 30 words at most, so the others share 270 by 1 to 3.
    assert M.source_targets([145, 10, 145], [1, 2, 3], 3) == [67.5, 30, 202.5]
    assert M.source_targets([0, 0], [1, 2], 3) == [0, 0]


def test_quotas_are_split_exactly():
    quotas = np.array([1000, 10, 0, 333])
    dealt = M.split_quotas(quotas, 7, seed=1)
    assert (dealt.sum(axis=0) == quotas).all()
    assert dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 7
    # The large source is spread as by a shuffle, not packed into a few shards.
    assert dealt[:, 0].min() > 100


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts in sources of very different size; one source is null, some texts are empty."""
    rows = []
    for i in range(4000):
        source = ["hot", "hot", "b", None, "é"][i % 5] if i % 50 else "rare"
        rows.append((i, None if i % 97 == 0 else " w\n" * (i % 40), source, "clash"))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def test_every_source_comes_near_its_target(docs):
    rows = M.plan_mix(docs, shards=8, blocks=64).collect()
    assert len(rows) == 4000
    by = {}
    for r in rows:
        assert r["size"] == (0 if r.doc_id % 97 == 0 else r.doc_id % 40)
        assert len(r.shards) <= 3 and all(0 <= s < 8 for s in r.shards)
        size, taken, target = by.get(r.source, (0, 0, r.target))
        assert target == r.target
        by[r.source] = (size + r["size"], taken + r["size"] * len(r.shards), target)
    assert sum(t for _, _, t in by.values()) == pytest.approx(sum(s for s, _, _ in by.values()))
    for size, taken, target in by.values():
        assert target <= 3 * size and abs(taken - target) <= 40
    again = M.plan_mix(docs.repartition(3), shards=8, blocks=64).collect()
    assert {r.doc_id: r.shards for r in again} == {r.doc_id: r.shards for r in rows}


def test_mix_returns_each_copy(docs, spark):
    planned = {r.doc_id: len(r.shards) for r in M.plan_mix(docs, blocks=64).collect()}
    mixed = M.mix(docs, blocks=64)
    assert mixed.columns == docs.columns
    got = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert got == {k: n for k, n in planned.items() if n}
    assert M.mix(docs.limit(0)).count() == 0
    assert M.mix(spark.createDataFrame([(1, None, None)], docs.select("doc_id", "text", "source").schema)).count() == 0


def test_columns_may_have_any_name(docs):
    names = ["name", "blocks", "block", "source_no", "shard", "copy", "row", "place", "a.b"]
    wide = docs.withColumns({n: F.lit(n) for n in names})
    assert {tuple(r)[4:] for r in M.plan_mix(wide, blocks=64).select("doc_id", "text", "source", "size", *(f"`{n}`" for n in names)).collect()} == {tuple(names)}
    mixed = M.mix(wide, blocks=64)
    assert mixed.columns == wide.columns and {tuple(r)[4:] for r in mixed.collect()} == {tuple(names)}


def test_shards_are_cut_into_pieces_in_the_same_order(docs, spark):
    """More shuffle partitions give more tasks but the same order."""
    whole = [r.doc_id for r in M.mix(docs, shards=4, blocks=64).collect()]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        cut = M.mix(docs, shards=4, blocks=64)
        assert cut.rdd.getNumPartitions() == 32
        assert [r.doc_id for r in cut.collect()] == whole
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_very_long_text_is_never_taken_more_than_allowed(spark):
    rows = [(0, "w " * 300_000, "a")] + [(i, "w w", "b") for i in range(1, 200)]
    rows = {r.doc_id: r for r in M.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert rows[0]["size"] == 300_000 and max(len(r.shards) for r in rows.values()) <= 3
