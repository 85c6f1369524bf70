import datetime as dt

from topicgraph.sources import updates as U


def test_only_new_and_changed_files_are_stored(spark, scratch):
    day = lambda n: dt.datetime(2018, 7, n)
    table = lambda rows: spark.createDataFrame(rows, U.FILE_SCHEMA)
    names = lambda df: sorted((r["path"], r["content"]) for r in df.collect())
    corpus = f"{scratch}/corpus"
    assert names(U.stored_files(spark, corpus)) == []
    first = [("c/a", day(1), "one"), ("c/b", day(1), "two"), ("c/gone", day(1), "old")]
    assert len(names(U.store_new_files(table(first), corpus))) == 3
    second = [("c/a", day(1), "one"), ("c/b", day(2), "two, changed"), ("c/new", day(1), "three")]
    assert names(U.store_new_files(table(second), corpus)) == [("c/b", "two, changed"), ("c/new", "three")]
    assert names(U.store_new_files(table(second), corpus)) == []
    # Files of a run that did not reach the manifest don't count.
    table([("c/a", day(9), "half")]).write.parquet(f"{corpus}/batch=failed")
    assert names(U.stored_files(spark, corpus)) == [
        ("c/a", "one"), ("c/b", "two, changed"), ("c/gone", "old"), ("c/new", "three")
    ]
