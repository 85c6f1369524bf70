"""Streaming counts equal batch counts, and a restart with new files does not double count."""

import datetime as dt

from topicgraph.operators import topics as T
from topicgraph.streaming import jobs as ST

SCHEMA = "id long, create_time timestamp_ntz, name string"


def test_topic_counts_survive_restart(spark, scratch):
    first = [(1, dt.datetime(2018, 7, 15, 1), "股市#a"), (2, dt.datetime(2018, 7, 15, 2), "股市")]
    second = [
        (2, dt.datetime(2018, 7, 15, 2), "股市"),  # a copy of an id already counted
        (3, dt.datetime(2018, 7, 14, 9), "金融"),  # a late row for an earlier day
        (4, None, "金融"),
    ]
    spark.createDataFrame(first, SCHEMA).write.parquet(f"{scratch}/in/news_topics_1.parquet")
    out, ck = f"{scratch}/counts", f"{scratch}/ck"
    ST.stream_topic_counts(ST.read_table_stream(spark, f"{scratch}/in", "news_topics"), out, ck).awaitTermination()
    spark.createDataFrame(second, SCHEMA).write.parquet(f"{scratch}/in/news_topics_2.parquet")
    ST.stream_topic_counts(ST.read_table_stream(spark, f"{scratch}/in", "news_topics"), out, ck).awaitTermination()
    got = {(r["day"], r["topic"]): r["count"] for r in ST.current_counts(spark, out).collect()}
    batch = T.daily_topic_counts(spark.createDataFrame(first + second, SCHEMA)).collect()
    assert got == {(r["day"], r["topic"]): int(r["weight"]) for r in batch}
    assert got[(dt.date(2018, 7, 15), "股市")] == 2


def test_corpus_ingest_exactly_once(spark, scratch):
    rows = [(1, "t", "今天天气很好啊", None), (1, "t", "今天天气很好啊", None), (2, "t", "短句", None)]
    schema = "id long, title string, content string, create_time timestamp_ntz"
    spark.createDataFrame(rows[:1], schema).write.parquet(f"{scratch}/in/news_articles_1.parquet")
    out, ck = f"{scratch}/corpus", f"{scratch}/ck"
    ST.ingest_corpus(ST.read_table_stream(spark, f"{scratch}/in", "news_articles"), out, ck).awaitTermination()
    spark.createDataFrame(rows[1:], schema).write.parquet(f"{scratch}/in/news_articles_2.parquet")
    ST.ingest_corpus(ST.read_table_stream(spark, f"{scratch}/in", "news_articles"), out, ck).awaitTermination()
    assert [r["id"] for r in ST.ingested_corpus(spark, out).collect()] == [1]


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    rows = [(1, dt.datetime(2018, 7, 15, 1), "股市"), (2, dt.datetime(2018, 7, 15, 2), "股市")]
    later = [(3, dt.datetime(2018, 7, 15, 3), "股市"), (1, dt.datetime(2018, 7, 15, 1), "股市")]
    handle = ST._count_handler(f"{scratch}/out", None)
    handle(spark.createDataFrame(rows, SCHEMA), 0)
    handle(spark.createDataFrame(later, SCHEMA), 1)
    handle(spark.createDataFrame(later, SCHEMA), 1)  # the same batch again, as after a failure
    got = {(r["day"], r["topic"]): r["count"] for r in ST.current_counts(spark, f"{scratch}/out").collect()}
    assert got == {(dt.date(2018, 7, 15), "股市"): 3}
