import datetime as dt

from pyspark.sql import functions as F

from topicgraph.operators import corpus as C
from topicgraph.sources import jdbc as J


def test_strides_cover_everything_once(spark):
    df = spark.createDataFrame([(i,) for i in [None, -5, 0, 10, 55, 99, 100, 1000]], "id long")
    out = J.strided_scan(df, "id", 0, 100, 10)
    assert sorted(out.collect(), key=lambda r: (r["id"] is not None, r["id"] or 0)) == sorted(
        df.collect(), key=lambda r: (r["id"] is not None, r["id"] or 0)
    )
    assert len(J.stride_predicates_sql("id", 0, 100, 10)) == 10


def test_recent_articles_window(spark):
    rows = [
        (1, dt.datetime(2018, 7, 4, 23, 59, 59)),
        (2, dt.datetime(2018, 7, 5, 0, 0, 0)),
        (3, dt.datetime(2018, 7, 15, 23, 0, 0)),
        (4, dt.datetime(2018, 7, 16, 0, 0, 0)),
        (5, None),
    ]
    df = spark.createDataFrame(rows, "id long, create_time timestamp_ntz").withColumn("title", F.lit("t")).withColumn(
        "content", F.lit("c")
    )
    assert sorted(r["id"] for r in C.recent_articles(df, "2018-07-15", 10).collect()) == [2, 3]
