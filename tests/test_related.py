import datetime as dt

import numpy as np
from topicgraph.operators import topics as T


def test_topic_articles(spark):
    day = dt.datetime(2018, 7, 15, 8)
    log = spark.createDataFrame(
        [(1, day, "股市#a"), (2, day, "股市"), (3, day, "AI"), (4, day + dt.timedelta(days=1), "天气")],
        "id bigint, create_time timestamp_ntz, name string",
    )
    tokens = spark.createDataFrame([(10, ["股市", "天气", "股市", "ai"]), (11, ["天气"])], "doc_id bigint, tokens array<string>")
    dated = spark.createDataFrame([(10, day.date()), (11, day.date() + dt.timedelta(days=1))], "doc_id bigint, day date")
    rows = sorted(map(tuple, T.topic_articles(log, tokens, dated).collect()))
    assert rows == [(day.date(), "股市", 10, 2), (day.date() + dt.timedelta(days=1), "天气", 11, 1)]
