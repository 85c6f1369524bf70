import datetime as dt
import random

from pyspark.sql import functions as F
from topicgraph.operators import newwords as NW

D1, D2, D3 = dt.date(2018, 7, 1), dt.date(2018, 7, 2), dt.date(2018, 7, 3)
SCORES = [
    (D1, "甲乙", 9.0, 5), (D1, "丙丁", 8.0, 6), (D1, "戊己", 1.0, 5),
    (D2, "甲乙", 9.5, 7), (D2, "庚辛", 3.0, 5), (D2, "壬癸", 3.0, 5), (D2, "丙丁", 2.0, 5),
    (D3, "庚辛", 4.0, 5), (D3, "子丑", 1.0, 5),
]


def scores(spark):
    return spark.createDataFrame(SCORES, "day date, word string, score double, count long")


def test_each_string_is_one_row_however_many_days_it_is_followed(spark):
    days = [1, 2, 3, 5]
    docs = spark.createDataFrame([(d, "甲乙丙甲乙丁") for d in days] + [(9, "甲乙")], "day int, text string")
    rows = NW.counts_upto(NW.window_counts(docs, F.col("day")), days, 3).collect()
    assert len({r["gram"] for r in rows}) == len(rows)
    counts = {(r["size"], tuple(r["cnt"])): r["freedom"] for r in rows}
    # Two more a day; the first day is below the least count, and the text of a later day is left out.
    pair = counts[2, (2, 4, 6, 8)]
    assert pair[0] == 0 and all(x > 0 for x in pair[1:])
