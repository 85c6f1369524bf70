"""Topic log operators: parse, one day, daily counts, seeds and coverage.

The topic log is the largest input and one topic can hold a tenth of all rows.
Counting uses hash aggregation with map-side partial counts, so a hot topic
costs one partial row per task rather than one task holding all its rows.
Day filters are ranges on the raw timestamp column, so they reach the Parquet
scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicgraph.functions.text import day_of, topic_name
from topicgraph.operators.ranking import top_per_group


def as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def midnight(day: dt.date) -> Column:
    """The start of ``day`` as wall-clock time, whatever the session's time zone."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def day_range(c: str | Column, day: str | dt.date) -> Column:
    """``c`` falls on ``day``: at or after its midnight and before the next one."""
    d = as_date(day)
    col = F.col(c) if isinstance(c, str) else c
    return (col >= midnight(d)) & (col < midnight(d + dt.timedelta(days=1)))


def parse_topics(log: DataFrame) -> DataFrame:
    """id, day, topic per usable distinct id; the topic is the name before the first '#'.

    Rows equal in id are exact copies, so de-duplicating the projected (id, day, topic)
    is the same as keeping one row per id; it hash-aggregates the short projected
    row (partially on the map side) instead of sorting whole rows by id.
    """
    usable = log.where(F.col("name").isNotNull() & F.col("create_time").isNotNull())
    return usable.select("id", day_of("create_time").alias("day"), topic_name("name").alias("topic")).distinct()


def topics_on_day(log: DataFrame, day: str | dt.date) -> DataFrame:
    """Usable rows whose create_time falls on ``day`` (late rows count on the day they carry)."""
    usable = log.where(day_range("create_time", day) & F.col("name").isNotNull())
    return usable.select("id", "create_time", topic_name("name").alias("topic")).distinct()


def daily_topic_counts(log: DataFrame) -> DataFrame:
    """day, topic, weight: distinct ids per (day, topic) as a double."""
    return (
        parse_topics(log)
        .groupBy("day", "topic")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def day_topic_counts(log: DataFrame, day: str | dt.date) -> DataFrame:
    """topic, weight for one day, with the day filter pushed into the scan."""
    return (
        topics_on_day(log, day)
        .groupBy("topic")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def in_vocabulary(df: DataFrame, vocabulary: DataFrame, col: str = "word") -> DataFrame:
    """Semi join: keep rows whose ``col`` is a vocabulary word (exact match)."""
    vocab = vocabulary.select(F.col("word").alias(col))
    return df.join(vocab, col, "left_semi")


def daily_seeds(log: DataFrame, vectors: DataFrame, day: str | dt.date) -> DataFrame:
    """word, weight: one day's topics that the vocabulary knows, with mention counts."""
    counts = day_topic_counts(log, day).withColumnRenamed("topic", "word")
    return in_vocabulary(counts, vectors, "word")


def all_daily_seeds(log: DataFrame, vectors: DataFrame) -> DataFrame:
    """day, word, weight for every day of the log."""
    counts = daily_topic_counts(log).withColumnRenamed("topic", "word")
    return in_vocabulary(counts, vectors, "word")


def hot_topics_per_day(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned non-empty topics of each day, ranked from 1."""
    counts = daily_topic_counts(log).where(F.col("topic") != "")
    ranked = top_per_group(counts, ["day"], [F.desc("weight"), F.asc("topic")], k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "topic", "weight")


def topic_vocabulary_coverage(log: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per day: mentions and distinct topics, and how many of them the vocabulary covers."""
    counts = daily_topic_counts(log)
    vocab = vectors.select(F.col("word").alias("topic"), F.lit(True).alias("known"))
    joined = counts.join(vocab, "topic", "left")
    known = F.coalesce(F.col("known"), F.lit(False))
    return joined.groupBy("day").agg(
        F.sum("weight").cast("bigint").alias("mentions"),
        F.sum(F.when(known, F.col("weight")).otherwise(0.0)).cast("bigint").alias("known_mentions"),
        F.count(F.lit(1)).alias("topics"),
        F.count(F.when(known, F.lit(1))).alias("known_topics"),
    )


def rising_topics(log: DataFrame, k: int = 10) -> DataFrame:
    """day, rank, topic, weight, prev_weight, growth: the ``k`` fastest-growing topics per day.

    growth is a day's mentions minus the topic's mentions on the previous calendar day
    (0 when it had none); the empty topic is left out. The previous day is found by an
    equi-join on (topic, day - 1), not by a window over rows, so gaps count as zero.
    """
    counts = daily_topic_counts(log).where(F.col("topic") != "")
    prev = counts.select(
        "topic", F.date_add("day", 1).alias("day"), F.col("weight").alias("prev_weight")
    )
    joined = counts.join(prev, ["topic", "day"], "left").withColumn(
        "prev_weight", F.coalesce("prev_weight", F.lit(0.0))
    )
    grown = joined.withColumn("growth", F.col("weight") - F.col("prev_weight"))
    ranked = top_per_group(grown, ["day"], [F.desc("growth"), F.asc("topic")], k)
    return ranked.select(
        "day", F.col("rank").cast("int").alias("rank"), "topic", "weight", "prev_weight", "growth"
    )


def topic_articles(log: DataFrame, tokens: DataFrame, dated: DataFrame) -> DataFrame:
    """day, topic, doc_id, mentions: the articles of a day that have one of the day's topics among their tokens.

    ``tokens`` has the token list of each doc_id and ``dated`` its day. Tokens are counted per
    article before they meet the topics.
    """
    words = tokens.join(dated.select("doc_id", "day"), "doc_id").select("day", "doc_id", F.explode("tokens").alias("topic"))
    counts = words.groupBy("day", "doc_id", "topic").agg(F.count(F.lit(1)).alias("mentions"))
    topics = parse_topics(log).select("day", "topic").distinct()
    return counts.join(topics, ["day", "topic"]).select("day", "topic", "doc_id", "mentions")
