"""Training corpus: filters, normalized text, the three corpora and their union.

All filters are column expressions that stay inside whole-stage code generation;
an id range or day window is a range on the raw column, so it reaches the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.functions.text import longer_than, starts_with_han, strip_whitespace
from topicgraph.operators.topics import as_date, midnight


def distinct_articles(articles: DataFrame, partitions: int | None = None) -> DataFrame:
    """Articles with non-null content, one per id (rows equal in id are copies).

    Copies are dropped first, with partial de-duplication in every task, so an id
    copied many times sends at most one row per task. The distinct articles are then
    hash-partitioned on id into a fixed number of partitions (the session's shuffle
    partitions): per-document steps reuse that partitioning, and adaptive execution
    does not merge the text into a few partitions before the much larger
    per-document work.
    """
    n = partitions or int(articles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return articles.where(F.col("content").isNotNull()).dropDuplicates(["id"]).repartition(n, "id")


def normalized_content(articles: DataFrame) -> DataFrame:
    """id, normalized: content with ASCII whitespace and U+3000 deleted, case kept."""
    return distinct_articles(articles).select("id", strip_whitespace("content").alias("normalized"))


def training_articles(articles: DataFrame, min_len: int = 5) -> DataFrame:
    """id, title, content of articles whose content starts with a Han character and is longer than ``min_len``."""
    kept = articles.where(starts_with_han("content") & longer_than("content", min_len))
    return kept.select("id", "title", "content").dropDuplicates(["id"])


def recent_articles(articles: DataFrame, day: str | dt.date, days: int = 10) -> DataFrame:
    """Rows whose create_time falls on ``day`` or the ``days`` calendar days before it."""
    d = as_date(day)
    window = (F.col("create_time") >= midnight(d - dt.timedelta(days=days))) & (
        F.col("create_time") < midnight(d + dt.timedelta(days=1))
    )
    return articles.where(window).select("id", "title", "content")


def articles_in_id_range(articles: DataFrame, low: int, high: int) -> DataFrame:
    """id, title, content with low <= id <= high; repeats kept; pushed into the scan."""
    return articles.where(F.col("id").between(low, high)).select("id", "title", "content")


def line_corpus(lines: DataFrame) -> DataFrame:
    """line_id, value of lines that start with a Han character."""
    return lines.where(starts_with_han("value")).select("line_id", "value")


def short_lines(lines: DataFrame, max_len: int = 5) -> DataFrame:
    """line_id, word: Han-initial lines of at most ``max_len`` code points, as ready-made words."""
    kept = line_corpus(lines).where(F.length("value") <= max_len)
    return kept.select("line_id", F.col("value").alias("word"))


def merged_corpus(files: DataFrame, lines: DataFrame, articles: DataFrame) -> DataFrame:
    """source, doc_key, text: union all of the three corpora, each Han-initial.

    ``files`` is a (path, value) table of whole files, ``lines`` a (line_id, value)
    line corpus, ``articles`` the article table.
    """
    f = files.select(F.lit("files").alias("source"), F.col("path").alias("doc_key"), F.col("value").alias("text"))
    ln = line_corpus(lines).select(
        F.lit("lines").alias("source"), F.col("line_id").cast("string").alias("doc_key"), F.col("value").alias("text")
    )
    a = (
        articles.where(F.col("content").isNotNull() & starts_with_han("content"))
        .select("id", "content")
        .dropDuplicates(["id"])
        .select(F.lit("articles").alias("source"), F.col("id").cast("string").alias("doc_key"), F.col("content").alias("text"))
    )
    return f.unionByName(ln).unionByName(a)
