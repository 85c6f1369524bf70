"""Parquet table readers with declared schemas.

Every reader takes the folder that holds the tables as an argument and reads
``<folder>/<name>.parquet`` with its declared schema, so a changed file fails
loudly instead of being silently re-typed. Column pruning and filters written
on top reach the Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "news_articles": "id bigint, title string, content string, create_time timestamp_ntz",
    "news_topics": "id bigint, create_time timestamp_ntz, name string",
    "seed_requests": "request_id bigint, requested_at timestamp_ntz, seeds string",
    "crawl_files": "path string, modified_time timestamp_ntz, content string",
    "corpus_lines": "line_id bigint, value string",
    "lexicon_lines": "dict_name string, layer int, line_no bigint, line string",
    "known_word_lines": "line_no bigint, line string",
    "ambiguity_lines": "line_no bigint, line string",
    "split_rule_lines": "line_no bigint, line string",
    "crawl_texts": "path string, modified_time timestamp_ntz, content string",
    "word_vectors": "word string, vector array<float>",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "news_articles")


def topic_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "news_topics")


def seed_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "seed_requests")


def crawl_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_files")


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def lexicon_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lexicon_lines")


def known_word_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "known_word_lines")


def ambiguity_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ambiguity_lines")


def split_rule_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "split_rule_lines")


def crawl_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_texts")


def word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_vectors")
