"""From raw documents to token shards in five stages, each written as a table that the next one reads.

Every stage takes ``(spark, docs, folder)`` and returns what goes on: documents without a
language go, one document of each group of near-duplicates stays, documents made up of
benchmark items go, sources are mixed to their target weights, and the mix is written as
token ids in its shuffled order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicgraph.llm import decontaminate, languages, mixing, simhash, tokens
from topicgraph.llm.queries import table
from topicgraph.session import work_path


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents for which a language is found."""
    return languages.documents_in_a_language(docs, languages.learn(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints lie within 4 bits of each other."""
    return simhash.distinct_documents(docs, shingle=4, distance=4)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of whose words benchmark items make up less than a twentieth."""
    return decontaminate.clean_documents(docs, table(spark, folder, "benchmark"), window=13, max_share=0.05)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in the proportions 1, 2, 3 and so on in turn, none more than three times."""
    return mixing.mix(docs, weights=(1, 2, 3), most=3)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the written token shards."""
    path = work_path(spark, "tokens")
    tokens.write_tokens(docs, path, tokens.default_tokenizer(), end_id=2, ordered=False)
    return tokens.read_documents(spark, path)


STAGES = [
    ("identify languages", identify_languages),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark texts", drop_benchmark_texts),
    ("mix sources", mix_sources),
    ("write token ids", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns what the last one does."""
    docs = table(spark, folder, "documents")
    path = work_path(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
