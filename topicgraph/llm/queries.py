"""Named jobs of this subpackage: each takes ``(spark, folder)`` and returns a DataFrame.

Each reads its tables from ``<folder>/<table>.parquet``, applies one operator with its
production parameters to the whole table, and adds short columns (counts, checksums) by
which two results can be compared without moving their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicgraph.llm import decontaminate, languages, mixing, pages, phrases, search, severity, simhash, substrings, surrogates, tokens, urls, vectors
from topicgraph.session import work_path


URL_RULES = (
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"),
)
#: For trials. A production run takes its key from a secret store.
TRIAL_KEY = b"surrogates of the trial tables"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document.

    The model learns from the documents whose checksum of doc_id leaves 0 or 2 when divided by 3;
    the others are held out, to measure its accuracy.
    """
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = languages.learn(docs.where(~held_out))
    return languages.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "languages"
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, size, source_size, target and taken: how many words of each document the mix takes."""
    plan = mixing.plan_mix(table(spark, folder, "documents"), weights=(1, 2, 3), most=3)
    taken = (F.col("size") * F.size("shards")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "shards")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """For each document how many of its words lie in benchmark passages, and a checksum of those items' ids."""
    found = decontaminate.find_items(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    hit = decontaminate.covered_words()
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"),
    )


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, read back from the written token files."""
    path = work_path(spark, "tokens")
    tokens.write_tokens(table(spark, folder, "documents"), path, tokens.default_tokenizer(), end_id=2)
    return tokens.read_documents(spark, path)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def surrogate_texts(spark: SparkSession, folder: str, key: bytes = TRIAL_KEY) -> DataFrame:
    """doc_id, text with surrogates for personal data, and what was replaced where, of every document."""
    return surrogates.replace_entities(table(spark, folder, "documents").select("doc_id", "text"), key)


def text_severity(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, severity (0 to 3), harmful (a chance) and toxic of every document, learned from ``labels``.

    The labels only tell whether a text is toxic, so the toxic ones are first split into three grades.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("grade"))
    model = severity.learn(docs.join(labels, "doc_id"), levels=3)
    return severity.grade(docs, model).select("doc_id", "severity", "harmful", (F.col("harmful") >= severity.HARMFUL).alias("toxic"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector, linked at a cosine of 0.98 under equal labels."""
    return vectors.near_duplicate_vectors(table(spark, folder, "embeddings"), least=0.98)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, host, path, rule and verdict of every page, by the rules or else by its url's template."""
    judged = urls.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "blocked_share")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the words removed as passages of 50 words or more that an earlier one has, and a checksum of the rest."""
    cut = substrings.without_repeated_passages(table(spark, folder, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the 2,000 fixed phrases with the highest scores of each language."""
    return phrases.fixed_phrases(table(spark, folder, "documents"), longest=4, least=30, covered=80, top=2000)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """item_id, rank, doc_id and score of the 20 documents that fit each benchmark item best."""
    return search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, text and n_chars: the main text of every page."""
    found = pages.main_texts(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
