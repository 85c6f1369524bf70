"""Term statistics over token tables: TF-IDF keywords and corpus word counts.

Both are grouped aggregations over the exploded token table. Document frequency
is a count of distinct documents per term computed from the per-document term
counts, so each (document, term) pair crosses the network once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.operators.ranking import share_of_total, top_per_group
from topicgraph.session import cut_lineage

WORD_CHAR = "[\\p{L}\\p{N}]"
#: Parts into which the documents of each word are split when they meet its document frequency.
WORD_PARTS = 32


def keywords(tokens: DataFrame, doc: Sequence[str] = ("doc_id",), top: int = 10, n_docs: int | None = None) -> DataFrame:
    """doc..., word, rank, score_share, freq_share: the best TF-IDF terms per document.

    ``tokens`` has the document key columns and ``word``; terms without a letter or
    digit are left out. ``n_docs`` is the number of documents N (by default, those
    with at least one term). score = tf * ln((N + 1) / (df + 1)); the kept terms' scores and
    term frequencies are divided by their sums (a sum below 0.1 counts as 1.0).
    """
    doc = list(doc)
    terms = tokens.where(F.col("word").rlike(WORD_CHAR))
    # Term counts per document are read twice (document frequency and scores), so they
    # are checkpointed instead of segmenting the text twice.
    tf = cut_lineage(terms.groupBy(*doc, "word").agg(F.count(F.lit(1)).alias("tf")))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    if n_docs is None:
        n_docs = tf.select(*doc).distinct().count()
    # A common word has a row for nearly every document, so its rows are spread over several keys.
    part = F.pmod(F.xxhash64(*doc), F.lit(WORD_PARTS)).cast("int")
    df = df.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(WORD_PARTS - 1))))
    scored = tf.withColumn("part", part).join(df, ["word", "part"]).withColumn(
        "score", F.col("tf") * F.log(F.lit(n_docs + 1.0) / (F.col("df") + 1.0))
    )
    best = top_per_group(scored, doc, [F.desc("score"), F.asc("word")], top)
    shared = share_of_total(best, "score", doc, "score_share")
    shared = share_of_total(shared.withColumn("tf", F.col("tf").cast("double")), "tf", doc, "freq_share")
    return shared.select(*doc, "word", F.col("rank").cast("int").alias("rank"), "score_share", "freq_share")


def word_counts(tokens: DataFrame, dictionary: DataFrame, doc: str = "doc_id") -> DataFrame:
    """word, count, docs, in_dictionary: occurrences and documents per distinct token."""
    per_doc = tokens.groupBy(doc, "word").agg(F.count(F.lit(1)).alias("c"))
    totals = per_doc.groupBy("word").agg(F.sum("c").alias("count"), F.count(F.lit(1)).alias("docs"))
    known = dictionary.select("word", F.lit(True).alias("in_dictionary"))
    return totals.join(known, "word", "left").select(
        "word",
        F.col("count").cast("bigint").alias("count"),
        F.col("docs").cast("bigint").alias("docs"),
        F.coalesce("in_dictionary", F.lit(False)).alias("in_dictionary"),
    )
