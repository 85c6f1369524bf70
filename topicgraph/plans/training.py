"""Training corpus from tables: the learned dictionary and the default segmentation.

The default segmentation is the precise walk over the merged dictionary extended
with the corpus's learned new words; training sentences are one token list per
training-grade article.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.operators import corpus as C
from topicgraph.operators import dictionary as D
from topicgraph.operators import newwords as NW
from topicgraph.operators import segment as SG
from topicgraph.operators import vectors as V
from topicgraph.session import cut_lineage
from topicgraph.sources.files import read_dictionary_files

LEARNED_WORDS = 1000
RULE_FILE, KNOWN_FILE = "ambiguity.dic", "newwords.dic"


def article_docs(articles: DataFrame) -> DataFrame:
    """doc_id, text: one row per distinct article id with content."""
    arts = C.distinct_articles(articles)
    return arts.select(F.col("id").alias("doc_id"), F.col("content").alias("text"))


def merged_dictionary(lexicon_lines: DataFrame) -> DataFrame:
    return cut_lineage(D.merged_dictionary(lexicon_lines))


def learned_dictionary(articles: DataFrame, dictionary: DataFrame, top: int = LEARNED_WORDS) -> DataFrame:
    """The dictionary plus the corpus's ``top`` new words (tag 'nw', freq their count)."""
    learned = NW.new_words(article_docs(articles), dictionary, [], top, 5)
    return cut_lineage(D.add_learned_words(dictionary, learned))


def sentences_from_folder(articles: DataFrame, files: str, layers: dict[str, int] | None = None) -> DataFrame:
    """doc_id, tokens for every training-grade article, with the segmenter set up from a folder of dictionary files.

    ``ambiguity.dic`` holds forced splits and may be missing; ``newwords.dic`` is not used for segmentation; every
    other ``.dic`` file is a dictionary. ``layers`` tells which overrides which; without it, files in
    subfolders override those at the top.
    """
    lines = read_dictionary_files(articles.sparkSession, files)
    name = F.col("dict_name")
    layer = F.when(name.contains("/"), 1).otherwise(0)
    for file, number in (layers or {}).items():
        layer = F.when(name == file, number).otherwise(layer)
    words = lines.where(~name.isin(RULE_FILE, KNOWN_FILE)).withColumn("layer", layer)
    rules = cut_lineage(D.ambiguity_rules(lines.where(name == RULE_FILE)))
    learned = learned_dictionary(articles, cut_lineage(D.merged_dictionary(words)))
    docs = C.training_articles(articles).select(F.col("id").alias("doc_id"), F.col("content").alias("text"))
    tokens = SG.token_lists(docs, learned, "precise", rules)
    # A token from a forced split carries its tag behind a tab.
    return tokens.withColumn("tokens", F.transform("tokens", lambda t: F.substring_index(t, "\t", 1)))


def train_from_folder(articles: DataFrame, files: str, model_path: str, layers: dict[str, int] | None = None, **params) -> DataFrame:
    """word, count, vector of a model trained on :func:`sentences_from_folder` and saved at ``model_path``."""
    corpus = cut_lineage(sentences_from_folder(articles, files, layers))
    vectors = V.train_or_load(corpus, model_path, True, **params)
    return V.vocabulary_counts(corpus).join(vectors, "word")


def training_sentences(articles: DataFrame, lexicon_lines: DataFrame, learned: DataFrame | None = None) -> DataFrame:
    """doc_id, tokens for every training-grade article (Han-initial, longer than 5)."""
    if learned is None:
        learned = learned_dictionary(articles, merged_dictionary(lexicon_lines))
    kept = C.training_articles(articles)
    docs = kept.select(F.col("id").alias("doc_id"), F.col("content").alias("text"))
    return SG.token_lists(docs, learned, "precise")
