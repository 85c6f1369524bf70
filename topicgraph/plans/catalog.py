"""Named jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Each reads the
tables it needs from ``folder`` (``<folder>/<table>.parquet``), applies the
library operators with the job's default parameters, and returns the result
without collecting it. Jobs that keep files or state take their ``path``: called again
with the same one they replace, reload or resume what is there. Without it they use a new
folder below the one named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicgraph.operators import associations as AV
from topicgraph.operators import corpus as C
from topicgraph.operators import dictionary as D
from topicgraph.operators import graph as G
from topicgraph.functions.text import longer_than, words as words_of
from topicgraph.operators import incremental as IL
from topicgraph.operators import keywords as K
from topicgraph.operators import neighbours as N
from topicgraph.operators import newwords as NW
from topicgraph.operators import ranking as R
from topicgraph.operators import recurring as RT
from topicgraph.operators import related as RA
from topicgraph.operators import segment as SG
from topicgraph.operators import stories as SR
from topicgraph.operators import tagging as CT
from topicgraph.operators import unlisted as UW
from topicgraph.operators import topics as T
from topicgraph.operators import vectors as V
from topicgraph.plans import daily as DJ
from topicgraph.plans import training as TR
from topicgraph.session import cut_lineage, work_path
from topicgraph.sinks import files as FO
from topicgraph.sources import files as FS
from topicgraph.sources import jdbc as J
from topicgraph.sources import tables as S
from topicgraph.sources import updates as FU
from topicgraph.streaming import jobs as ST

log = logging.getLogger(__name__)

DEFAULT_DAY = "2018-07-15"
DEFAULT_FANOUTS = (10, 5)


# ---------------------------------------------------------------- topic log

def topic_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole topic log as stored, read with its declared schema."""
    return S.topic_log(spark, folder)


def topic_id_range(spark: SparkSession, folder: str, low: int = 2_720_000, high: int = 2_724_634) -> DataFrame:
    """Topic log rows with low <= id <= high; the range is a pushed-down scan filter."""
    return S.topic_log(spark, folder).where(F.col("id").between(low, high))


def topic_parse(spark: SparkSession, folder: str) -> DataFrame:
    """id, day, topic per usable topic-log row (name and time present, one row per id)."""
    return T.parse_topics(S.topic_log(spark, folder))


def topics_on_day(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The usable topic-log rows of one calendar day, with their topics."""
    return T.topics_on_day(S.topic_log(spark, folder), day)


def daily_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions (distinct ids) per day and topic, as doubles."""
    return T.daily_topic_counts(S.topic_log(spark, folder))


def daily_seeds(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's topics that the vector model knows, with mention counts: the graph's seeds."""
    return T.daily_seeds(S.topic_log(spark, folder), S.word_vectors(spark, folder), day)


def first_topic_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The rows with the ten smallest distinct ids of the topic log, as a quick look at the source."""
    return R.first_rows(S.topic_log(spark, folder), "id", n)


def hot_topics_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most mentioned non-empty topics of each day, ranked."""
    return T.hot_topics_per_day(S.topic_log(spark, folder), k)


def topic_vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, mentions and distinct topics, and how many the vector model covers."""
    return T.topic_vocabulary_coverage(S.topic_log(spark, folder), S.word_vectors(spark, folder))


# ---------------------------------------------------------------- vectors and graph

def vocabulary_index(spark: SparkSession, folder: str) -> DataFrame:
    """A dense 0-based id for every vocabulary word, in code-point order."""
    return N.vocabulary_index(S.word_vectors(spark, folder))


def nearest_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Every vocabulary word's ten nearest other words by cosine, ties by word."""
    return N.all_nearest_words(S.word_vectors(spark, folder), k)


def _seeds(spark: SparkSession, folder: str, day: str) -> DataFrame:
    seeds = T.daily_seeds(S.topic_log(spark, folder), S.word_vectors(spark, folder), day)
    return cut_lineage(seeds)


def first_hop(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, k: int = 10) -> DataFrame:
    """Each of the day's seeds with its ten nearest words."""
    return G.expand(_seeds(spark, folder, day), S.word_vectors(spark, folder), k)


def frontier(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, k: int = 10) -> DataFrame:
    """The distinct first-hop targets the second hop expands, with their in-degree."""
    return G.frontier(first_hop(spark, folder, day, k))


def second_hop(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, fanouts=DEFAULT_FANOUTS) -> DataFrame:
    """The five nearest words of every distinct first-hop target."""
    vectors = S.word_vectors(spark, folder)
    hop1 = cut_lineage(first_hop(spark, folder, day, fanouts[0]))
    return G.expand(G.frontier(hop1), vectors, fanouts[1])


def topic_graph(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, fanouts=DEFAULT_FANOUTS) -> DataFrame:
    """Both hops of one day's related-word graph with vocabulary ids, repeats kept."""
    return G.topic_graph(_seeds(spark, folder, day), S.word_vectors(spark, folder), fanouts)


def multi_hop_graph(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, fanouts=(10, 5, 3)) -> DataFrame:
    """The day's graph through three hops (10, 5, 3), each hop expanding the previous hop's targets."""
    return G.topic_graph(_seeds(spark, folder, day), S.word_vectors(spark, folder), fanouts)


def graph_nodes(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, fanouts=DEFAULT_FANOUTS) -> DataFrame:
    """The words of the day's graph with ids, seed flag and edge counts."""
    seeds = _seeds(spark, folder, day)
    edges = G.topic_graph(seeds, S.word_vectors(spark, folder), fanouts)
    return G.graph_nodes(edges, seeds)


def topic_word_ranking(
    spark: SparkSession, folder: str, day: str = DEFAULT_DAY, damping: float = 0.85, fanouts=DEFAULT_FANOUTS
) -> DataFrame:
    """The words of the day's graph by the weight that its often mentioned topics pass along the edges."""
    seeds = _seeds(spark, folder, day)
    return G.rank_words(G.topic_graph(seeds, S.word_vectors(spark, folder), fanouts), seeds, damping)


# ---------------------------------------------------------------- dictionaries

def dictionary_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, the last valid line per word; skipped lines are counted per file and logged."""
    lines = S.lexicon_lines(spark, folder)
    _log_rejects(lines)
    return D.load_dictionary(lines)


def _log_rejects(lines: DataFrame) -> None:
    counts = D.rejected_counts(lines).collect()  # one row per (file, reason)
    for r in counts:
        log.info("dictionary %s: %d lines skipped (%s)", r["dict_name"], r["lines"], r["reason"])


def dictionary_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary lines that loading skips, with the reason, for quarantine."""
    return D.dictionary_rejects(S.lexicon_lines(spark, folder))


def dictionary_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One dictionary entry per word, the highest layer winning."""
    return D.merged_dictionary(S.lexicon_lines(spark, folder))


def known_words(spark: SparkSession, folder: str) -> DataFrame:
    """The known new-word list: trimmed first fields of lines that have a tab."""
    return D.known_words(S.known_word_lines(spark, folder))


def dictionary_files(spark: SparkSession, files: str) -> DataFrame:
    """The entries of all dictionary files below the folder ``files``; skipped lines are counted per file and logged."""
    lines = FS.read_dictionary_files(spark, files)
    _log_rejects(lines.where(F.col("dict_name") != "newwords.dic").withColumn("layer", F.lit(0)))
    return D.dictionary_files(lines)


def known_word_update(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The next known new-word list, with the words learned from the articles, also written as a text file."""
    learned = _learned_dictionary(spark, folder).where(F.col("origin") == "learned")
    lines = cut_lineage(D.extended_known_words(S.known_word_lines(spark, folder), learned))
    FO.write_lines(lines, path or work_path(spark, "known_words"))
    return lines


def ambiguity_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Forced-split rules: the phrase and its (word, tag) parts per rule line."""
    return D.ambiguity_rules(S.ambiguity_lines(spark, folder))


# ---------------------------------------------------------------- corpora

def normalized_content(spark: SparkSession, folder: str) -> DataFrame:
    """Article text with ASCII whitespace and U+3000 deleted, as segmentation sees it."""
    return C.normalized_content(S.articles(spark, folder))


def corpus_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The training-grade articles: Han-initial content longer than five characters."""
    return C.training_articles(S.articles(spark, folder))


def recent_articles(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, days: int = 10) -> DataFrame:
    """The articles of a day and the ten days before it."""
    return C.recent_articles(S.articles(spark, folder), day, days)


def article_id_range(spark: SparkSession, folder: str, low: int = 4_120_000, high: int = 4_128_693) -> DataFrame:
    """The articles with ids in an inclusive range, with the range pushed into the scan."""
    return C.articles_in_id_range(S.articles(spark, folder), low, high)


def article_strided_scan(
    spark: SparkSession, folder: str, lower: int = 4_120_000, upper: int = 4_128_693, strides: int = 10
) -> DataFrame:
    """The whole article table, read as ten parallel id strides."""
    return J.strided_scan(S.articles(spark, folder), "id", lower, upper, strides)


def short_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Han-initial lines of five characters or fewer, as ready-made words."""
    return C.short_lines(S.corpus_lines(spark, folder))


def line_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The line corpus, one document per Han-initial line."""
    return C.line_corpus(S.corpus_lines(spark, folder))


def whole_file_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Crawled files two levels below the corpus root, one document per Han-initial file."""
    return FS.whole_file_corpus(S.crawl_files(spark, folder))


def updated_file_corpus(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The documents of a file corpus after adding what is new; a further run with the same path stores only new and changed files."""
    corpus = path or work_path(spark, "file_corpus")
    FU.store_new_files(S.crawl_files(spark, folder).unionByName(S.crawl_texts(spark, folder)), corpus)
    return FS.whole_file_corpus(FU.stored_files(spark, corpus))


def corpus_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus tree listed two levels deep, top-level dot names skipped."""
    return FS.corpus_manifest(S.crawl_files(spark, folder))


def merged_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The three Han-initial corpora (files, lines, articles) in one table with a source column."""
    files = FS.whole_file_corpus(S.crawl_files(spark, folder))
    return C.merged_corpus(files, S.corpus_lines(spark, folder), S.articles(spark, folder))


# ---------------------------------------------------------------- segmentation

def _article_docs(spark: SparkSession, folder: str) -> DataFrame:
    return TR.article_docs(S.articles(spark, folder))


def _merged_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return TR.merged_dictionary(S.lexicon_lines(spark, folder))


def segment_base(spark: SparkSession, folder: str) -> DataFrame:
    """Longest-match segmentation of every article against the merged dictionary."""
    toks = SG.segment(_article_docs(spark, folder), _merged_dictionary(spark, folder), "base")
    return toks.select("doc_id", "pos", "word")


def segment_precise(spark: SparkSession, folder: str) -> DataFrame:
    """Most-probable-path segmentation of every article against the merged dictionary."""
    toks = SG.segment(_article_docs(spark, folder), _merged_dictionary(spark, folder), "precise")
    return toks.select("doc_id", "pos", "word")


def segment_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Longest-match segmentation with forced splits of the rule phrases first."""
    rules = D.ambiguity_rules(S.ambiguity_lines(spark, folder))
    toks = SG.segment(_article_docs(spark, folder), _merged_dictionary(spark, folder), "base", rules=rules)
    return toks.select("doc_id", "pos", "word")


# ---------------------------------------------------------------- new words

def article_new_words(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Per article, its best new words (at least 2 occurrences in the article)."""
    found = NW.new_words(_article_docs(spark, folder), _merged_dictionary(spark, folder), ["doc_id"], top, 2, unique=True)
    return found.select("doc_id", "word", "score")


def unknown_new_words(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Per article, the top new words minus blank and already known words."""
    known = D.known_words(S.known_word_lines(spark, folder))
    return NW.without_known(article_new_words(spark, folder, top), known).select("doc_id", "word", "score")


def corpus_new_words(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The best new words of the whole article corpus."""
    return NW.new_words(_article_docs(spark, folder), _merged_dictionary(spark, folder), [], top, 5)


def recurring_terms(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    """Terms of any length that recur in the articles and no dictionary lists, such as long names and set phrases."""
    return RT.recurring_terms(_article_docs(spark, folder), _merged_dictionary(spark, folder), min_count)


def _dated_docs(spark: SparkSession, folder: str) -> DataFrame:
    arts = C.distinct_articles(S.articles(spark, folder)).where(F.col("create_time").isNotNull())
    return arts.select(F.col("id").alias("doc_id"), F.to_date("create_time").alias("day"), F.col("content").alias("text"))


def daily_new_words(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Per publication day, the best new words of that day's articles."""
    return NW.new_words(_dated_docs(spark, folder), _merged_dictionary(spark, folder), ["day"], top, 5)


def learned_dictionary(spark: SparkSession, folder: str, top: int = 1000) -> DataFrame:
    """The merged dictionary plus the corpus's top new words, tagged 'nw'."""
    return _learned_dictionary(spark, folder, top)


def _learned_dictionary(spark: SparkSession, folder: str, top: int = 1000) -> DataFrame:
    return TR.learned_dictionary(S.articles(spark, folder), _merged_dictionary(spark, folder), top)


def incremental_learned_dictionary(spark: SparkSession, folder: str, top: int = 20, path: str | None = None) -> DataFrame:
    """Words learned day by day, each day searching only words still unknown; resumable."""
    state = path or work_path(spark, "incremental_learned_dictionary")
    return IL.learn_by_day(_dated_docs(spark, folder), _merged_dictionary(spark, folder), state, top, 5)


def cumulative_new_words(spark: SparkSession, folder: str, top: int = 100, path: str | None = None) -> DataFrame:
    """For each day the best new words of all articles up to that day; a further run reads only new days."""
    state = path or work_path(spark, "cumulative_new_words")
    return IL.learn_cumulatively(_dated_docs(spark, folder), _merged_dictionary(spark, folder), state, top, 5)


# ---------------------------------------------------------------- learning segmentation and corpora

def segment_nlp(spark: SparkSession, folder: str) -> DataFrame:
    """The default segmentation: most probable path over the dictionary plus learned new words."""
    toks = SG.segment(_article_docs(spark, folder), _learned_dictionary(spark, folder), "precise")
    return toks.select("doc_id", "pos", "word")


def tagged_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The default segmentation's tokens with part-of-speech tags."""
    learned = _learned_dictionary(spark, folder)
    toks = SG.segment(_article_docs(spark, folder), learned, "precise")
    return SG.token_tags(toks, learned)


def segment_unlisted(spark: SparkSession, folder: str) -> DataFrame:
    """The default segmentation with words that no dictionary lists kept whole, even if they occur once."""
    docs, learned = _article_docs(spark, folder), _learned_dictionary(spark, folder)
    return UW.segment_unlisted(docs, learned, cut_lineage(SG.token_lists(docs, learned, "precise")))


def context_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The default segmentation's tokens, each with the one of its possible tags that fits its neighbours best."""
    learned = _learned_dictionary(spark, folder)
    tokens = SG.segment(_article_docs(spark, folder), learned, "precise")
    return CT.tags_by_context(CT.with_possible_tags(tokens, learned, D.parse_lexicon_lines(S.lexicon_lines(spark, folder))))


def _default_segmentation_with_rules(spark: SparkSession, folder: str, learned: DataFrame) -> DataFrame:
    rules = D.ambiguity_rules(S.split_rule_lines(spark, folder))
    return SG.segment(_article_docs(spark, folder), learned, "precise", rules=rules)


def segment_rules_precise(spark: SparkSession, folder: str) -> DataFrame:
    """The default segmentation with listed phrases cut into their rule parts first."""
    toks = _default_segmentation_with_rules(spark, folder, _learned_dictionary(spark, folder))
    return toks.select("doc_id", "pos", "word")


def tagged_rule_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens with part-of-speech tags under forced splits, whose own tags go before the dictionary's."""
    learned = _learned_dictionary(spark, folder)
    return SG.token_tags(_default_segmentation_with_rules(spark, folder, learned), learned)


def topic_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and topic, the articles of the day that mention the topic, with how often."""
    dated = _dated_docs(spark, folder)
    tokens = SG.token_lists(dated, _learned_dictionary(spark, folder), "precise")
    return T.topic_articles(S.topic_log(spark, folder), tokens, dated)


def related_articles(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five most similar other articles of every article, by the mean of its words' vectors."""
    tokens = SG.token_lists(_article_docs(spark, folder), _learned_dictionary(spark, folder), "precise")
    return RA.related_documents(tokens, S.word_vectors(spark, folder), k)


def request_articles(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten articles closest in meaning to the seed words of each ad-hoc request, whether they have the words or not."""
    tokens = SG.token_lists(_article_docs(spark, folder), _learned_dictionary(spark, folder), "precise")
    return RA.request_documents(DJ.seed_list(S.seed_requests(spark, folder)), tokens, S.word_vectors(spark, folder), k)


def training_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, tokens: one sentence per training-grade article."""
    return TR.training_sentences(S.articles(spark, folder), S.lexicon_lines(spark, folder),
                                 _learned_dictionary(spark, folder))


def model_vocabulary(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    """word, count: training tokens seen at least ``min_count`` times."""
    corpus = training_corpus(spark, folder)
    counts = corpus.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= min_count)


def corpus_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and article counts of every token of the precise segmentation."""
    merged = _merged_dictionary(spark, folder)
    toks = SG.segment(_article_docs(spark, folder), merged, "precise")
    return K.word_counts(toks, merged)


def article_keywords(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Each article's ten best TF-IDF terms, with score and frequency shares."""
    arts = C.distinct_articles(S.articles(spark, folder)).where(F.col("content") != "")
    docs = arts.select(F.col("id").alias("doc_id"), F.col("content").alias("text"))
    toks = SG.segment(docs, _merged_dictionary(spark, folder), "precise")
    return K.keywords(toks, ["doc_id"], top, n_docs=docs.count())


def daily_keywords(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Each publication day's twenty best TF-IDF terms, a day being one document."""
    dated = _dated_docs(spark, folder)
    toks = SG.segment(dated.select("doc_id", "text"), _merged_dictionary(spark, folder), "precise")
    days = dated.select("doc_id", "day")
    n_days = days.select("day").distinct().count()
    return K.keywords(toks.join(days, "doc_id"), ["day"], top, n_docs=n_days)


def _corpus_sentences(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """source, doc_key, tokens of every text of ``files``, the line corpus and the articles that is worth training on."""
    merged = C.merged_corpus(FS.whole_file_corpus(files), S.corpus_lines(spark, folder), S.articles(spark, folder))
    docs = merged.where(longer_than("text", 5)).select(F.struct("source", "doc_key").alias("doc_id"), "text")
    tokens = SG.token_lists(docs, _learned_dictionary(spark, folder), "precise")
    return tokens.select("doc_id.source", "doc_id.doc_key", "tokens")


def _word_sentences(words: DataFrame, *by: str) -> DataFrame:
    """One sentence of the ready-made words (line_id, word) for each value of ``by``, in line order."""
    ordered = F.array_sort(F.collect_list(F.struct("line_id", "word")))
    return words.groupBy(*by).agg(words_of(ordered).alias("tokens")).where(F.size("tokens") > 0)


def merged_training_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """source, doc_key, tokens: training sentences of all three corpora plus the short-line sentence."""
    short = _word_sentences(C.short_lines(S.corpus_lines(spark, folder)))
    extra = short.select(F.lit("short_lines").alias("source"), F.lit("0").alias("doc_key"), "tokens")
    return _corpus_sentences(spark, folder, S.crawl_files(spark, folder)).unionByName(extra)


# ---------------------------------------------------------------- daily job, requests and files

def saved_model_topic_graph(
    spark: SparkSession, folder: str, day: str = DEFAULT_DAY, fanouts=DEFAULT_FANOUTS, path: str | None = None, model: str | None = None
) -> DataFrame:
    """The daily job against a saved model: edges, with the edge and topic files written.

    The model is the one at the path ``model``, or else the folder's vector table.
    """
    out = path or work_path(spark, "daily_graph")
    vectors = V.load_vectors(spark, model) if model else S.word_vectors(spark, folder)
    return DJ.daily_graph(S.topic_log(spark, folder), vectors, day, out, fanouts)


def current_day_topic_graph(spark: SparkSession, folder: str, fanouts=DEFAULT_FANOUTS, path: str | None = None) -> DataFrame:
    """The daily job for the current date, read once when the job starts."""
    out = path or work_path(spark, "daily_graph")
    day = DJ.today(spark)
    return DJ.daily_graph(S.topic_log(spark, folder), S.word_vectors(spark, folder), day, out, fanouts)


def daily_graph_backfill(spark: SparkSession, folder: str, fanouts=DEFAULT_FANOUTS, path: str | None = None) -> DataFrame:
    """Every day's graph in one job, written partitioned by day."""
    out = path or work_path(spark, "backfill")
    return DJ.backfill(S.topic_log(spark, folder), S.word_vectors(spark, folder), out, fanouts)


def _day_edges_file(spark: SparkSession, folder: str, day: str, quoted: bool, path: str | None) -> DataFrame:
    out = path or work_path(spark, "edge_file")
    edges = DJ.daily_graph(S.topic_log(spark, folder), S.word_vectors(spark, folder), day, out, DEFAULT_FANOUTS, quoted)
    return FO.numbered_edge_lines(edges, quoted)


def edge_file(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, path: str | None = None) -> DataFrame:
    """line_no, line of the quoted edge file as written (one record per edge)."""
    return _day_edges_file(spark, folder, day, True, path)


def raw_edge_file(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, path: str | None = None) -> DataFrame:
    """line_no, line of the raw (unquoted) edge file as written."""
    return _day_edges_file(spark, folder, day, False, path)


def topic_file(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, path: str | None = None) -> DataFrame:
    """line of the topic file written beside the edge output, read back."""
    out = path or work_path(spark, "topic_file")
    DJ.daily_graph(S.topic_log(spark, folder), S.word_vectors(spark, folder), day, out, DEFAULT_FANOUTS)
    return spark.read.text(DJ.topics_path(out)).select(F.col("value").alias("line"))


def seed_list(spark: SparkSession, folder: str) -> DataFrame:
    """The seed rows (weight 0.3) of every ad-hoc request, repeats and empty entries kept."""
    return DJ.seed_list(S.seed_requests(spark, folder))


def seed_request_validation(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Every request entry marked known or unknown to the vector model; with ``strict`` an unknown one is an error."""
    return DJ.validate_seeds(S.seed_requests(spark, folder), S.word_vectors(spark, folder), strict)


def seed_list_graph(
    spark: SparkSession, folder: str, fanouts=DEFAULT_FANOUTS, strict: bool = False, path: str | None = None
) -> DataFrame:
    """The two-hop graph of every ad-hoc request, written one folder per request."""
    out = path or work_path(spark, "seed_list_graph")
    return DJ.seed_list_graph(S.seed_requests(spark, folder), S.word_vectors(spark, folder), out, fanouts, strict)


def typed_seed_graph(
    spark: SparkSession, folder: str, seeds: str = "ai,5g,zentra", fanouts=DEFAULT_FANOUTS, strict: bool = False, path: str | None = None
) -> DataFrame:
    """The two-hop graph of one comma-separated seed string, with its seed lines written beside it."""
    return DJ.typed_seed_graph(S.word_vectors(spark, folder), seeds, path or work_path(spark, "typed_seeds"), fanouts, strict)


def approx_nearest_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Ten near neighbours of every vocabulary word from the k-means cell search."""
    vectors = S.word_vectors(spark, folder)
    return N.approx_nearest_words(vectors.select("word"), vectors, k)


def approx_topic_graph(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, fanouts=DEFAULT_FANOUTS) -> DataFrame:
    """The daily graph on approximate neighbours, for vocabularies too large for exact search."""
    return G.topic_graph(_seeds(spark, folder, day), S.word_vectors(spark, folder), fanouts, search="approx")


# ---------------------------------------------------------------- vectors

def model_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save the vector table as a model folder, load it back and return its vocabulary."""
    path = path or work_path(spark, "model")
    V.save_vectors(S.word_vectors(spark, folder), path)
    return V.load_vectors(spark, path)


def train_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """word, vector: skip-gram vectors trained on the article training corpus."""
    model = V.train_vectors(training_corpus(spark, folder))
    return V.model_vectors(model)


def full_corpus_vectors(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Vectors trained on all crawled files, the line corpus with its ready-made words, and the articles; saved as a model."""
    files = S.crawl_files(spark, folder).unionByName(S.crawl_texts(spark, folder))
    # Word2Vec cuts sentences at 1,000 words anyway, so the ready-made words need not be one row.
    words = C.short_lines(S.corpus_lines(spark, folder)).withColumn("part", F.floor(F.col("line_id") / 1000))
    corpus = _corpus_sentences(spark, folder, files).select("tokens").unionByName(_word_sentences(words, "part").select("tokens"))
    return V.train_or_load(corpus, path or work_path(spark, "model"), True)


def id_range_vectors(
    spark: SparkSession, folder: str, low: int = 4_120_000, high: int = 4_128_693, path: str | None = None
) -> DataFrame:
    """Vectors trained on the sentences of the articles with low <= id <= high, saved as a model folder."""
    corpus = training_corpus(spark, folder).where(F.col("doc_id").between(low, high))
    return V.train_or_load(corpus, path or work_path(spark, "model"), True)


def train_or_load_vectors(spark: SparkSession, folder: str, train: bool = True, path: str | None = None) -> DataFrame:
    """Train and save to a model folder, or load that folder when training is off."""
    path = path or work_path(spark, "model")
    corpus = training_corpus(spark, folder) if train else None
    return V.train_or_load(corpus, path, train)


def trained_topic_graph(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, fanouts=DEFAULT_FANOUTS, path: str | None = None) -> DataFrame:
    """The daily job with training: corpus, Word2Vec, model save, then the day's graph and files."""
    path = path or work_path(spark, "trained")
    vectors = V.train_or_load(training_corpus(spark, folder), f"{path}/model", True)
    return DJ.daily_graph(S.topic_log(spark, folder), vectors, day, f"{path}/graph", fanouts)


def word_association_vectors(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Vectors from the co-occurrences in the training corpus, saved as a model; runs on the same corpus agree on a word's neighbours."""
    path = path or work_path(spark, "model")
    V.save_vectors(AV.association_vectors(training_corpus(spark, folder)), path)
    return V.load_vectors(spark, path)


def model_comparison(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Words gained and lost, and nearest words that stay, if a newly trained model replaced the saved one.

    The new model is saved in a folder of its own, and the saved one stays as it is.
    """
    new = V.train_or_load(training_corpus(spark, folder), path or work_path(spark, "new_model"), True)
    return V.compare_models(S.word_vectors(spark, folder), new)


# ---------------------------------------------------------------- streaming

def streaming_corpus_ingest(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Stream the article table into a corpus folder, then return the folder's rows."""
    base = path or work_path(spark, "corpus_ingest")
    q = ST.ingest_corpus(ST.read_table_stream(spark, folder, "news_articles"), f"{base}/corpus", f"{base}/checkpoint")
    q.awaitTermination()
    return ST.ingested_corpus(spark, f"{base}/corpus")


def streaming_topic_counts(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Stream the topic log into running per-day topic counts, then return the current counts."""
    base = path or work_path(spark, "topic_counts")
    q = ST.stream_topic_counts(ST.read_table_stream(spark, folder, "news_topics"), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return ST.current_counts(spark, f"{base}/out")


def streaming_daily_seeds(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Stream the topic log into running per-day seed counts, then return them as weights."""
    base = path or work_path(spark, "daily_seeds")
    log_stream = ST.read_table_stream(spark, folder, "news_topics")
    q = ST.stream_daily_seeds(log_stream, S.word_vectors(spark, folder), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    counts = ST.current_counts(spark, f"{base}/out")
    return counts.select("day", F.col("topic").alias("word"), F.col("count").cast("double").alias("weight"))


def rising_topics(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per day, the topics whose mentions grew most over the previous calendar day."""
    return T.rising_topics(S.topic_log(spark, folder), k)


def daily_stories(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each day's seeds grouped into stories of related words, with the mentions of each story."""
    vectors = S.word_vectors(spark, folder)
    return SR.daily_stories(T.all_daily_seeds(S.topic_log(spark, folder), vectors), vectors, k)
