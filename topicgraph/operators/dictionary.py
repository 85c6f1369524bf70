"""Dictionary tables: lexicon files, user layers, known new words and forced-split rules.

The dictionary files arrive as a table of raw lines (file name, layer, line number,
line). Parsing is column expressions only; "a later line replaces an earlier one"
and "the highest layer wins" are ``max_by`` aggregations, which combine partially
in every task before the shuffle on the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicgraph.functions.text import HAN_CHAR_CLASS, is_int32, java_trim, tab_fields

USER_DEFINE_TAG = "userDefine"
USER_DEFINE_FREQ = 10


def parse_lexicon_lines(lines: DataFrame) -> DataFrame:
    """Parse every line: dict_name, layer, line_no, line, word, tag, freq, reason.

    reason is null for a usable line, 'empty_word' when the first field is empty
    (blank lines included), or 'bad_freq' when a third field is not a whole
    32-bit integer with optional sign. One or two fields give tag 'userDefine'
    and freq 10; fields past the third are ignored.
    """
    f = tab_fields("line", drop_trailing_empty=True)
    parsed = lines.select("dict_name", "layer", "line_no", "line", f.alias("_f"))
    n = F.size("_f")
    word = F.get(F.col("_f"), 0)
    raw_freq = F.get(F.col("_f"), 2)
    three = n >= 3
    return parsed.select(
        "dict_name",
        "layer",
        "line_no",
        "line",
        F.coalesce(word, F.lit("")).alias("word"),
        F.when(three, F.get(F.col("_f"), 1)).otherwise(F.lit(USER_DEFINE_TAG)).alias("tag"),
        F.when(three, raw_freq.try_cast("bigint")).otherwise(F.lit(USER_DEFINE_FREQ).cast("bigint")).alias("freq"),
        F.when(F.coalesce(word, F.lit("")) == "", F.lit("empty_word"))
        .when(three & ~F.coalesce(is_int32(raw_freq), F.lit(False)), F.lit("bad_freq"))
        .alias("reason"),
    )


def load_dictionary(lines: DataFrame) -> DataFrame:
    """dict_name, word, tag, freq, layer, line_no: the last valid line per word in each file."""
    ok = parse_lexicon_lines(lines).where(F.col("reason").isNull())
    best = ok.groupBy("dict_name", "word").agg(
        F.max_by(F.struct("tag", "freq", "layer", "line_no"), F.col("line_no")).alias("e")
    )
    return best.select(
        "dict_name",
        "word",
        F.col("e.tag").alias("tag"),
        F.col("e.freq").alias("freq"),
        F.col("e.layer").alias("layer"),
        F.col("e.line_no").alias("line_no"),
    )


def dictionary_rejects(lines: DataFrame) -> DataFrame:
    """dict_name, line_no, line, reason for every line that loading skips."""
    return (
        parse_lexicon_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("dict_name", "line_no", "line", "reason")
    )


def rejected_counts(lines: DataFrame) -> DataFrame:
    """dict_name, reason, lines: how many lines each file loses, and why."""
    return dictionary_rejects(lines).groupBy("dict_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


def merge_dictionaries(entries: DataFrame) -> DataFrame:
    """word, tag, freq, layer: one entry per word, from the highest layer.

    ``entries`` are ``load_dictionary`` rows (or any table with word, tag, freq,
    layer, dict_name). Words are compared exactly, with no case or width folding.
    """
    best = entries.groupBy("word").agg(
        F.max_by(F.struct("tag", "freq", "layer"), F.struct("layer", "dict_name")).alias("e")
    )
    return best.select(
        "word", F.col("e.tag").alias("tag"), F.col("e.freq").alias("freq"), F.col("e.layer").alias("layer")
    )


def merged_dictionary(lines: DataFrame) -> DataFrame:
    """Load every file of ``lines`` and layer them into one dictionary."""
    return merge_dictionaries(load_dictionary(lines))


def known_words(lines: DataFrame) -> DataFrame:
    """word: trimmed first field of each line that has a tab; repeats collapse."""
    return (
        lines.where(F.col("line").contains("\t"))
        .select(java_trim(F.substring_index("line", "\t", 1)).alias("word"))
        .distinct()
    )


def dictionary_files(lines: DataFrame, known_file: str = "newwords.dic") -> DataFrame:
    """file, word, tag, freq of dictionary files given as lines (dict_name, line_no, line).

    ``known_file`` is a list of known new words, which have neither tag nor frequency. It may be missing.
    """
    known = F.col("dict_name") == known_file
    entries = load_dictionary(lines.where(~known).withColumn("layer", F.lit(0)))
    words = known_words(lines.where(known)).select(
        F.lit(known_file).alias("dict_name"), "word", F.lit(None).cast("string").alias("tag"), F.lit(None).cast("bigint").alias("freq")
    )
    return entries.select("dict_name", "word", "tag", "freq").unionByName(words).withColumnRenamed("dict_name", "file")


def extended_known_words(lines: DataFrame, learned: DataFrame) -> DataFrame:
    """line_no, line, added: the lines of the known new-word list, then one for each word of ``learned`` that is not in it.

    ``learned`` has word and freq and is a short list (the best new words of a corpus), so its lines are
    numbered in one task. A new line is the word, the tag 'nw' and the frequency, separated by tabs.
    """
    new = learned.join(known_words(lines), "word", "left_anti")
    last = lines.agg(F.max("line_no")).first()[0] or 0
    added = new.select(
        (F.lit(last) + F.row_number().over(Window.orderBy("word"))).cast("bigint").alias("line_no"),
        F.concat_ws("\t", "word", F.lit("nw"), F.col("freq").cast("string")).alias("line"),
        F.lit(True).alias("added"),
    )
    return lines.select("line_no", "line", F.lit(False).alias("added")).unionByName(added)


def ambiguity_rules(lines: DataFrame) -> DataFrame:
    """line_no, phrase, parts: alternating word and tag fields; the phrase joins the words.

    Lines with no fields, an odd number of fields or an empty field are skipped.
    """
    f = tab_fields("line", drop_trailing_empty=False)
    parsed = lines.select("line_no", f.alias("_f"))
    n = F.size("_f")
    ok = parsed.where((n > 0) & (n % 2 == 0) & ~F.exists("_f", lambda x: x == ""))
    parts = F.transform(
        F.sequence(F.lit(0), (n / 2).cast("int") - 1),
        lambda i: F.struct(F.get(F.col("_f"), i * 2).alias("word"), F.get(F.col("_f"), i * 2 + 1).alias("tag")),
    )
    with_parts = ok.select("line_no", parts.alias("parts"))
    return with_parts.select(
        "line_no",
        F.array_join(F.transform("parts", lambda p: p["word"]), "").alias("phrase"),
        "parts",
    )


def han_words(dictionary: DataFrame) -> DataFrame:
    """Dictionary entries made only of Han characters: the ones a Han run can match."""
    return dictionary.where(F.col("word").rlike(f"^[{HAN_CHAR_CLASS}]+$"))


def add_learned_words(dictionary: DataFrame, learned: DataFrame) -> DataFrame:
    """word, tag, freq, layer, origin: the dictionary plus learned words tagged 'nw'.

    ``learned`` has word and count; words already in the dictionary are left out.
    """
    base = dictionary.select("word", "tag", "freq", "layer", F.lit("dictionary").alias("origin"))
    new = learned.join(dictionary.select("word"), "word", "left_anti").select(
        "word",
        F.lit("nw").alias("tag"),
        F.col("count").cast("bigint").alias("freq"),
        F.lit(None).cast("int").alias("layer"),
        F.lit("learned").alias("origin"),
    )
    return base.unionByName(new)
