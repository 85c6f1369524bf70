"""Fixed phrases of a corpus: words that occur together far more often than apart, for each language.

Words get numbers by frequency, so pairs of common words fall into few square tiles of the table of all
pairs. A tile that many pairs of a batch fall into is counted by address in a dense array, the others
by sorting. Frequent pairs get numbers by frequency in turn and are paired with the next word the
same way, which gives the phrases of three words, and once more those of four.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.llm.ranking import best_rows
from topicgraph.llm.words import Words, gather, mix, text_slices
from topicgraph.session import cut_lineage, work_path

#: What ends a piece of text: no phrase goes across it.
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD = np.ones(256, bool)
WORD[[0x20, 0x09]] = False
WORD &= ~ENDS

#: Stands for a rare word, a rare phrase or the end of a piece; above every number, which are below 2**31.
NONE = np.int64(1) << np.int64(62)
TILE_BITS, TILES = 10, 16
#: Words and phrases that are numbered, and so known to every task: 16 MB each. The others go by their hash.
NUMBERED = 1_000_000
BATCH = 1_000_000
#: Words of the corpus for each part in which pairs are added up.
PART = 4_000_000
#: Rows that Spark takes over at a time.
ROWS = 50_000


def _rows(columns: dict) -> Iterator[pa.RecordBatch]:
    """The columns in batches of bounded size."""
    batch = pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for x in columns.values()], list(columns))
    for at in range(0, batch.num_rows, ROWS):
        yield batch.slice(at, ROWS)


class Numbers:
    """Finds numbers by key: the place of a key in ``keys``, which are ordered by frequency.

    A key that is not there gets NONE if ``whole``, else a negative number of its own.
    """

    def __init__(self, keys: np.ndarray, whole: bool):
        self.order, self.whole = np.argsort(keys), whole
        self.keys = keys[self.order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), NONE) if self.whole else unnumbered(keys)
        if len(self.keys):
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[place] == keys
            out[known] = self.order[place[known]]
        return out


def unnumbered(keys: np.ndarray) -> np.ndarray:
    return keys | np.int64(-1 << 63)


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of numbers."""
    return mix(mix(left.view(np.uint64)) * np.uint64(3) + right.view(np.uint64)).view(np.int64)


def count_pairs(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(left, right, times) of all distinct pairs, a tile at a time."""
    near = (left >= 0) & (right >= 0) & (left < TILES << TILE_BITS) & (right < TILES << TILE_BITS)
    tile = np.full(len(left), TILES * TILES, np.int16)
    tile[near] = left[near] >> TILE_BITS << 4 | right[near] >> TILE_BITS
    many = np.bincount(tile, minlength=TILES * TILES + 1)
    low = (1 << TILE_BITS) - 1
    for k in np.flatnonzero(many[:-1] > 1 << 2 * TILE_BITS - 4):
        here = tile == k
        cells = np.bincount((left[here] & low) << TILE_BITS | right[here] & low)
        some = np.flatnonzero(cells)
        yield (k >> 4 << TILE_BITS) + (some >> TILE_BITS), ((k & 15) << TILE_BITS) + (some & low), cells[some]
        tile[here] = -1
    sparse = tile >= 0
    left, right = left[sparse], right[sparse]
    ranked = (left >= 0) & (right >= 0)
    codes, times = np.unique(left[ranked] << 32 | right[ranked], return_counts=True)
    yield codes >> 32, codes & 0xFFFFFFFF, times
    left, right = left[~ranked], right[~ranked]
    if len(left):
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        new = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])])
        yield left[new], right[new], np.diff(np.r_[new, len(left)])


def _words(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, pa.DictionaryArray]:
    """The words of a batch (lang, text), the row of each, its key, which differs between languages, and the languages."""
    words = Words(part.column("text"), WORD, lower=True)
    langs = part.column("lang").dictionary_encode()
    seeds = [int.from_bytes(hashlib.sha256(x.encode()).digest()[:8], "little") for x in langs.dictionary.to_pylist()]
    row = np.repeat(np.arange(part.num_rows), words.counts())
    seed = np.array(seeds, np.uint64)[langs.indices.to_numpy()]
    return words, row, mix(words.hashes() ^ seed[row]).view(np.int64), langs


def _word_counts(docs: DataFrame) -> DataFrame:
    """lang, phrase, key, f of every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=4 << 20):
            words, row, keys, langs = _words(part)
            keys, first, times = np.unique(keys, return_index=True, return_counts=True)
            start, size = words.start[first], words.end[first] - words.start[first]
            places = pa.py_buffer(np.r_[0, np.cumsum(size)].astype(np.int32))
            text = pa.StringArray.from_buffers(len(first), places, pa.py_buffer(gather(words.data, start, size)))
            lang = langs.take(pa.array(row[first])).dictionary_decode()
            yield from _rows({"lang": lang, "phrase": text, "key": keys, "f": times})

    found = docs.mapInArrow(run, "lang string, phrase string, key bigint, f bigint")
    return found.groupBy("lang", "phrase", "key").agg(F.sum("f").alias("f"))


def _number(found: DataFrame, numbered: int) -> tuple[DataFrame, Numbers]:
    """``found`` (key, f) with each row's number, and what finds them in tasks: the most frequent keys, at most ``numbered``.

    Keys of equal frequency are numbered together or not at all, so a count of keys for each frequency tells which to
    take, and no task has to hold the best rows so far.
    """
    sizes = found.groupBy("f").agg(F.count("*").alias("n")).toArrow()
    f, n = (sizes.column(c).to_numpy() for c in ("f", "n"))
    order = np.argsort(-f)
    many = int(np.searchsorted(np.cumsum(n[order]), numbered, "right"))
    whole = many == len(f)
    top = found.where(F.col("f") >= int(f[order[many - 1]]) if many else F.lit(False)).select("key", "f").toArrow()
    top, often = (top.column(c).to_numpy() for c in ("key", "f"))
    top = top[np.lexsort((top, -often))]
    ranks = found.sparkSession.createDataFrame(pa.table({"key": top, "no": np.arange(len(top))}))
    named = found.join(ranks, "key", "left").withColumn("no", F.coalesce("no", F.col("key").bitwiseOR(F.lit(-1 << 63)))).drop("key")
    return named, Numbers(top, whole)


def _numbered_texts(docs: DataFrame, words: Numbers) -> DataFrame:
    """numbers: those of the words of several texts in turn, with NONE between pieces and for rare words."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, row, keys, _ = _words(part)
            ends = np.r_[0, np.cumsum(ENDS[words.data], dtype=np.int64)]
            new = np.flatnonzero((np.diff(ends[words.start]) > 0) | (np.diff(row) > 0)) + 1
            numbers = np.r_[np.insert(shared.value.find(keys), new, NONE), NONE]
            some = np.r_[True, (numbers[1:] != NONE) | (numbers[:-1] != NONE)]
            numbers = pa.array(numbers[some])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(numbers)], pa.int32()), numbers)], ["numbers"])

    return docs.mapInArrow(run, "numbers array<bigint>")


def add_up(first: np.ndarray, last: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair once, with the sum of its ``times``."""
    ranked = len(first) and first.min() >= 0 and last.min() >= 0
    order = np.argsort(first << 32 | last) if ranked else np.lexsort((last, first))
    first, last, times = first[order], last[order], times[order]
    new = np.flatnonzero(np.r_[len(first) > 0, (first[1:] != first[:-1]) | (last[1:] != last[:-1])])
    return first[new], last[new], np.add.reduceat(times, new) if len(new) else times


def _longer(texts: DataFrame, shorter: list[Numbers], least: int, parts: int) -> DataFrame:
    """first, last, f, key of each phrase that occurs ``least`` times: one of len(shorter) + 1 words and the word that follows.

    A batch's pairs are dealt by a hash into ``parts``, each a single row, and every part is added up in one task.
    """
    shared = texts.sparkSession.sparkContext.broadcast(shorter)

    def pairs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        held = numbers
        for k, found in enumerate(shared.value, 1):
            word = numbers[k:]
            whole = (held[:-1] != NONE) & (held[1:] != NONE)
            out = np.full(len(word), NONE)
            out[whole] = found.find(pair_keys(held[:-1][whole], word[whole]))
            held = out
        # Both the first and the last words of a frequent phrase are a frequent phrase.
        whole = (held[:-1] != NONE) & (held[1:] != NONE)
        return held[:-1][whole], numbers[len(numbers) - len(held) + 1 :][whole]

    def dealt(held: list[np.ndarray]) -> pa.RecordBatch:
        counted = [np.concatenate(x) for x in zip(*count_pairs(*pairs(np.concatenate(held))), strict=True)]
        part = (pair_keys(*counted[:2]).view(np.uint64) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        some, start = np.unique(part[order], return_index=True)
        upto = pa.array(np.r_[start, len(order)], pa.int32())
        lists = [pa.ListArray.from_arrays(upto, pa.array(x[order], pa.int64())) for x in counted]
        return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *lists], ["part", "first", "last", "f"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                held.append(batch.column("numbers").slice(row, 1).flatten().to_numpy())
                size += len(held[-1])
                if size >= BATCH:
                    yield dealt(held)
                    held, size = [], 0
        if size:
            yield dealt(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, most = [], 0, BATCH
        for batch in batches:
            held.append([batch.column(c).flatten().to_numpy() for c in ("first", "last", "f")])
            size += len(held[-1][0])
            if size > most:
                held = [add_up(*map(np.concatenate, zip(*held, strict=True)))]
                size = len(held[0][0])
                most = max(BATCH, 2 * size)
        if size:
            first, last, times = add_up(*map(np.concatenate, zip(*held, strict=True)))
            many = times >= least
            first, last = first[many], last[many]
            yield from _rows({"first": first, "last": last, "f": times[many], "key": pair_keys(first, last)})

    lists = texts.mapInArrow(count, "part int, first array<bigint>, last array<bigint>, f array<bigint>")
    return lists.repartitionById(parts, "part").mapInArrow(add, "first bigint, last bigint, f bigint, key bigint")


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30, numbered: int = NUMBERED) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times, as (lang, phrase, size, f), and the words of each lang as (lang, n)."""
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    counted = cut_lineage(_word_counts(docs))
    totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    words, find = _number(counted.where(F.col("f") >= least), numbered)
    words = cut_lineage(words)
    path = work_path(spark, "phrases")
    _numbered_texts(docs, find).write.parquet(path)
    texts = spark.read.schema("numbers array<bigint>").parquet(path)
    found, shorter = words.withColumn("size", F.lit(1)), []
    total = counted.agg(F.sum("f")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // PART)
    phrases = found
    for size in range(2, longest + 1):
        pairs = cut_lineage(_longer(texts, shorter, least, parts))
        pairs, find = _number(pairs, numbered)
        shorter.append(find)
        begin = found.select(F.col("no").alias("first"), "lang", F.col("phrase").alias("begin"))
        end = words.select(F.col("no").alias("last"), F.col("phrase").alias("end"))
        found = pairs.join(begin, "first").join(end, "last").select("lang", F.concat_ws(" ", "begin", "end").alias("phrase"), "f", "no", F.lit(size).alias("size"))
        found = cut_lineage(found)
        phrases = phrases.unionByName(found)
    return phrases.select("lang", "phrase", "size", "f"), totals


def fixed_phrases(
    docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000, numbered: int = NUMBERED
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language of ``docs`` (lang, text).

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at blanks and tabs; A-Z count as
    a-z. A phrase has 2 to ``longest`` words and occurs ``a`` times, ``least`` or more. Cut in two, its parts
    occur ``l`` and ``r`` times; its score is 2,000,000 a / (l + r), rounded down, at the cut where that is lowest,
    the first of equal ones. Left out are phrases of which ``covered`` percent or more lie within one longer phrase.
    ``n`` counts the words of the language. Equal scores are ordered by ``a``, then by phrase.

    A null lang is ``und``, a null text is empty, repeated rows count as often as they occur, and other columns
    are ignored. ``numbered`` bounds what tasks are sent; it doesn't change the result.
    """
    phrases, totals = phrase_counts(docs, longest, least, numbered)
    phrases = cut_lineage(phrases)
    words = F.split("phrase", " ")
    longer = phrases.where("size > 1").withColumn("words", words)
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    parts = longer.select("lang", "phrase", "words", "size", F.col("f").alias("a"), cut).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("size")), " ").alias("right"),
    )
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    score = F.expr("cast(cast(2000000 as decimal(7)) * cast(a as decimal(19)) div (cast(l as decimal(19)) + r) as bigint)")
    scored = parts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "cut")).alias("best"))

    inner = longer.where("size > 2").select("lang", "words", "size", "f", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("many"))
    inner = inner.select("lang", "words", "f", "many", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("many") + 1)).alias("at"))
    inner = inner.groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("many")), " ").alias("phrase")).agg(F.max("f").alias("within"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("within") < covered * F.col("a"), F.lit(True)))
    kept = kept.select("lang", "phrase", "a", "best.*")
    ranked = best_rows(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
