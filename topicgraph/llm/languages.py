"""Language identification as mixture inference: which languages a text is made of, and how much of each.

A model holds, for each language, the likelihood of every byte trigram, learned from labelled
texts. A text is a mixture: each of its words comes from one language. Expectation-maximisation
finds the proportions under which the words' trigrams are most likely, first with all languages
and then with fewer; the set whose likelihood, less a penalty for each language, is best gives
the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.llm.words import LOWER, Words, text_slices

UNKNOWN = "und"
GRAM_BITS = 16
MAX_LANGUAGES = 1_000
ROUNDS = 8
#: Letters, and every character beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[0x41:0x5B] = LETTERS[0x61:0x7B] = LETTERS[0x80:] = True


def grams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed byte trigrams of each word between its borders: (grams, first gram of each word, how many)."""
    size = words.end - words.start + 2
    end = np.cumsum(size)
    start = end - size
    padded = np.full(int(end[-1]) + 2 if len(end) else 2, 0x20, np.uint32)
    many = size - 2
    shift = np.repeat(words.start - start - 1, many)
    at = np.arange(len(shift)) + np.repeat(2 * np.arange(len(many)) + 1, many)
    padded[at] = words.data[at + shift]
    code = padded[:-2] | padded[1:-1] << np.uint32(8) | padded[2:] << np.uint32(16)
    keep = np.ones(len(code), bool)
    keep[end - 1] = keep[end - 2] = False
    return (code[keep] * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS), np.cumsum(many) - many, many


def learn(labelled: DataFrame, per_language: int = 20_000) -> tuple[list[str], np.ndarray]:
    """(languages, log-likelihoods[gram, language]) from the columns doc_id, text and lang.

    At most about ``per_language`` texts of each language are read, chosen by a hash of doc_id;
    rows with a null text or lang teach nothing. There may be at most 1,000 languages, which
    bounds the model to 260 MB.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    names = sorted(counts)
    if not names:
        return [], np.zeros((1 << GRAM_BITS, 0), np.float32)
    share = F.element_at(F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, per_language / counts[n]))]), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for part in text_slices(batches):
            words = Words(part.column("text"), LETTERS, lower=True)
            codes, first, _ = grams(words)
            bounds = np.r_[first, len(codes)][words.first]
            for row, lang in enumerate(part.column("lang").to_pylist()):
                found = codes[bounds[row] : bounds[row + 1]]
                total = seen.setdefault(lang, np.zeros(1 << GRAM_BITS, np.int64))
                if len(found) > 1 << 14:
                    total += np.bincount(found, minlength=1 << GRAM_BITS)
                else:
                    np.add.at(total, found, 1)
        for lang, total in seen.items():
            gram = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram)), pa.array(gram), pa.array(total[gram])], ["lang", "gram", "n"])

    table = chosen.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    total = np.full((1 << GRAM_BITS, len(names)), 0.1)
    place = {n: i for i, n in enumerate(names)}
    lang = np.array([place[x] for x in table.column("lang").to_pylist()], np.int64)
    np.add.at(total, (table.column("gram").to_numpy(), lang), table.column("n").to_numpy())
    return names, np.log(total / total.sum(axis=0)).astype(np.float32)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the values of each row of words; ``first`` has each row's first word and the end."""
    out = np.zeros((len(first) - 1, *values.shape[1:]))
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(values, first[:-1][full], axis=0)
    return out


def mixtures(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Proportions [text, language] from the log-likelihoods [word, language].

    Starting from all languages, the one with the smallest share is dropped as long as that
    raises the penalised likelihood: ``penalty`` times the logarithm of the number of words
    for each language in the set.
    """
    n = np.diff(first)
    texts, languages = len(n), scores.shape[1]
    row = np.repeat(np.arange(texts), n)
    best = scores.max(axis=1, keepdims=True)
    likely = np.exp(scores - best)
    base = _sums(best[:, 0], first)
    cost = penalty * np.log(np.maximum(n, 2))

    allowed = np.ones((texts, languages), bool)
    found, value = np.zeros((texts, languages)), np.full(texts, -np.inf)
    for size in range(languages, 0, -1):
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(ROUNDS if size > 1 else 0):
            of_word = likely * share[row]
            of_word /= np.maximum(of_word.sum(axis=1, keepdims=True), 1e-300)
            share = _sums(of_word, first) / np.maximum(n, 1)[:, None]
        fit = base + _sums(np.log(np.maximum((likely * share[row]).sum(axis=1), 1e-300)), first) - size * cost
        better = fit > value
        found[better], value[better] = share[better], fit[better]
        if size > 1:
            allowed[np.arange(texts), np.where(allowed, share, np.inf).argmin(axis=1)] = False
    return found


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], penalty: float = 4.0, top: int = 8) -> DataFrame:
    """``docs`` with lang_pred, score and languages: the largest language of each text and its share of
    the words, and all languages found in it with their shares.

    Only ``text`` is looked at. A null text and one without any letter are ``und`` with score 0,
    as is every text if the model knows no language. A text is first compared with all languages;
    the ``top`` most likely ones go into the mixture, and with them each one that is the most likely
    for any of its words. Columns of ``docs`` with the new names are replaced.
    """
    names, table = model
    shared = docs.sparkSession.sparkContext.broadcast(table)
    docs = docs.drop("lang_pred", "score", "languages")
    kind = "map<string,double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for part in text_slices(batches):
            words = Words(part.column("text"), LETTERS, lower=True)
            codes, first, many = grams(words)
            shares = np.zeros((part.num_rows, len(names)))
            if len(many) and names:
                scores = np.stack([np.add.reduceat(table[:, k][codes], first) for k in range(len(names))], axis=1)
                if len(names) <= top:
                    shares = mixtures(scores, words.first, penalty)
                else:
                    shares = _in_groups(scores, words.first, penalty, top)
            letters = _with_letters(part.column("text"), words)
            pred, score, found = [], [], []
            for k, ok in zip(shares, letters, strict=True):
                ok = ok and bool(names)
                pred.append(names[int(k.argmax())] if ok else UNKNOWN)
                score.append(min(1.0, float(k.max())) if ok else 0.0)
                found.append([(names[i], float(k[i])) for i in np.flatnonzero(k > 0)] if ok else [])
            new = [pa.array(pred), pa.array(score, pa.float64()), pa.array(found, pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, "lang_pred", "score", "languages"])

    schema = docs.limit(0).selectExpr("*", "'' as lang_pred", "0D as score", f"cast(null as {kind}) as languages").schema
    return docs.mapInArrow(run, schema)


def _in_groups(scores: np.ndarray, first: np.ndarray, penalty: float, top: int) -> np.ndarray:
    """Mixtures of the ``top`` languages of each text that explain it best alone and of every language
    that explains one of its words best.

    Texts with about as many candidates are worked on together, filled up with their next best languages.
    """
    texts, languages = len(first) - 1, scores.shape[1]
    n = np.diff(first)
    row = np.repeat(np.arange(texts), n)
    rank = np.argsort(np.argsort(-_sums(scores, first), axis=1), axis=1)
    wanted = rank < top
    wanted[row, scores.argmax(axis=1)] = True
    order = np.argsort(np.where(wanted, rank, rank + languages), axis=1)
    width = np.minimum(languages, 1 << np.ceil(np.log2(wanted.sum(axis=1))).astype(np.int64))
    out = np.zeros((texts, languages))
    for size in np.unique(width):
        mine = np.flatnonzero(width == size)
        chosen = order[mine, :size]
        picked = np.take_along_axis(scores[width[row] == size], np.repeat(chosen, n[mine], axis=0), axis=1)
        out[mine[:, None], chosen] = mixtures(picked, np.r_[0, np.cumsum(n[mine])], penalty)
    return out


def _with_letters(texts: pa.Array, words: Words) -> list[bool]:
    """Whether each text has a letter of any script."""
    plain = np.r_[0, np.cumsum((LOWER[words.data] >= 0x61) & (LOWER[words.data] <= 0x7A))]
    some = [bool(words.counts()[k]) for k in range(len(texts))]
    first = np.r_[words.start, len(words.data)][words.first]
    ascii_ = (plain[first[1:]] - plain[first[:-1]]) > 0
    letter = regex.compile(r"\p{L}")
    return [s and (bool(a) or letter.search(texts[k].as_py()) is not None) for k, (s, a) in enumerate(zip(some, ascii_, strict=True))]


def documents_in_a_language(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` without the texts for which no language is found. A text in several languages stays."""
    found = identify(docs.withColumn("_kept", F.struct("*")), model)
    return found.where(F.col("lang_pred") != UNKNOWN).select("_kept.*")
