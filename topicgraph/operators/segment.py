"""Dictionary segmentation of documents as Spark jobs.

Plan, per document table ``(doc_id, text)``:

1. normalize (delete whitespace, lower-case) and cut into chunks with one regular
   expression: Han runs, digit runs, other letter runs, single symbols;
2. find all dictionary words and forced-split phrases in the Han runs with a trie that
   every task gets. A dictionary beyond ``BLOCK_CHARACTERS`` is dealt into several tries,
   and the texts pass through them one after the other;
3. walk the Han runs: longest match (``base``), or the most probable path (``precise``),
   after fixing forced splits when rules are given.

Texts are read once and never shuffled, and a task holds one batch of them and one trie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicgraph.functions.text import CHUNK_PATTERN, HAN_CHAR_CLASS, java_trim, normalize_for_segmentation
from topicgraph.operators.dictionary import han_words
from topicgraph.operators.trie import Trie, characters
from topicgraph.session import cut_lineage

MODES = ("base", "precise")
#: Characters of dictionary words in one trie, about 20 bytes each.
BLOCK_CHARACTERS = 5_000_000
#: Characters of Han runs that are searched at a time.
BATCH_CHARACTERS = 300_000
#: Longer stretches of Han characters are walked one by one.
LONG_RUN = 500

FOUND = "array<struct<start:int,size:int,freq:bigint,rule:array<string>>>"


class Entries:
    """A block of dictionary words and forced-split phrases, with what is known of each."""

    def __init__(self, words: list[str], freq: list[int], rule: list[list[str] | None]):
        self.trie, self.freq = Trie(words), np.array(freq, np.int64)
        self.rule = {k: r for k, r in enumerate(rule) if r is not None}


def _blocks(entries: DataFrame) -> Iterator[Entries]:
    """``entries`` (word, freq, rule) in blocks of bounded size, at least one."""
    size = entries.agg(F.sum(F.length("word"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_CHARACTERS))
    for block in range(blocks):
        rows = entries.where(F.pmod(F.xxhash64("word"), F.lit(blocks)) == block).toArrow()
        yield Entries(*(rows.column(c).to_pylist() for c in ("word", "freq", "rule")))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with about BATCH_CHARACTERS at a time, or one row that has more."""
    for batch in batches:
        chunks = batch.column("chunks")
        upto = np.r_[0, np.cumsum(pc.utf8_length(chunks.flatten()).to_numpy())][np.cumsum(pc.list_value_length(chunks).to_numpy())]
        part = np.r_[0, upto[:-1]] // BATCH_CHARACTERS
        for k in np.unique(part):
            a, b = np.searchsorted(part, [k, k + 1]).tolist()
            yield batch.slice(a, b - a)


def _joined(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All chunks of several texts as one string: it, its code points, the length of each chunk, where each text begins, and stops.

    For each position in a Han run, its stop is where the run ends; elsewhere it is 0.
    """
    chunks = texts.flatten()
    length = pc.utf8_length(chunks).to_numpy().astype(np.int64)
    upto = np.cumsum(length)
    text = pc.binary_join(pa.ListArray.from_arrays([0, len(chunks)], chunks), "")[0].as_py()
    points = characters(text)
    han = points[upto - length]
    stop = np.repeat(np.where((han >= 0x4E00) & (han <= 0x9FFF), upto, 0), length)
    chunk = np.cumsum(np.r_[0, pc.list_value_length(texts).to_numpy()])
    return text, points, length, np.r_[0, upto][chunk[:-1]], stop


def _longest(start: np.ndarray, size: np.ndarray, n: int) -> np.ndarray:
    """For each position the length of the longest word there."""
    out = np.ones(n, np.int64)
    np.maximum.at(out, start, size)
    return out


def _most_probable(stop: np.ndarray, start: np.ndarray, size: np.ndarray, freq: np.ndarray, log_total: float) -> np.ndarray:
    """For each position the length of the first piece of the path to its stop with the highest sum of log(freq / total).

    Sums are compared after rounding to 9 places; of equal ones, the longer first piece wins.
    A character that is not a word counts as one of frequency 1.
    """
    n, out = len(stop), np.ones(len(stop), np.int64)
    at = np.flatnonzero(stop)
    left = stop - np.arange(n)
    ends = at[left[at] == 1]
    begins = np.r_[at[:1], at[1:][(stop[at[1:]] != stop[at[:-1]])]]
    long = ends + 1 - begins > LONG_RUN
    log = np.log(np.maximum(freq, 1)) - log_total
    if long.any():
        _one_by_one(list(zip(begins[long].tolist(), (ends[long] + 1).tolist(), strict=True)), start, size, log, log_total, out)
        short = np.repeat(~long, ends + 1 - begins)
        inside = np.zeros(n, bool)
        inside[at[short]] = True
        at, kept = at[short], inside[start]
        start, size, log = start[kept], size[kept], log[kept]
    # Positions equally far from their stops are settled together, the nearest first; shorter words go first.
    one = np.full(n, -log_total)
    one[start[size == 1]] = log[size == 1]
    more = size > 1
    start, size, log = start[more], size[more], log[more]
    order = np.lexsort((size, left[start]))
    start, size, log = start[order], size[order], log[order]
    groups = np.flatnonzero(np.r_[True, (np.diff(left[start]) != 0) | (np.diff(size) != 0)][: len(start)])
    words: dict[int, list[tuple[int, int]]] = {}
    for a, b, k in zip(groups.tolist(), [*groups[1:].tolist(), len(start)], left[start[groups]].tolist()):
        words.setdefault(k, []).append((a, b))
    at = at[np.argsort(left[at], kind="stable")]
    bounds = np.searchsorted(left[at], np.arange(1, left[at[-1]] + 2)).tolist() if len(at) else [0]
    value = np.zeros(n + 1)
    for k, (a, b) in enumerate(zip(bounds, bounds[1:]), 1):
        here = at[a:b]
        value[here] = one[here] + (value[here + 1] if k > 1 else 0.0)
        for c, d in words.get(k, ()):
            here, length = start[c:d], int(size[c])
            new, best = log[c:d] + (value[here + length] if k > length else 0.0), value[here]
            better = new > best + 2e-9
            # Rounding can only matter if the sums are close.
            for i in np.flatnonzero(~better & (new > best - 2e-9)).tolist():
                better[i] = round(float(new[i]), 9) >= round(float(best[i]), 9)
            value[here[better]], out[here[better]] = new[better], length
    return out


def _one_by_one(runs: list[tuple[int, int]], start: np.ndarray, size: np.ndarray, log: np.ndarray, log_total: float, out: np.ndarray) -> None:
    """Fills ``out`` as ``_most_probable`` does, for runs so long that few positions could be settled together."""
    for lo, hi in runs:
        a, b = np.searchsorted(start, [lo, hi]).tolist()
        first = (np.searchsorted(start[a:b], np.arange(lo, hi + 1))).tolist()
        sizes, logs, value = size[a:b].tolist(), log[a:b].tolist(), [0.0] * (hi - lo + 1)
        for i in range(hi - lo - 1, -1, -1):
            best, length = value[i + 1] - log_total, 1
            for k in range(first[i], first[i + 1]):
                v = logs[k] + value[i + sizes[k]]
                if v > best + 2e-9 or (v > best - 2e-9 and round(v, 9) >= round(best, 9)):
                    best, length = v, sizes[k]
            value[i], out[lo + i] = best, length


def _walk(at: np.ndarray, end: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The positions reached by ``steps`` from each of ``at`` before its ``end``, in order."""
    reached = np.zeros(len(steps), bool)
    while len(at) > 100:
        reached[at] = True
        at = at + steps[at]
        inside = at < end
        at, end = at[inside], end[inside]
    # What is left of the longest runs is faster one by one.
    for a, b in zip(at.tolist(), end.tolist()):
        step, i = steps[a:b].tolist(), 0
        while i < b - a:
            reached[a + i] = True
            i += step[i]
    return np.flatnonzero(reached)


def _cut(texts: pa.Array, found: Sequence | None, entries: Entries, mode: str, log_total: float) -> pa.Array:
    """The tokens of each text. ``found`` has what earlier blocks of the dictionary found in it."""
    text, points, length, begins, stop = _joined(texts)
    start, size, word = entries.trie.find(points)
    freq = entries.freq[word]
    rules = [(a, n, entries.rule[w]) for a, n, w in zip(start.tolist(), size.tolist(), word.tolist(), strict=True) if w in entries.rule] if entries.rule else []
    if found is not None:
        more = [(begin + f["start"], f["size"], f["freq"], f["rule"]) for begin, row in zip(begins.tolist(), found, strict=True) for f in row]
        rules += [(a, n, list(r)) for a, n, _, r in more if r is not None]
        old = np.array([m[:3] for m in more], np.int64).reshape(-1, 3).T
        start, size, freq = np.r_[start, old[0]], np.r_[size, old[1]], np.r_[freq, old[2]]
        order = np.lexsort((size, start))
        start, size, freq = start[order], size[order], freq[order]

    # Forced splits: leftmost start first, then the longest phrase, without overlaps.
    forced, done = {}, 0
    for a, n, tokens in sorted(rules, key=lambda r: (r[0], -r[1])):
        if a >= done and a + n <= stop[a]:
            forced[a], done = (n, tokens), a + n
    if forced:
        phrases = np.array([*forced, len(stop)])
        stop = np.minimum(stop, phrases[np.searchsorted(phrases, np.arange(len(stop)))])
        for a, (n, _) in forced.items():
            stop[a : a + n] = 0
    # Frequency 0 marks a phrase that is no word, and a word can't cross its stop.
    good = (freq > 0) & (start + size <= stop[start])
    start, size, freq = start[good], size[good], freq[good]
    steps = _longest(start, size, len(stop)) if mode == "base" else _most_probable(stop, start, size, freq, log_total)
    first = np.cumsum(length) - length
    other = stop[first] == 0
    steps[first[other]] = length[other]
    for a, (n, _) in forced.items():
        steps[a] = n

    cuts = np.r_[_walk(first, first + length, steps), len(steps)]
    upto = np.searchsorted(cuts, np.r_[begins, len(steps)])
    if forced:
        tokens, last = [], 0
        bounds = cuts.tolist()
        many = np.ones(len(cuts), np.int64)
        for k in np.searchsorted(cuts, list(forced)).tolist():
            tokens += [text[a:b] for a, b in zip(bounds[last:k], bounds[last + 1 : k + 1])]
            tokens += forced[bounds[k]][1]
            many[k], last = len(forced[bounds[k]][1]), k + 1
        tokens += [text[a:b] for a, b in zip(bounds[last:-1], bounds[last + 1 :])]
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(many)][upto], pa.int32()), pa.array(tokens, pa.string()))
    # The tokens lie one after the other in the text, so only their bounds are new.
    width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
    bounds = np.r_[0, np.cumsum(width)][cuts].astype(np.int32)
    tokens = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(bounds), pa.py_buffer(text.encode()))
    return pa.ListArray.from_arrays(pa.array(upto, pa.int32()), tokens)


def _with_tokens(rows: DataFrame, shared, mode: str, total: float) -> DataFrame:
    """doc_id, tokens of ``rows`` (doc_id, chunks, found)."""
    log_total = math.log(total) if total > 0 else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            found = part.column("found")
            known = None if found.null_count == len(found) else found.to_pylist()
            tokens = _cut(part.column("chunks"), known, shared.value, mode, log_total)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens], ["doc_id", "tokens"])

    schema = T.StructType([rows.schema["doc_id"], T.StructField("tokens", T.ArrayType(T.StringType()))])
    return rows.mapInArrow(run, schema)


def _with_found(rows: DataFrame, shared) -> DataFrame:
    """``rows`` with what a block of the dictionary finds in each text added, with starts counted from its beginning."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            entries = shared.value
            _, points, _, begins, stop = _joined(part.column("chunks"))
            start, size, word = entries.trie.find(points)
            inside = start + size <= stop[start]
            start, size, word = start[inside], size[inside], word[inside]
            first = np.searchsorted(start, begins)
            start = start - np.repeat(begins, np.diff(np.r_[first, len(start)]))
            rules = pa.array([entries.rule.get(w) for w in word.tolist()] if entries.rule else [None] * len(word), pa.list_(pa.string()))
            fields = [pa.array(start, pa.int32()), pa.array(size, pa.int32()), pa.array(entries.freq[word], pa.int64()), rules]
            found = pa.StructArray.from_arrays(fields, ["start", "size", "freq", "rule"])
            more = pa.ListArray.from_arrays(pa.array(np.r_[first, len(start)], pa.int32()), found)
            yield pa.RecordBatch.from_arrays([*part.columns, more], [*part.schema.names, "more"])

    schema = T.StructType([*rows.schema.fields, T.StructField("more", rows.schema["found"].dataType)])
    found = F.concat(F.coalesce("found", F.array().cast(FOUND)), "more")
    return rows.mapInArrow(run, schema).select("doc_id", "chunks", found.alias("found"))


def token_lists(
    docs: DataFrame,
    dictionary: DataFrame,
    mode: str = "base",
    rules: DataFrame | None = None,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """doc_id, tokens: the tokens of each document in order; they concatenate to the normalized text.

    ``dictionary`` has word and freq, each word once. ``mode`` is 'base' (longest match) or 'precise'
    (most probable path with probabilities freq / sum of freq). ``rules`` (phrase,
    parts, line_no) are forced splits applied before either walk; a token from one is
    followed by a tab and the rule's tag for it.
    """
    if mode not in MODES:
        raise ValueError(f"unknown segmentation mode {mode!r}; expected one of {MODES}")
    total = 0.0
    if mode == "precise":
        total = float(dictionary.agg(F.sum("freq").alias("s")).first()["s"] or 0.0)
    entries = han_words(dictionary).select("word", F.greatest("freq", F.lit(1)).cast("bigint").alias("freq"))
    if rules is None:
        entries = entries.withColumn("rule", F.lit(None).cast("array<string>"))
    else:
        # When two rules share a phrase, the later line wins.
        phrases = rules.groupBy(F.col("phrase").alias("word")).agg(F.max_by("parts", "line_no").alias("parts")).select(
            "word", F.transform("parts", lambda p: F.concat_ws("\t", p["word"], p["tag"])).alias("rule")
        )
        entries = entries.join(han_words(phrases), "word", "full").select("word", F.coalesce("freq", F.lit(0)).alias("freq"), "rule")
    rows = docs.select(
        F.col(key).alias("doc_id"),
        F.regexp_extract_all(F.coalesce(normalize_for_segmentation(text), F.lit("")), F.lit(CHUNK_PATTERN), 0).alias("chunks"),
        F.lit(None).cast(FOUND).alias("found"),
    )
    share = docs.sparkSession.sparkContext.broadcast
    held = None
    for block in _blocks(entries):
        if held is not None:
            rows = cut_lineage(_with_found(rows, share(held)))
        held = block
    return _with_tokens(rows, share(held), mode, total)


def segment(
    docs: DataFrame,
    dictionary: DataFrame,
    mode: str = "base",
    rules: DataFrame | None = None,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """doc_id, pos, word, kind: the tokens of ``token_lists``, one row each.

    With ``rules`` there is also ``rule_tag``, the tag that a forced split gives to its token, else null.
    """
    tokens = token_lists(docs, dictionary, mode, rules, text, key).select("doc_id", F.posexplode("tokens").alias("pos", "word"))
    if rules is not None:
        fields = F.split("word", "\t")
        tokens = tokens.select("doc_id", "pos", F.get(fields, 0).alias("word"), F.get(fields, 1).alias("rule_tag"))
    return tokens.withColumn("kind", token_kind("word"))


def token_kind(c: str):
    """'han', 'num' (digit run), 'en' (other letters) or 'w' (one symbol) from a token's first character."""
    w = F.col(c)
    return (
        F.when(w.rlike(f"^[{HAN_CHAR_CLASS}]"), "han")
        .when(w.rlike("^[0-9\\x{FF10}-\\x{FF19}]"), "num")
        .when(w.rlike("^\\p{L}"), "en")
        .otherwise("w")
    )


def token_tags(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """doc_id, pos, word, tag: the dictionary tag of a token, else one from its kind.

    'm' for a digit run, 'en' for other letters, 'w' for a symbol, 'x' for a Han
    character that is not a dictionary word. The tag that a forced split gives goes
    before all of these. Words and tags are trimmed of characters up to U+0020; tokens
    that trim to nothing are dropped.
    """
    tags = dictionary.select("word", java_trim("tag").alias("dtag"))
    joined = tokens.join(tags, "word", "left")
    fallback = (
        F.when(F.col("kind") == "num", "m")
        .when(F.col("kind") == "en", "en")
        .when(F.col("kind") == "w", "w")
        .otherwise("x")
    )
    tag = F.when(F.coalesce(F.col("dtag"), F.lit("")) != "", F.col("dtag")).otherwise(fallback)
    if "rule_tag" in tokens.columns:
        tag = F.coalesce(java_trim("rule_tag"), tag)
    out = joined.select("doc_id", "pos", java_trim("word").alias("word"), tag.alias("tag"))
    return out.where(F.col("word") != "")
