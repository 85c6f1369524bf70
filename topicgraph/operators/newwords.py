"""New-word discovery: cohesive, freely combining Han strings absent from a dictionary.

For each group (an article, a day, or the whole corpus):

* candidates are the strings of 2 to 4 characters inside Han runs of the normalized text;
* ``count`` is the number of occurrences, overlaps included; ``p(x) = count / H`` with
  ``H`` the group's Han characters;
* cohesion is the lowest ``ln(p(s) / (p(a) p(b)))`` over the binary splits ``s = ab``
  (pointwise mutual information, Church and Hanks 1990);
* freedom is the lower of the left and right neighbour entropies (Jin and Tanaka-Ishii
  2006); each run edge is its own distinct neighbour, so with ``n`` occurrences and
  ``n_c`` per real neighbour character the entropy is ``ln n - sum(n_c ln n_c) / n``;
* score = cohesion x freedom; scores above 0 are kept, best first.

A text is turned into windows: for each Han character the one before it and the four after it, in
two numbers. All strings that begin there, and both of their neighbours, can be read off the window, so a
character moves once, however many strings it is in. Windows that begin with the same two characters meet in one
task, and equal ones are added up before they move.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicgraph.functions.text import strip_whitespace
from topicgraph.operators.ranking import top_per_group
from topicgraph.session import cut_lineage

MAX_GRAM = 4
#: A Han character takes 15 bits, counted from 1; 0 stands for a run edge. A string is filled up with zeros behind.
BITS, LOW, BEFORE_HAN = 15, (1 << 15) - 1, 0x4DFF
#: Marks an entry that counts a single character.
SINGLE = -1
#: Windows are dealt into so many parts; a task adds up one or more whole parts at a time.
PARTS = 1024
#: Characters or windows that are handled at a time.
BATCH = 1_000_000
#: Windows whose strings are followed over all groups at a time.
SLICE = 250_000
COUNTS = "group bigint, gram bigint, size int, cnt bigint, freedom double"


def _first(n: int) -> int:
    """Selects the first ``n`` characters of a string."""
    return ((1 << BITS * n) - 1) << BITS * (MAX_GRAM - n)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, str, np.ndarray]]:
    """Rows with about BATCH characters together, or one row that has more, with their joined texts and the length of each."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        length = np.array([len(t) for t in texts], np.int64)
        part = (np.cumsum(length) - length) // BATCH
        for k in np.unique(part):
            a, b = np.searchsorted(part, [k, k + 1]).tolist()
            yield batch.slice(a, b - a), "".join(texts[a:b]), length[a:b]


def _windows(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, gram, sides) of every Han character: it and the next three, and the characters after and before those."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) - BEFORE_HAN
    codes = np.zeros(len(points) + MAX_GRAM + 2, np.int64)
    codes[1 : len(points) + 1] = np.where((points > 0) & (points <= 0x9FFF - BEFORE_HAN), points, 0)
    at = np.flatnonzero(codes)
    last = gram = codes[at]
    for k in range(1, MAX_GRAM):
        last = np.where(last > 0, codes[at + k], 0)
        gram = gram << BITS | last
    return at - 1, gram, np.where(last > 0, codes[at + MAX_GRAM], 0) << BITS | codes[at - 1]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = False
    for x in columns:
        new[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(new)


def _stable(numbers: np.ndarray) -> np.ndarray:
    """The order of ``numbers`` of 0 or more, ties as they are; numbers of 16 bits are sorted in a few passes."""
    return np.argsort(numbers.astype(np.uint16) if numbers.max(initial=0) < 1 << 16 else numbers, kind="stable")


def _add_up(group: np.ndarray, gram: np.ndarray, sides: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each distinct entry once, in order, with the sum of its ``times``."""
    # Sorting single numbers is several times faster than lexsort.
    order = np.argsort(gram)
    number = np.zeros(len(gram), np.int64)
    number[_starts(gram[order])] = 1
    order = order[np.argsort(np.cumsum(number) << 2 * BITS + 1 | sides[order].astype(np.int64) + 1)]
    if len(group) and group.min() < group.max():
        order = order[_stable(np.unique(group, return_inverse=True)[1][order])]
    group, gram, sides, times = group[order], gram[order], sides[order], times[order]
    new = _starts(group, gram, sides)
    return group[new], gram[new], sides[new], np.add.reduceat(times, new) if len(new) else times


def _logs(numbers: np.ndarray) -> np.ndarray:
    """Natural logarithms of counts, of which few are distinct."""
    some, at = np.unique(numbers, return_inverse=True)
    return np.array([math.log(x) for x in some.tolist()], float)[at]


def _entropy(gram: np.ndarray, side: np.ndarray, times: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The neighbour entropy of each string; ``gram`` numbers them from 0, and the rows are sorted by it and ``side``."""
    new = _starts(gram, side)
    many = np.add.reduceat(times, new) if len(new) else times
    weight = np.where(side[new] > 0, many * _logs(many), 0.0)
    return _logs(total) - np.bincount(gram[new], weight, len(total)) / total


def count_grams(group: np.ndarray, gram: np.ndarray, sides: np.ndarray, times: np.ndarray, least: int) -> dict[str, np.ndarray]:
    """group, gram, size, cnt, freedom of all strings of 2 or more characters with ``least`` occurrences in the entries' windows."""
    group, gram, sides, times = _add_up(group, gram, sides, times)
    found = []
    for n in range(2, MAX_GRAM + 1):
        inside = (gram >> BITS * (MAX_GRAM - n) & LOW) > 0
        group, gram, sides, times = group[inside], gram[inside], sides[inside], times[inside]
        text = gram & _first(n)
        new = _starts(group, text)
        total = np.add.reduceat(times, new) if len(new) else times
        # A longer string is at most as frequent as its beginning, so rare ones are done with.
        many = total >= least
        kept = np.repeat(many, np.diff(np.r_[new, len(gram)]))
        new, total = new[many], total[many]
        found.append((group[new], text[new], np.full(len(new), n, np.int32), total))
        group, gram, sides, times, text = group[kept], gram[kept], sides[kept], times[kept], text[kept]
        number = np.zeros(len(gram), np.int64)
        number[_starts(group, text)] = 1
        number = np.cumsum(number) - 1
        right = sides >> BITS if n == MAX_GRAM else gram >> BITS * (MAX_GRAM - n - 1) & LOW
        before = number << BITS | sides & LOW
        order = np.argsort(before)
        before = before[order]
        free = np.minimum(_entropy(number, right, times, total), _entropy(before >> BITS, before & LOW, times[order], total))
        found[-1] += (free,)
    return dict(zip(("group", "gram", "size", "cnt", "freedom"), map(np.concatenate, zip(*found, strict=True)), strict=True))


def _batch(columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    whole = pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], list(columns))
    for at in range(0, whole.num_rows, 100_000):
        yield whole.slice(at, 100_000)


def _normalized(text: str) -> Column:
    """The text without white space and with a line end, which keeps the runs of different rows apart."""
    return F.concat(strip_whitespace(text), F.lit("\n")).alias("text")


def window_counts(docs: DataFrame, group: Column, text: str = "text") -> DataFrame:
    """part, group, gram, sides, times: the windows and single characters of each ``group`` (a number), counted, as lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text, length in _slices(batches):
            at, gram, sides = _windows(text)
            group = np.repeat(part.column("group").to_numpy(), length)[at]
            single = gram & _first(1)
            one = np.ones(len(gram), np.int64)
            entries = [_add_up(group, gram, sides, one), _add_up(group, single, np.full(len(single), SINGLE), one)]
            group, gram, sides, times = map(np.concatenate, zip(*entries, strict=True))
            spread = (gram & _first(2)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            part = (spread >> np.uint64(54)).astype(np.int64) % PARTS
            order = _stable(part)
            some, start = np.unique(part[order], return_index=True)
            upto = pa.array(np.r_[start, len(order)], pa.int32())
            lists = [pa.ListArray.from_arrays(upto, pa.array(x[order], t)) for x, t in ((group, pa.int64()), (gram, pa.int64()), (sides, pa.int32()), (times, pa.int32()))]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *lists], ["part", "group", "gram", "sides", "times"])

    rows = docs.where(F.col(text).isNotNull()).select(group.cast("bigint").alias("group"), _normalized(text))
    return rows.mapInArrow(run, "part int, group array<bigint>, gram array<bigint>, sides array<int>, times array<int>")


def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """group, gram, sides, times of one or more whole parts at a time, from rows sorted by part."""
    held, size, last, most = [], 0, None, 4 * BATCH
    for batch in batches:
        parts = batch.column("part").to_numpy()
        for k, part in enumerate(parts.tolist()):
            if part != last and size >= BATCH:
                yield [np.concatenate(x) for x in zip(*held, strict=True)]
                held, size, most = [], 0, 4 * BATCH
            row = batch.slice(k, 1)
            held.append([row.column(c).flatten().to_numpy().astype(t) for c, t in (("group", np.int64), ("gram", np.int64), ("sides", np.int32), ("times", np.int64))])
            size, last = size + len(held[-1][0]), part
            if size >= most:
                held = [list(_add_up(*(np.concatenate(x) for x in zip(*held, strict=True))))]
                size = len(held[0][0])
                most = max(4 * BATCH, 2 * size)
    if held:
        yield [np.concatenate(x) for x in zip(*held, strict=True)]


def _counted(group: np.ndarray, gram: np.ndarray, sides: np.ndarray, times: np.ndarray, least: int) -> Iterator[pa.RecordBatch]:
    single = sides == SINGLE
    alone, letters, _, total = _add_up(group[single], gram[single], sides[single], times[single])
    n = len(alone)
    yield from _batch({"group": alone, "gram": letters, "size": np.ones(n, np.int32), "cnt": total, "freedom": np.zeros(n)})
    yield from _batch(count_grams(group[~single], gram[~single], sides[~single], times[~single], least))


def _by_part(windows: DataFrame) -> DataFrame:
    partitions = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return windows.repartition(partitions, "part").sortWithinPartitions("part")


def gram_counts(windows: DataFrame, min_count: int) -> DataFrame:
    """group, gram, size, cnt, freedom of single characters and of strings with ``min_count`` occurrences in a group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in whole_parts(batches):
            yield from _counted(*entries, min_count)

    return _by_part(windows).mapInArrow(run, COUNTS)


def _entropies_upto(key: np.ndarray, step: np.ndarray, times: np.ndarray, total: np.ndarray) -> np.ndarray:
    """As ``_entropy``, after each step. ``key`` has the number of a string and, in its last BITS, a neighbour."""
    cells, cell = np.unique(key, return_inverse=True)
    gram, known = cells >> BITS, (cells & LOW) > 0
    many, weight, out = np.zeros(len(cells), np.int64), np.zeros(len(cells)), np.empty(total.shape)
    order = np.argsort(step, kind="stable")
    bounds = np.searchsorted(step[order], np.arange(total.shape[1] + 1))
    total = np.maximum(total, 1)
    logs = _logs(total.ravel()).reshape(total.shape)
    for k in range(total.shape[1]):
        new = order[bounds[k] : bounds[k + 1]]
        np.add.at(many, cell[new], times[new])
        # Only neighbours seen in this step change what they add to the entropy.
        changed = cell[new][known[cell[new]]]
        weight[changed] = many[changed] * _logs(many[changed])
        out[:, k] = logs[:, k] - np.bincount(gram, weight, len(total)) / total[:, k]
    return out


def _sums_upto(number: np.ndarray, step: np.ndarray, times: np.ndarray, steps: int) -> np.ndarray:
    """For each number from 0 (a row) the sum of its ``times`` up to each step (a column)."""
    rows = int(number.max(initial=-1)) + 1
    return np.bincount(number * steps + step, times, rows * steps).astype(np.int64).reshape(rows, steps).cumsum(axis=1)


def _lists(gram: np.ndarray, size: int, counts: np.ndarray, freedom: np.ndarray | None) -> pa.RecordBatch:
    """Rows of ``counts_upto``; ``freedom`` is null where it is always 0."""
    rows, steps = counts.shape
    upto = pa.array(np.arange(rows + 1) * steps, pa.int32())
    if freedom is None:
        free = pa.nulls(rows, pa.list_(pa.float64()))
    else:
        free = pa.ListArray.from_arrays(upto, pa.array(freedom.ravel()), mask=pa.array(~freedom.any(axis=1)))
    columns = [pa.array(gram), pa.array(np.full(rows, size, np.int32)), pa.ListArray.from_arrays(upto, pa.array(counts.ravel())), free]
    return pa.RecordBatch.from_arrays(columns, ["gram", "size", "cnt", "freedom"])


def _grams_upto(step: np.ndarray, gram: np.ndarray, sides: np.ndarray, times: np.ndarray, steps: int, least: int) -> Iterator[pa.RecordBatch]:
    """The strings of windows sorted by ``gram``, with their counts and freedom after each step."""
    for n in range(2, MAX_GRAM + 1):
        inside = (gram >> BITS * (MAX_GRAM - n) & LOW) > 0
        step, gram, sides, times = step[inside], gram[inside], sides[inside], times[inside]
        text = gram & _first(n)
        new = _starts(text)
        many = (np.add.reduceat(times, new) if len(new) else times) >= least
        kept = np.repeat(many, np.diff(np.r_[new, len(gram)]))
        step, gram, sides, times = step[kept], gram[kept], sides[kept], times[kept]
        if not len(gram):
            return
        number = np.repeat(np.arange(int(many.sum())), np.diff(np.r_[new, len(kept)])[many])
        total = _sums_upto(number, step, times, steps)
        right = sides >> BITS if n == MAX_GRAM else gram >> BITS * (MAX_GRAM - n - 1) & LOW
        free = np.minimum(*(_entropies_upto(number << BITS | side, step, times, total) for side in (right, sides & LOW)))
        yield _lists(text[new[many]], n, total, np.where(total >= least, free, 0.0))


def counts_upto(windows: DataFrame, groups: Sequence[int], min_count: int) -> DataFrame:
    """gram, size, cnt, freedom as in ``gram_counts``, the last two as lists: for each of ``groups``, which ascend, over all windows of groups up to it.

    ``freedom`` is 0 where a string has not yet occurred ``min_count`` times.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, gram, sides, times in whole_parts(batches):
            step = np.searchsorted(groups, group)
            order = np.argsort(gram, kind="stable")
            order = order[step[order] < len(groups)]
            step, gram, sides, times = step[order], gram[order], sides[order], times[order]
            single = sides == SINGLE
            letters, number = np.unique(gram[single], return_inverse=True)
            yield _lists(letters, 1, _sums_upto(number, step[single], times[single], len(groups)), None)
            step, gram, sides, times = (x[~single] for x in (step, gram, sides, times))
            # Strings that share their first two characters stay together.
            starts = _starts(gram & _first(2))
            cuts = starts[_starts(starts // SLICE)]
            for a, b in zip(cuts, np.r_[cuts[1:], len(gram)]):
                yield from _grams_upto(step[a:b], gram[a:b], sides[a:b], times[a:b], len(groups), min_count)

    return _by_part(windows).mapInArrow(run, "gram bigint, size int, cnt array<bigint>, freedom array<double>")


def best_upto(counts: DataFrame, groups: Sequence[int], dictionary: DataFrame, top: int) -> DataFrame:
    """group, word, score, count of at least the ``top`` best strings of each group that ``dictionary`` lacks, from ``counts_upto``.

    A string moves once with all its counts, not once for each group.
    """
    size, gram = F.col("size"), F.col("gram")
    cands = counts.where(F.col("freedom").isNotNull()).withColumn("word", _spelled(gram, size)).join(dictionary.select("word"), "word", "left_anti")
    parts = counts.where(size < MAX_GRAM)
    ca = parts.select(gram.alias("a"), F.col("cnt").alias("ca"))
    cb = parts.select(gram.alias("b"), F.col("cnt").alias("cb"))
    cuts = cands.select("gram", F.explode(_cuts(gram, size)).alias("cut")).select("gram", "cut.*").join(ca, "a").join(cb, "b")
    products = cuts.groupBy("gram").agg(F.collect_list(F.zip_with("ca", "cb", lambda x, y: x * y)).alias("products"))
    letters = counts.where(size == 1).select(F.posexplode("cnt").alias("k", "n")).groupBy("k").agg(F.sum("n").alias("n"))
    han = np.zeros(len(groups), np.int64)
    for r in letters.collect():  # one row per group
        han[r["k"]] = r["n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            count, freedom = (batch.column(c).flatten().to_numpy().reshape(-1, len(groups)) for c in ("cnt", "freedom"))
            products = batch.column("products")
            first = np.r_[0, np.cumsum(pc.list_value_length(products).to_numpy())[:-1]]
            # The cut with the largest product has the lowest ratio.
            most = np.maximum.reduceat(products.flatten().flatten().to_numpy().reshape(-1, len(groups)), first)
            ratio = count * han / np.maximum(most, 1)
            score = np.where(freedom != 0, np.log(np.maximum(ratio, 1e-300)) * freedom, 0.0)
            for k, group in enumerate(groups):
                good = np.flatnonzero(score[:, k] > 0)
                if len(good) > top:
                    # Ties stay, also those that rounding may hide.
                    good = good[score[good, k] >= np.partition(score[good, k], -top)[-top] * (1 - 1e-9)]
                columns = [pa.array(np.full(len(good), group, np.int64)), batch.column("word").take(pa.array(good))]
                columns += [pa.array(x[good, k]) for x in (ratio, freedom, count)]
                yield pa.RecordBatch.from_arrays(columns, ["group", "word", "ratio", "freedom", "count"])

    found = cands.join(products, "gram").select("word", "cnt", "freedom", "products")
    found = found.mapInArrow(run, "group bigint, word string, ratio double, freedom double, count bigint")
    return found.select("group", "word", (F.log("ratio") * F.col("freedom")).alias("score"), "count").where(F.col("score") > 0)


def _cuts(gram: Column, size: Column) -> Column:
    """All ways to cut a string in two, as a list of (a, b)."""
    cuts = F.array(*(
        F.when(size > k, F.struct(gram.bitwiseAND(F.lit(_first(k))).alias("a"), F.shiftleft(gram, BITS * k).bitwiseAND(F.lit(_first(MAX_GRAM))).alias("b")))
        for k in range(1, MAX_GRAM)
    ))
    return F.filter(cuts, lambda c: c.isNotNull())


def _spelled(gram: Column, size: Column) -> Column:
    """The text of a string's number."""
    letters = [F.when(size > k, F.hex(F.shiftright(gram, BITS * (MAX_GRAM - 1 - k)).bitwiseAND(F.lit(LOW)) + BEFORE_HAN)) for k in range(MAX_GRAM)]
    return F.decode(F.unhex(F.concat_ws("", *letters)), "UTF-16BE")


def score_counts(counts: DataFrame) -> DataFrame:
    """group, word, score, count of every string with a score above 0, from ``gram_counts``."""
    size, gram = F.col("size"), F.col("gram")
    cands = counts.where((size > 1) & (F.col("freedom") != 0))
    splits = cands.select("*", F.explode(_cuts(gram, size)).alias("cut")).select("*", "cut.*").drop("cut")
    parts = counts.where(size < MAX_GRAM)
    ca = parts.select("group", F.col("gram").alias("a"), F.col("cnt").alias("ca"))
    cb = parts.select("group", F.col("gram").alias("b"), F.col("cnt").alias("cb"))
    han = cut_lineage(counts.where(size == 1).groupBy("group").agg(F.sum("cnt").alias("H")))
    joined = splits.join(ca, ["group", "a"]).join(cb, ["group", "b"]).join(han, "group")
    joined = joined.withColumn("ratio", F.col("cnt") * F.col("H") / (F.col("ca") * F.col("cb")))
    scored = joined.groupBy("group", "gram", "size", "cnt", "freedom").agg(F.min("ratio").alias("ratio"))
    scored = scored.select("group", _spelled(gram, size).alias("word"), (F.log("ratio") * F.col("freedom")).alias("score"), F.col("cnt").alias("count"))
    return scored.where(F.col("score") > 0)


def _find(key: tuple[np.ndarray, np.ndarray], wanted: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The places of the ``wanted`` pairs (row, string) in ``key``, which has them all."""
    texts = np.unique(key[1])
    numbers = key[0] << 32 | np.searchsorted(texts, key[1])
    order = np.argsort(numbers)
    return order[np.searchsorted(numbers[order], wanted[0] << 32 | np.searchsorted(texts, wanted[1]))]


def row_scores(docs: DataFrame, keys: Sequence[str], min_count: int, text: str) -> DataFrame:
    """keys..., word, score, count with each row as its own group, which needs nothing from other tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, joined, length in _slices(batches):
            at, gram, sides = _windows(joined)
            row = np.repeat(np.arange(len(length)), length)[at]
            han = np.bincount(row, minlength=len(length))
            one = np.ones(len(row), np.int64)
            alone, letters, _, many = _add_up(row, gram & _first(1), np.zeros(len(row), np.int64), one)
            found = count_grams(row, gram, sides, one, min_count)
            key = np.r_[alone, found["group"]], np.r_[letters, found["gram"]]
            total = np.r_[many, found["cnt"]]
            some = found["freedom"] != 0
            row, gram, size, count, freedom = (found[c][some] for c in ("group", "gram", "size", "cnt", "freedom"))
            ratio = np.full(len(row), np.inf)
            for k in range(1, MAX_GRAM):
                cut = np.flatnonzero(size > k)
                a, b = gram[cut] & _first(k), gram[cut] << BITS * k & _first(MAX_GRAM)
                parts = total[_find(key, (row[cut], a))] * total[_find(key, (row[cut], b))]
                ratio[cut] = np.minimum(ratio[cut], count[cut] * han[row[cut]] / parts)
            score = np.log(ratio) * freedom
            best = np.flatnonzero(score > 0)
            codes = gram[best, None] >> np.arange(MAX_GRAM - 1, -1, -1) * BITS & LOW
            words = np.where(codes > 0, codes + BEFORE_HAN, 0).astype(np.uint32).view(f"<U{MAX_GRAM}").ravel()
            rows = pa.array(row[best])
            columns = [part.column(c).take(rows) for c in keys] + [pa.array(words.tolist(), pa.string()), pa.array(score[best]), pa.array(count[best])]
            yield pa.RecordBatch.from_arrays(columns, [*keys, "word", "score", "count"])

    rows = docs.where(F.col(text).isNotNull()).select(*keys, _normalized(text))
    schema = rows.select(*keys, F.lit("").alias("word"), F.lit(0.0).alias("score"), F.lit(0).cast("bigint").alias("count")).schema
    return rows.mapInArrow(run, schema)


def new_word_scores(
    docs: DataFrame,
    dictionary: DataFrame,
    keys: Sequence[str] = (),
    min_count: int = 5,
    text: str = "text",
    unique: bool = False,
) -> DataFrame:
    """keys..., word, score, count for every candidate with a score above 0.

    ``docs`` holds the group ``keys`` and ``text``; one row is one document of its
    group. Candidates are 2 to 4 Han characters, seen at least ``min_count`` times in
    the group and not words of ``dictionary``. If no two rows have the same keys, ``unique`` saves moving the text.
    """
    keys = list(keys)
    if unique:
        found = row_scores(docs, keys, min_count, text)
    elif keys:
        groups = cut_lineage(docs.select(*keys).distinct().withColumn("group", F.monotonically_increasing_id()))
        counts = gram_counts(window_counts(docs.join(groups, keys), F.col("group"), text), min_count)
        found = score_counts(cut_lineage(counts)).join(groups, "group").select(*keys, "word", "score", "count")
    else:
        found = score_counts(cut_lineage(gram_counts(window_counts(docs, F.lit(0), text), min_count))).drop("group")
    return found.join(dictionary.select("word"), "word", "left_anti").select(*keys, "word", "score", "count")


def top_new_words(scores: DataFrame, keys: Sequence[str], top: int) -> DataFrame:
    """The ``top`` best candidates per group: score descending, then word ascending.

    Without group keys this is a distributed top-k (``TakeOrderedAndProject``),
    not a window over one partition.
    """
    best_first = [F.desc("score"), F.asc("word")]
    if not keys:
        return scores.orderBy(*best_first).limit(top)
    ranked = top_per_group(scores, list(keys), best_first, top)
    return ranked.drop("rank")


def new_words(
    docs: DataFrame,
    dictionary: DataFrame,
    keys: Sequence[str] = (),
    top: int = 10,
    min_count: int = 5,
    text: str = "text",
    unique: bool = False,
) -> DataFrame:
    """keys..., word, score, count: the best new words of each group."""
    return top_new_words(new_word_scores(docs, dictionary, keys, min_count, text, unique), keys, top)


def without_known(words: DataFrame, known: DataFrame) -> DataFrame:
    """Drop blank words (only whitespace or U+3000) and words equal to a known word."""
    blank = F.regexp_replace(F.col("word"), "[ \\t\\n\\x0B\\f\\r\\u3000]", "") == ""
    return words.where(~blank).join(known.select("word"), "word", "left_anti")
