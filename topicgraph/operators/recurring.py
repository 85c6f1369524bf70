"""Terms of any length that recur in a corpus, by sorting its suffixes.

A term is a string of two or more characters inside a Han run. It is kept if it is frequent and
complete: every string that is one character longer and contains it occurs less often.

* Every place of a run gives the piece of text that begins there, up to ``width`` characters. Equal
  pieces are added up, and the distinct ones are sorted over all tasks, so strings that begin
  alike stand next to each other, and a term is a stretch of neighbours that share its characters.
* Each batch of sorted pieces is cut into such stretches for one length after the other. Only those
  at the edges of a batch can go on in another one; they are returned with what the batch knows of them,
  and a last aggregation adds them up. So no task has to see all places of a common term.
* Whether a term is complete follows from the least and the greatest character before it and after it.
* A term as long as the pieces may go on. Then a further round takes longer pieces, but only those that begin with
  such a term, and only if more than one character stands before it: else no longer term is complete either.

The documents of a term are counted along the way. Each piece knows how many characters it shares with
the piece sorted before it in its own document; among a document's pieces that begin with a term,
exactly one shares fewer characters than the term has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicgraph.functions.text import HAN_CHAR_CLASS, strip_whitespace
from topicgraph.session import cut_lineage

WIDTH, GROWTH = 16, 4
#: Characters of text that a task works on at a time; a longer document is taken whole.
SLICE_CHARS = 1_000_000
PIECE_SCHEMA = "piece string, own int, before int"
STRETCH_SCHEMA = "word string, count bigint, docs bigint, b_min int, b_max int, a_min int, a_max int"


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``SLICE_CHARS`` characters."""
    part = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False)) // SLICE_CHARS
    ends = np.r_[np.flatnonzero(np.diff(part)) + 1, len(texts)]
    for start, end in zip(np.r_[0, ends[:-1]], ends, strict=True):
        if end > start:
            yield texts.slice(start, end - start)


def _shared(keys: list[np.ndarray]) -> np.ndarray:
    """How many leading characters each row shares with the one before; a key holds four characters."""
    same, shared = np.ones(len(keys[0]) - 1, bool), np.zeros(len(keys[0]) - 1, np.int32)
    for key in keys:
        differ = key[1:] ^ key[:-1]
        shared += same * sum((differ < np.uint64(1 << bits)).astype(np.int32) for bits in (48, 32, 16)) + (same & (differ == 0))
        same &= differ == 0
    return np.r_[np.int32(0), shared]


def _pieces(low: int, width: int):
    """mapInArrow function: the pieces of ``low`` to ``width`` characters of documents of Han runs between spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (part for batch in batches for part in _slices(batch.column(0))):
            docs = texts.to_pylist()
            codes = np.frombuffer((" " + " ".join(docs) + " ").encode("utf-16-le"), np.uint16)
            codes = np.where(codes == ord(" "), 0, codes).astype(np.uint16)
            gaps = np.flatnonzero(codes == 0)
            room = np.repeat(gaps[1:], np.diff(gaps)) - np.arange(len(codes) - 1)
            at = np.flatnonzero((room >= low) & (codes[:-1] > 0))
            if not len(at):
                continue
            size = np.minimum(room[at], width)
            doc = np.repeat(np.arange(len(docs)), [len(d) + 1 for d in docs])[at - 1]
            padded = np.r_[codes, np.zeros(width, np.uint16)].astype(np.uint64)
            keys = []
            for k in range(0, min(width, int(size.max())), 4):
                four = (np.where(k + j < size, padded[at + k + j], np.uint64(0)) << np.uint64(48 - 16 * j) for j in range(4))
                keys.append(reduce(np.bitwise_or, four))
            order = np.lexsort((*keys[::-1], doc))
            at, size, doc = at[order], size[order], doc[order]
            own = np.minimum(_shared([key[order] for key in keys]), size)
            own[np.r_[True, doc[1:] != doc[:-1]]] = 0
            # A Han character has three bytes in UTF-8.
            raw = np.stack([0xE0 | codes >> 12, 0x80 | codes >> 6 & 63, 0x80 | codes & 63], axis=1).astype(np.uint8)
            ends = np.cumsum(size)
            places = np.arange(ends[-1]) + np.repeat(at - ends + size, size)
            offsets = (3 * np.r_[0, ends]).astype(np.int32)
            pieces = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(raw[places].tobytes()))
            yield from pa.table(
                {"piece": pieces, "own": own.astype(np.int32), "before": codes[at - 1].astype(np.int32)}
            ).to_batches(max_chunksize=100_000)

    return run


def _stretches(low: int, width: int, least: int):
    """mapInArrow function: the terms of ``low`` to ``width`` characters in each batch of sorted pieces.

    Terms inside a batch are final and only returned if they are frequent and complete. Those that the batch's
    first or last piece begins with are always returned, as far as the batch has them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            pieces = batch.column("piece")
            own, n, b_min, b_max = (batch.column(c).to_numpy() for c in ("own", "n", "b_min", "b_max"))
            size = pc.utf8_length(pieces).to_numpy().astype(np.int64)
            codes = np.frombuffer(("".join(pieces.to_pylist()) + " ").encode("utf-16-le"), np.uint16).astype(np.int32)
            start = np.cumsum(size) - size
            rows, group = np.arange(len(size)), np.zeros(len(size), np.int64)
            for length in range(1, width + 1):
                long = size[rows] >= length
                rows, group = rows[long], group[long]
                if not len(rows):
                    break
                last = codes[start[rows] + length - 1]
                new = np.r_[True, (group[1:] != group[:-1]) | (last[1:] != last[:-1])]
                first, group = np.flatnonzero(new), np.cumsum(new) - 1
                after = np.where(size[rows] > length, codes[start[rows] + np.minimum(length, size[rows])], 0)
                count = np.add.reduceat(n[rows], first)
                docs = np.add.reduceat(n[rows] * (own[rows] < length), first)
                low_b, high_b = np.minimum.reduceat(b_min[rows], first), np.maximum.reduceat(b_max[rows], first)
                low_a, high_a = np.minimum.reduceat(after, first), np.maximum.reduceat(after, first)
                edge = np.zeros(len(first), bool)
                edge[group[(rows == 0) | (rows == len(size) - 1)]] = True
                good = edge | ((count >= least) & ((low_b == 0) | (low_b != high_b)))
                if length >= low:
                    out = good & (edge | (low_a == 0) | (low_a != high_a))
                    words = pc.utf8_slice_codeunits(pieces.take(pa.array(rows[first[out]])), 0, length)
                    numbers = [x[out] for x in (count, docs, low_b, high_b, low_a, high_a)]
                    kinds = [pa.int64()] * 2 + [pa.int32()] * 4
                    yield pa.RecordBatch.from_arrays(
                        [words, *(pa.array(x, t) for x, t in zip(numbers, kinds, strict=True))],
                        ["word", "count", "docs", "b_min", "b_max", "a_min", "a_max"],
                    )
                rows, group = rows[good[group]], group[good[group]]

    return run


def _several(side: str) -> Column:
    """Not the same character at all places; 0 stands for the edge of a run, where there is none."""
    return (F.col(f"{side}_min") == 0) | (F.col(f"{side}_min") != F.col(f"{side}_max"))


def recurring_terms(docs: DataFrame, dictionary: DataFrame, least: int = 5, width: int = WIDTH, text: str = "text") -> DataFrame:
    """word, count, docs: the complete terms that occur ``least`` times or more and are no words of ``dictionary``.

    ``count`` has all places, overlapping ones too, and ``docs`` the rows of ``docs`` that have the term. Null texts have
    none. ``width`` is how many characters of each place the first round sorts; it does not change the result.
    """
    runs = docs.where(F.col(text).isNotNull()).select(
        F.regexp_replace(strip_whitespace(text), f"[^{HAN_CHAR_CLASS}]+", " ").alias("runs")
    )
    low, going_on, found = 2, None, []
    while True:
        pieces = runs.mapInArrow(_pieces(low, width), PIECE_SCHEMA)
        if going_on is not None:
            pieces = pieces.withColumn("word", F.substring("piece", 1, low)).join(going_on, "word", "left_semi")
        distinct = pieces.groupBy("piece", "own").agg(
            F.count(F.lit(1)).alias("n"), F.min("before").alias("b_min"), F.max("before").alias("b_max")
        )
        ordered = distinct.repartitionByRange("piece", "own").sortWithinPartitions("piece", "own")
        parts = ordered.mapInArrow(_stretches(low, width, least), STRETCH_SCHEMA)
        terms = parts.groupBy("word").agg(
            F.sum("count").alias("count"), F.sum("docs").alias("docs"),
            *(f(f"{side}_{name}").alias(f"{side}_{name}") for side in "ba" for name, f in (("min", F.min), ("max", F.max))),
        )
        terms = cut_lineage(terms.where((F.col("count") >= least) & _several("b")))
        whole = F.length("word") < width
        found.append(terms.where(whole & _several("a")).select("word", "count", "docs"))
        going_on = terms.where(~whole).select("word")
        if going_on.isEmpty():
            break
        low, width = width, width * GROWTH
    return reduce(DataFrame.unionByName, found).join(dictionary.select("word"), "word", "left_anti")
