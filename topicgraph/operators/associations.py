"""Word vectors from how often words occur near each other.

Skip-gram training in effect factorises the table of the words' pointwise mutual information (Levy and
Goldberg 2014). Here that table is counted and factorised directly, by subspace iteration from a random
start (Halko and others 2011). The start follows from the words alone, so runs on the same sentences
agree on a word's neighbours.

The vocabulary and the table stay on the executors. Words have dense numbers and are dealt into
blocks; each pair of blocks is one group, which multiplies its part of the table with the vectors of one
block. Only matrices of size x size numbers reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.operators.neighbours import vocabulary_index
from topicgraph.session import cut_lineage

BLOCK_WORDS = 20_000
#: Rows of the table that a group multiplies at a time.
STEP = 50_000
#: Directions searched beyond those returned, which makes the last of these settle sooner.
SPARE = 30
ROWS = "i bigint, v array<double>"


def near_pairs(corpus: DataFrame, window: int = 5, tokens: str = "tokens") -> DataFrame:
    """a, b, weight: how often two words stand within ``window`` tokens of each other, in both orders.

    Neighbours weigh 1, and words further apart less, down to 1 / ``window``, as in skip-gram training with a window of random size.
    """
    gaps = corpus.select(tokens, F.explode(F.sequence(F.lit(1), F.lit(window))).alias("gap"))
    rest = F.greatest(F.size(tokens) - F.col("gap"), F.lit(0))
    both = F.zip_with(F.slice(tokens, 1, rest), F.slice(tokens, F.col("gap") + 1, rest), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    pairs = gaps.select("gap", F.explode(both).alias("p")).select(F.least("p.a", "p.b").alias("a"), F.greatest("p.a", "p.b").alias("b"), "gap")
    # Whole numbers add up to the same sum in any order.
    counts = pairs.groupBy("a", "b").agg((F.sum(F.lit(window + 1) - F.col("gap")) / window).alias("weight"))
    return counts.unionByName(counts.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))


def associations(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """i, j, value: the positive pointwise mutual information of the words in ``index`` (word, word_id)."""
    number = lambda word, i: index.select(F.col("word").alias(word), F.col("word_id").alias(i))
    known = cut_lineage(pairs.join(number("a", "i"), "a").join(number("b", "j"), "b").groupBy("i", "j").agg(F.sum("weight").alias("weight")))
    each = known.groupBy("i").agg(F.sum("weight").alias("n"))
    total = known.agg(F.sum("weight")).first()[0] or 0.0
    joined = known.join(each.withColumnRenamed("n", "n_i"), "i").join(each.select(F.col("i").alias("j"), F.col("n").alias("n_j")), "j")
    value = F.log(F.col("weight") * total / (F.col("n_i") * F.col("n_j")))
    return joined.select("i", "j", value.alias("value")).where("value > 0")


def _multiply(part: pa.Table, block: pa.Table) -> pa.Table:
    """The sums over one pair of blocks: for each i, the vectors of its j times their values."""
    found, width = {}, 0
    i, j, value = (part.column(c).to_numpy() for c in ("i", "j", "value"))
    if len(i) and block.num_rows:
        ids = block.column("j").to_numpy()
        vectors = block.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        rows, to = np.unique(i, return_inverse=True)
        order, by_id = np.argsort(to, kind="stable"), np.argsort(ids)
        at = by_id[np.searchsorted(ids, j, sorter=by_id)]
        total, width = np.zeros((len(rows), vectors.shape[1])), vectors.shape[1]
        for low in range(0, len(order), STEP):
            some = order[low : low + STEP]
            first = np.flatnonzero(np.r_[True, to[some][1:] != to[some][:-1]])
            total[to[some][first]] += np.add.reduceat(value[some, None] * vectors[at[some]], first)
        found = {"i": rows, "v": total.ravel()}
    numbers = pa.array(found.get("v", []), pa.float64())
    offsets = pa.array(np.arange(len(found.get("i", [])) + 1) * width, pa.int32())
    return pa.table({"i": pa.array(found.get("i", []), pa.int64()), "v": pa.ListArray.from_arrays(offsets, numbers)})


def _times(table: DataFrame, vectors: DataFrame, blocks: int) -> DataFrame:
    """The product of the table (i, j, value, p, q) and ``vectors`` (i, v)."""
    right = vectors.select(F.col("i").alias("j"), "v", (F.col("i") % blocks).alias("q"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("p"))
    right = right.withColumn("p", F.col("p").cast("bigint"))
    parts = table.groupBy("p", "q").cogroup(right.groupBy("p", "q")).applyInArrow(_multiply, ROWS)
    total = parts.groupBy("i").agg(Summarizer.sum(array_to_vector("v")).alias("v"))
    return cut_lineage(total.select("i", vector_to_array("v").alias("v")))


def _squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = 0
    for batch in batches:
        if len(batch):
            v = np.stack(batch["v"].to_numpy())
            total = total + v.T @ v
    if not np.isscalar(total):
        yield pd.DataFrame({"s": [total.ravel()]})


def _directions(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The main directions of the rows of ``vectors``, as columns, and their strengths; the strongest first."""
    sums = vectors.select("v").mapInPandas(_squares, "s array<double>").agg(Summarizer.sum(array_to_vector("s")).alias("s")).first()["s"]
    width = math.isqrt(len(sums))
    squares, axes = np.linalg.eigh(sums.toArray().reshape(width, width))
    squares, axes = squares[::-1], axes[:, ::-1]
    kept = squares > 1e-12 * squares[0]
    return axes[:, kept], np.sqrt(squares[kept])


def _turn(matrix: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """mapInPandas function: every vector times ``matrix``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"i": batch["i"], "v": list(np.stack(batch["v"].to_numpy()) @ matrix)})

    return run


def association_vectors(
    corpus: DataFrame, size: int = 100, window: int = 5, min_count: int = 5, rounds: int = 8, seed: int = 42, tokens: str = "tokens"
) -> DataFrame:
    """word, vector (``size`` floats) of every token that occurs ``min_count`` times in the sentences of ``corpus``.

    Words that are near no other word get a vector of zeros, and so do the places for which a small vocabulary has no more directions.
    """
    corpus = cut_lineage(corpus.select(tokens))
    counts = corpus.select(F.explode(tokens).alias("word")).groupBy("word").count()
    index = cut_lineage(vocabulary_index(counts.where(F.col("count") >= min_count)))
    n_words = index.count()
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    # A small vocabulary is cut into more blocks, so that all cores take part.
    blocks = max(math.ceil(n_words / BLOCK_WORDS), min(math.isqrt(cores) + 1, math.ceil(n_words / 500)), 1)
    table = associations(near_pairs(corpus, window, tokens), index)
    table = cut_lineage(table.withColumns({"p": F.col("i") % blocks, "q": F.col("j") % blocks}))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), size)
    if table.isEmpty():
        return index.select("word", zeros.alias("vector"))
    start = F.transform(F.sequence(F.lit(1), F.lit(size + SPARE)), lambda k: F.xxhash64("word", k, F.lit(seed)) / float(1 << 63))
    vectors = _times(table, index.select(F.col("word_id").alias("i"), start.alias("v")), blocks)
    for _ in range(rounds):
        axes, strength = _directions(vectors)
        vectors = _times(table, vectors.mapInPandas(_turn(axes / strength), ROWS), blocks)
    axes, strength = _directions(vectors)
    turned = vectors.mapInPandas(_turn((axes / np.sqrt(strength))[:, :size]), ROWS)
    vector = F.slice(F.concat(F.transform("v", lambda x: x.cast("float")), zeros), 1, size)
    found = turned.select(F.col("i").alias("word_id"), vector.alias("vector"))
    return index.join(found, "word_id", "left").select("word", F.coalesce("vector", zeros).alias("vector"))
