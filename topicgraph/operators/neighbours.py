"""Vocabulary ids and nearest-word search over word vectors.

Exact search compares each query word with the whole vocabulary. Emitting every
pair as a row would be quadratic in rows, so the work is split into blocks instead:

* vocabulary words are hashed into ``vb`` blocks and query words into ``qb`` blocks
  of at most ``block_rows`` words each;
* each query row is replicated once per vocabulary block and each vocabulary row once
  per query block (``explode(sequence(...))``), and the two sides are cogrouped on the
  block pair, so every task receives one bounded query block and one bounded
  vocabulary block;
* inside the task a NumPy matrix product scores the block pair and only the k best
  words per query leave the task, in the final order;
* a window with a rank filter merges the per-block candidates into the global top-k.

Shuffle volume is ``queries * vb + vocabulary * qb`` vector rows, memory per task is
bounded by ``block_rows``, and no task ever sees the whole vocabulary.

The order is Spark's: cosine on doubles (0 when either vector is all zero) rounded
to 6 places, descending, then the neighbour word ascending by code point. The
query word itself is never its own neighbour.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.operators.ranking import numbered, top_per_group
from topicgraph.session import cut_lineage

NEIGHBOUR_SCHEMA = "word string, neighbour string, similarity double"
#: Similarities that a task holds at a time, and the order of a word as its own neighbour.
CELLS, NEVER = 4_000_000, np.iinfo(np.int64).min
BLOCK_ROWS = 20_000


def vocabulary_index(vectors: DataFrame, col: str = "word", partitions: int | None = None) -> DataFrame:
    """word, word_id: the number of vocabulary words that sort before each word.

    The words never leave the executors.
    """
    words = vectors.select(F.col(col).alias("word")).distinct()
    return numbered(words, [F.asc("word")], "word_id", partitions)


def _blocks(n_rows: int, block_rows: int) -> int:
    return max(1, math.ceil(n_rows / block_rows))


def _local_topk(k: int):
    """Cogroup function: the ``k`` best words of one vocabulary block for each word of one query block.

    Similarities are rounded half up to 6 places, and equal ones go by word, as in the final
    order. So no more than ``k`` rows for each query leave the task, however many words tie.
    """

    def run(queries: pd.DataFrame, vocab: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vocab.empty:
            return pd.DataFrame({"word": [], "neighbour": [], "similarity": []})
        vocab = vocab.sort_values("word", ignore_index=True)
        qw, vw = queries["qword"].to_numpy(), vocab["word"].to_numpy()
        q = np.stack(queries["qvector"].to_numpy()).astype(np.float64)
        v = np.stack(vocab["vector"].to_numpy()).astype(np.float64)
        qn, vn = np.sqrt((q * q).sum(axis=1)), np.sqrt((v * v).sum(axis=1))
        own = pd.Index(vw).get_indexer(qw)
        n, best = len(vw), min(k, len(vw))
        found = []
        step = max(1, CELLS // n)
        for lo in range(0, len(qw), step):
            denom = np.outer(qn[lo : lo + step], vn)
            sims = np.divide(q[lo : lo + step] @ v.T, denom, out=np.zeros_like(denom), where=denom > 0)
            millionths = (np.sign(sims) * np.floor(np.abs(sims) * 1e6 + 0.5)).astype(np.int64)
            # One number orders by similarity, then by the word's place in the block.
            order = millionths * n + np.arange(n - 1, -1, -1)
            rows = np.flatnonzero(own[lo : lo + step] >= 0)
            order[rows, own[lo + rows]] = NEVER
            top = np.argpartition(order, n - best, axis=1)[:, n - best :]
            row = np.repeat(np.arange(len(top)), best)
            col = top.ravel()
            kept = order[row, col] != NEVER
            row, col = row[kept], col[kept]
            found.append((lo + row, col, millionths[row, col] / 1e6))
        row, col, sim = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"word": qw[row], "neighbour": vw[col], "similarity": sim})

    return run


def nearest_words(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """word, rank, neighbour, similarity: the ``k`` nearest vocabulary words of each query word.

    ``queries`` has a ``word`` column; repeats are searched once. Query words that
    are not in the vocabulary give no rows.
    """
    vocab = vectors.select("word", "vector")
    qwords = queries.select("word").distinct().join(
        vocab.select(F.col("word").alias("w"), F.col("vector").alias("qv")), F.col("word") == F.col("w")
    ).select("word", F.col("qv").alias("vector"))
    return nearest_vectors(qwords, vocab, k, block_rows)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """word, rank, neighbour, similarity: the ``k`` rows of ``vectors`` nearest to each row of ``queries``.

    Both have a word, once, and a vector. A word is never its own neighbour.
    """
    n_vocab = vectors.count()
    n_query = queries.count()
    if n_query == 0 or n_vocab == 0:
        spark = vectors.sparkSession
        return spark.createDataFrame([], "word string, rank int, neighbour string, similarity double")
    vb = _blocks(n_vocab, block_rows)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    # Few queries are cut into smaller blocks, so that all cores take part.
    qb = max(_blocks(n_query, block_rows), min(cores, _blocks(n_query, 500)))
    q = queries.select(
        F.col("word").alias("qword"),
        F.col("vector").alias("qvector"),
        F.pmod(F.xxhash64("word"), F.lit(qb)).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(vb - 1))).alias("vb"),
    )
    v = vectors.select(
        "word",
        "vector",
        F.pmod(F.xxhash64("word"), F.lit(vb)).cast("int").alias("vb"),
        F.explode(F.sequence(F.lit(0), F.lit(qb - 1))).alias("qb"),
    )
    parts = min(qb * vb, 4 * cores)  # a task takes its block pairs one after the other
    q = q.repartition(parts, "qb", "vb")
    v = v.repartition(parts, "qb", "vb")
    cands = (
        q.groupBy("qb", "vb")
        .cogroup(v.groupBy("qb", "vb"))
        .applyInPandas(_local_topk(k), NEIGHBOUR_SCHEMA)
    )
    ranked = top_per_group(cands, ["word"], [F.desc("similarity"), F.asc("neighbour")], k)
    return ranked.select("word", F.col("rank").cast("int").alias("rank"), "neighbour", "similarity")


def all_nearest_words(vectors: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact top-k neighbours of every vocabulary word."""
    return nearest_words(vectors.select("word"), vectors, k, block_rows)


def _probe_clusters(centres: np.ndarray, probes: int):
    """mapInPandas function: home cluster and the ``probes`` nearest clusters of each word."""

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({"word": [], "vector": [], "home": [], "probes": []})
                continue
            v = np.stack(pdf["vector"].to_numpy()).astype(np.float64)
            nrm = np.sqrt((v * v).sum(axis=1, keepdims=True))
            with np.errstate(divide="ignore", invalid="ignore"):
                unit = np.where(nrm > 0, v / nrm, 0.0)
            scores = unit @ centres.T
            order = np.argsort(-scores, axis=1)[:, :probes]
            yield pd.DataFrame(
                {
                    "word": pdf["word"].to_numpy(),
                    "vector": pdf["vector"].to_numpy(),
                    "home": order[:, 0].astype(np.int32),
                    "probes": [row.astype(np.int32) for row in order],
                }
            )

    return run


def neighbour_index(vectors: DataFrame, clusters: int | None = None, probes: int | None = None, seed: int = 42) -> DataFrame:
    """word, vector, home, probes: each vocabulary word with its k-means cell and the cells to search for its neighbours.

    The vocabulary's unit vectors are clustered with Spark ML's KMeans into about sqrt(V) cells. One index
    serves any number of searches, and can be written as a table beside its model. The centre table (cells
    x dimensions) is the only broadcast; it grows with the square root of the vocabulary.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vocab = vectors.select("word", "vector")
    n_cells = clusters or max(1, int(math.sqrt(vocab.count())))
    # About sqrt(cells) probes: work per query grows with V ** 0.75 instead of V.
    n_probe = min(probes or max(8, math.ceil(math.sqrt(n_cells))), n_cells)
    sq = F.aggregate(F.transform("vector", lambda x: x.cast("double") * x.cast("double")), F.lit(0.0), lambda a, b: a + b)
    unit = vocab.where(sq > 0).select(
        array_to_vector(F.transform("vector", lambda x: x.cast("double") / F.sqrt(sq))).alias("features")
    )
    model = KMeans(k=n_cells, seed=seed, maxIter=10, featuresCol="features").fit(unit)
    centres = np.array([c for c in model.clusterCenters()], dtype=np.float64)
    cn = np.sqrt((centres * centres).sum(axis=1, keepdims=True))
    centres = np.where(cn > 0, centres / np.where(cn > 0, cn, 1.0), 0.0)
    kind = vocab.schema["vector"].dataType.simpleString()
    return cut_lineage(vocab.mapInPandas(_probe_clusters(centres, n_probe), f"word string, vector {kind}, home int, probes array<int>"))


def indexed_nearest_words(queries: DataFrame, index: DataFrame, k: int = 10, block_rows: int = 2048) -> DataFrame:
    """word, rank, neighbour, similarity of each distinct query word, from the cells that ``index`` has for it.

    Only those cells are scored, with the exact cosine and the exact order. A cell with more than
    ``block_rows`` words or queries is cut into blocks of both, and every pair of blocks is a group of its own.
    """
    asked = (
        queries.select("word").distinct()
        .join(index.select("word", F.col("vector").alias("qvector"), "probes"), "word")
        .select(F.col("word").alias("qword"), "qvector", F.explode("probes").alias("cell"))
    )
    blocks = lambda n: F.greatest(F.ceil(F.col(n) / block_rows), F.lit(1)).cast("int").alias(n)
    cells = index.groupBy(F.col("home").alias("cell")).agg(F.count("*").alias("vb")).join(
        asked.groupBy("cell").agg(F.count("*").alias("qb")), "cell"
    ).select("cell", blocks("vb"), blocks("qb"))
    cells = F.broadcast(cut_lineage(cells))  # a row for each cell
    part = lambda word, n: F.pmod(F.xxhash64(word), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    q = asked.join(cells, "cell").select("qword", "qvector", "cell", part("qword", "qb").alias("q"), each("vb").alias("v"))
    v = index.withColumnRenamed("home", "cell").join(cells, "cell").select("word", "vector", "cell", part("word", "vb").alias("v"), each("qb").alias("q"))
    parts = max(1, index.sparkSession.sparkContext.defaultParallelism * 4)
    keys = ["cell", "q", "v"]
    cands = (
        q.repartition(parts, *keys).groupBy(*keys)
        .cogroup(v.repartition(parts, *keys).groupBy(*keys))
        .applyInPandas(_local_topk(k), NEIGHBOUR_SCHEMA)
    )
    ranked = top_per_group(cands, ["word"], [F.desc("similarity"), F.asc("neighbour")], k)
    return ranked.select("word", F.col("rank").cast("int").alias("rank"), "neighbour", "similarity")


def approx_nearest_words(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    clusters: int | None = None,
    probes: int | None = None,
    block_rows: int = 2048,
    seed: int = 42,
) -> DataFrame:
    """word, rank, neighbour, similarity from a search in the nearest k-means cells of each query word."""
    return indexed_nearest_words(queries, neighbour_index(vectors, clusters, probes, seed), k, block_rows)
