"""Related-word graph: hops of nearest words from seed words, with word ids.

A hop maps each distinct source word to its first ``k`` neighbours. Neighbour
lists depend only on the word, so every hop searches each distinct word once and
joins the lists back to the sources; repeats (a seed that is also a first-hop
target, or a word listed twice in one request) reuse the same search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.operators.neighbours import BLOCK_ROWS, indexed_nearest_words, nearest_words, neighbour_index, vocabulary_index
from topicgraph.session import cut_lineage

EDGE_COLUMNS = ["hop", "src_id", "src", "dst_id", "dst", "rank", "similarity"]


SEARCHES = ("exact", "approx")


def expand(
    sources: DataFrame, vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS, search: str = "exact"
) -> DataFrame:
    """src, rank, dst, similarity: the first ``k`` neighbours of each distinct source word.

    ``sources`` has a ``word`` column. Source words outside the vocabulary give no edges.
    ``search`` is 'exact' (whole vocabulary) or 'approx' (nearest k-means cells only), for which
    ``vectors`` may be a neighbour index.
    """
    if search not in SEARCHES:
        raise ValueError(f"unknown search {search!r}; expected one of {SEARCHES}")
    if search == "exact":
        nn = nearest_words(sources.select("word"), vectors, k, block_rows)
    else:
        index = vectors if "probes" in vectors.columns else neighbour_index(vectors)
        nn = indexed_nearest_words(sources.select("word"), index, k)
    return nn.select(
        F.col("word").alias("src"), "rank", F.col("neighbour").alias("dst"), "similarity"
    )


def frontier(first_hop: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct first-hop targets with the number of edges that end at each."""
    return first_hop.groupBy(*keys, F.col("dst").alias("word")).agg(F.count(F.lit(1)).alias("in_degree"))


def attach_ids(edges: DataFrame, index: DataFrame) -> DataFrame:
    """Left-join word ids for both endpoints; a word missing from the index gets -1."""
    src_ids = index.select(F.col("word").alias("src"), F.col("word_id").alias("src_id"))
    dst_ids = index.select(F.col("word").alias("dst"), F.col("word_id").alias("dst_id"))
    return (
        edges.join(src_ids, "src", "left")
        .join(dst_ids, "dst", "left")
        .withColumn("src_id", F.coalesce("src_id", F.lit(-1).cast("bigint")))
        .withColumn("dst_id", F.coalesce("dst_id", F.lit(-1).cast("bigint")))
    )


def multi_hop(
    seeds: DataFrame,
    vectors: DataFrame,
    fanouts: Sequence[int] = (10, 5),
    keys: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
    search: str = "exact",
) -> DataFrame:
    """Edges of every hop; hop h expands the distinct targets of hop h-1 within each key group.

    ``seeds`` has the ``keys`` columns and ``word``. Each hop is checkpointed because it
    is read twice: as output and as the next hop's sources.
    """
    keys = list(keys)
    if search == "approx" and "probes" not in vectors.columns:
        vectors = neighbour_index(vectors)  # once for all hops
    sources = seeds.select(*keys, "word").distinct()
    hops = []
    for h, k in enumerate(fanouts, start=1):
        lists = expand(sources, vectors, k, block_rows, search)
        edges = sources.join(lists, sources["word"] == lists["src"]).select(
            *keys, F.lit(h).alias("hop"), "src", "rank", "dst", "similarity"
        )
        edges = cut_lineage(edges)
        hops.append(edges)
        sources = edges.select(*keys, F.col("dst").alias("word")).distinct()
    out = hops[0]
    for e in hops[1:]:
        out = out.unionByName(e)
    return out


def topic_graph(
    seeds: DataFrame,
    vectors: DataFrame,
    fanouts: Sequence[int] = (10, 5),
    keys: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
    search: str = "exact",
) -> DataFrame:
    """All hops as one edge list with vocabulary ids; repeats across hops are kept."""
    edges = multi_hop(seeds, vectors, fanouts, keys, block_rows, search)
    index = vocabulary_index(vectors)
    with_ids = attach_ids(edges, index)
    return with_ids.select(*keys, *EDGE_COLUMNS)


def graph_nodes(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """word_id, word, is_seed, out_edges, in_edges for every word of an edge list."""
    outs = edges.groupBy(F.col("src").alias("word"), F.col("src_id").alias("word_id")).agg(
        F.count(F.lit(1)).alias("out_edges")
    )
    ins = edges.groupBy(F.col("dst").alias("word"), F.col("dst_id").alias("word_id")).agg(
        F.count(F.lit(1)).alias("in_edges")
    )
    nodes = outs.join(ins, ["word", "word_id"], "full")
    seed_words = seeds.select("word").distinct().withColumn("is_seed", F.lit(True))
    return nodes.join(seed_words, "word", "left").select(
        "word_id",
        "word",
        F.coalesce("is_seed", F.lit(False)).alias("is_seed"),
        F.coalesce("out_edges", F.lit(0)).cast("bigint").alias("out_edges"),
        F.coalesce("in_edges", F.lit(0)).cast("bigint").alias("in_edges"),
    )


def rank_words(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, rounds: int = 10) -> DataFrame:
    """word_id, word, is_seed, score: the words of a graph by the weight that reaches them from the seeds.

    A walker starts at a seed, chosen by its ``weight``, and follows a random edge with
    probability ``damping``, else starts again, as it does at a word without edges. The score is
    the share of its time that it spends at a word. Up to a factor these shares are
    ``x = w + damping * A x``, which is summed up step by step until no word's score grows by
    more than ``tolerance`` of itself in a step. Every ``rounds`` steps are one job.
    """
    nodes = cut_lineage(graph_nodes(edges, seeds))
    degrees = nodes.select(F.col("word").alias("src"), "out_edges")
    steps = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")).join(degrees, "src").select(
        F.col("src").alias("word"), "dst", (F.lit(damping) * F.col("n") / F.col("out_edges")).alias("share")
    )
    steps = cut_lineage(steps)
    start = seeds.groupBy("word").agg(F.sum("weight").cast("double").alias("x"))
    start = cut_lineage(nodes.select("word").join(start, "word", "left").select("word", F.coalesce("x", F.lit(0.0)).alias("x")))
    x, growth = start, None
    while growth is None or growth > tolerance:
        for _ in range(rounds):
            before = x
            passed = x.join(steps, "word").select(F.col("dst").alias("word"), (F.col("x") * F.col("share")).alias("x"))
            x = start.unionByName(passed).groupBy("word").agg(F.sum("x").alias("x"))
        both = cut_lineage(x.join(before.withColumnRenamed("x", "y"), "word"))
        # A word that no seed reaches yet has no score to compare with.
        growth = both.agg(F.max(F.when(F.col("x") > 0, 1 - F.col("y") / F.col("x")))).first()[0] or 0.0
        x = both.select("word", "x")
    total = x.agg(F.sum("x")).first()[0]
    return nodes.join(x, "word").select("word_id", "word", "is_seed", (F.col("x") / F.lit(total)).alias("score"))
