"""Mix sources to target weights: exact block quotas, dealt to output shards by a splitting tree.

Every source's documents are permuted by a keyed hash and cut into blocks. A source's target
says how often its blocks are drawn; a tree then splits these quotas among the output shards:
each node halves its shards and draws how many blocks of each source go left from the
multivariate hypergeometric distribution, as if all drawn blocks had been shuffled and cut.
Each shard gets its own blocks of each source and shuffles their documents locally, so the
whole is mixed although no document is sorted beyond its shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicgraph.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_BLOCKS = 100_000


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share out the sum of ``sizes`` by weight, where none gets over ``most`` times its own size
    and the excess goes to the others by weight."""
    targets, open_, rest = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n], float(sum(sizes))
    while open_:
        each = rest / sum(weights[i] for i in open_)
        over = [i for i in open_ if each * weights[i] > most * sizes[i]]
        for i in over or open_:
            targets[i] = most * sizes[i] if over else each * weights[i]
        rest -= sum(targets[i] for i in over)
        open_ = [i for i in open_ if i not in set(over)] if over else []
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many of each source's ``quotas`` blocks each shard gets: (shards, sources)."""
    out = np.zeros((shards, len(quotas)), np.int64)
    nodes = [(0, shards, np.asarray(quotas, np.int64))]
    while nodes:
        low, high, held = nodes.pop()
        if high - low == 1:
            out[low] = held
            continue
        middle = (low + high) // 2
        many = int(held.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(held, many, method="marginals")
        nodes += [(low, middle, left), (middle, high, held - left)]
    return out


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3, shards: int = 64, blocks: int = 4096, seed: int = 7
) -> DataFrame:
    """``docs`` with size, source_size, target and the shards that take each document, one entry a copy.

    ``docs`` needs doc_id, text and source. The sources, by code point with null last, have the
    ``weights`` in turn. Size is in words (runs without ASCII white space; null has none).
    Together the sources give as many words as there are, but none gives over ``most`` times
    its own, rounded down to whole copies for a single document. The same input, parameters and
    seed give the same mix; rows with equal doc_id and source are taken together. Columns of ``docs``
    with the new names are replaced, any others may have any name.

    One row for each block reaches Spark's driver: at most ``blocks`` and one more for each source.
    """
    new = ["size", "source_size", "target", "shards"]
    kept = [c for c in docs.columns if c.lower() not in new]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    # The row travels in one column, so that its own columns can't clash with those used here.
    docs = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("place"))
    narrow = cut_lineage(docs.select("source", "size", "place"))
    sizes = {r.source: r.size for r in narrow.groupBy("source").agg(F.sum("size").alias("size")).toLocalIterator()}
    names = sorted(sizes, key=lambda s: (s is None, s))
    total = sum(sizes.values())
    targets = source_targets([sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], most)
    spark = docs.sparkSession
    source = spark.createDataFrame(
        [(s, i, sizes[s], float(t), max(1, round(blocks * sizes[s] / max(total, 1)))) for i, (s, t) in enumerate(zip(names, targets, strict=True))],
        "name string, source_no int, source_size bigint, target double, blocks int",
    )
    small = len(names) <= BROADCAST_BLOCKS
    source = F.broadcast(source) if small else source

    def placed(rows: DataFrame) -> DataFrame:
        rows = rows.join(source, F.col("source").eqNullSafe(F.col("name")), "inner").drop("name")
        return rows.withColumn("block", F.pmod("place", "blocks").cast("int")).drop("blocks")

    held = placed(narrow)
    rows = held.groupBy("source_no", "block").agg(F.sum("size")).orderBy("source_no", "block").collect()
    plan, edges = _draws(np.array([tuple(r) for r in rows], np.int64).reshape(-1, 3), [sizes[s] for s in names], targets, shards, seed)

    edge = spark.createDataFrame(edges, "source_no int, block int, rest double")
    before = F.sum("size").over(Window.partitionBy("source_no").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    edge = F.broadcast(edge) if small else edge
    last = (
        held.join(edge, ["source_no", "block"])
        .withColumn("upto", before)
        .where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
        .groupBy("source_no", "block")
        .agg(F.max("place").alias("last_place"))
    )
    drawn = spark.createDataFrame(plan, "source_no int, block int, shards array<int>, edge_shard int").join(last, ["source_no", "block"], "left")
    drawn = cut_lineage(drawn)
    drawn = F.broadcast(drawn) if len(plan) <= BROADCAST_BLOCKS else drawn
    partly = F.col("edge_shard").isNotNull() & (F.col("place") <= F.col("last_place"))
    return placed(docs).join(drawn, ["source_no", "block"]).select(
        *(F.col(f"row.`{c}`") for c in kept), "size", "source_size", "target",
        F.when(partly, F.concat("shards", F.array("edge_shard"))).otherwise(F.col("shards")).alias("shards"),
    )


def _draws(held: np.ndarray, sizes: list[int], targets: list[float], shards: int, seed: int) -> tuple[list, list]:
    """For each block the shards that take it whole and one that takes a part; and the words left for those parts."""
    times, edges, quotas = [], [], []
    for no, (size, target) in enumerate(zip(sizes, targets, strict=True)):
        words = held[held[:, 0] == no, 2]
        whole = int(target // size) if size else 0
        rest = target - whole * size
        upto = np.cumsum(words)
        full = upto <= rest
        part = int(np.argmin(full)) if rest > 0 and not full.all() else None
        times.append((whole + full if rest > 0 else np.full(len(words), whole), part))
        if part is not None:
            edges.append((no, int(held[held[:, 0] == no, 1][part]), float(rest - (upto[part] - words[part]))))
        quotas.append(int(times[-1][0].sum()) + (part is not None))
    dealt = split_quotas(np.array(quotas, np.int64), shards, seed)
    plan = []
    for no, (many, part) in enumerate(times):
        order = np.random.default_rng([seed, no]).permutation(np.repeat(np.arange(shards), dealt[:, no])).tolist()
        for k, (block, n) in enumerate(zip(held[held[:, 0] == no, 1].tolist(), many.tolist(), strict=True)):
            mine = [order.pop() for _ in range(int(n))]
            plan.append((no, block, mine, order.pop() if k == part else None))
    return plan, edges


def mix(docs: DataFrame, shards: int = 64, seed: int = 7, **options) -> DataFrame:
    """The mixed documents, a row for each copy, in shuffled order within each shard.

    A shard is a run of partitions: one, or more if the session's shuffles have more partitions than
    there are shards. The columns are those of ``docs``, whatever their names. Options are those of
    :func:`plan_mix`.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    taken = plan_mix(docs.select("doc_id", "text", "source", row), shards=shards, seed=seed, **options)
    taken = taken.select("row", "doc_id", F.posexplode("shards").alias("copy", "shard"))
    # 63 bits of a hash give the order; equal ranges of it are the pieces of a shard.
    taken = taken.withColumn("place", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "shard", "copy", "doc_id"), 1))
    pieces = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    piece = F.shiftright(F.shiftright("place", 32) * pieces, 31)
    taken = taken.repartitionById(shards * pieces, (F.col("shard") * pieces + piece).cast("int"))
    return taken.sortWithinPartitions("shard", "place").select(*(F.col(f"row.`{c}`") for c in docs.columns))
