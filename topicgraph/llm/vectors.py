"""Near-duplicate vectors by a subspace join that misses no pair.

Unit vectors with cosine c lie at squared distance 2 - 2c. After a random rotation, the
dimensions are cut into blocks; a pair within the distance is within a proportional share of it
in at least one block. So each block is joined by itself: a grid over its first dimensions
brings points within reach together, whose distance in the block is compared, and the cosine of
what remains is taken from the whole vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.llm.buckets import deal
from topicgraph.llm.components import components, merge_labels
from topicgraph.session import cut_lineage

GRID_DIMS = 3
TILE = 1024
PAIRS = 1 << 15


def rotation(dims: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]


def block_bounds(dims: int, blocks: int) -> np.ndarray:
    return np.linspace(0, dims, min(blocks, dims) + 1).astype(int)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in double precision; scaled first, so that no square over- or underflows."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _cells(points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, whether it is the row's own cell): every row's own grid cell and the later ones within reach."""
    width = 3 * reach
    own = np.floor(points / width).astype(np.int64)
    low, high = np.floor((points - reach) / width).astype(np.int64), np.floor((points + reach) / width).astype(np.int64)
    radix = (1 << 20) ** np.arange(points.shape[1])
    rows, cells, at_home = [], [], []
    for corner in range(1 << points.shape[1]):
        up = np.array([corner >> k & 1 for k in range(points.shape[1])], bool)
        # A row reaches at most two cells a dimension: the lower and, if it differs, the upper one.
        some = np.flatnonzero(((high > low) | ~up).all(axis=1))
        cell = np.where(up, high[some], low[some])
        code, home = cell @ radix, own[some] @ radix
        later = code >= home
        rows.append(some[later])
        cells.append(code[later])
        at_home.append((code == home)[later])
    return np.concatenate(rows), np.concatenate(cells), np.concatenate(at_home)


def linked_pairs(
    vectors: np.ndarray, home: np.ndarray, part: np.ndarray, across: bool, block: int, bounds: np.ndarray, turn: np.ndarray, least: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of one cell with cosine ``least`` or more of which ``block`` is the first block within its share.

    Of two rows one at least is at home in the cell; ``across`` pairs only rows of different parts.
    """
    budget = (2 - 2 * least) / (len(bounds) - 1) + 1e-12
    units = unit(vectors)
    turned = units @ turn
    near = turned[:, bounds[block] : bounds[block + 1]]
    square = (near * near).sum(axis=1)
    for i in range(0, len(near), TILE):
        for j in range(i, len(near), TILE):
            gap = square[i : i + TILE, None] + square[None, j : j + TILE] - 2 * near[i : i + TILE] @ near[j : j + TILE].T
            a, b = np.nonzero(gap <= budget + 1e-9)
            a, b = a + i, b + j
            good = (a < b) & (home[a] | home[b])
            if across:
                good &= part[a] != part[b]
            a, b = a[good], b[good]
            for k in range(0, len(a), PAIRS):
                x, y = a[k : k + PAIRS], b[k : k + PAIRS]
                shares = np.add.reduceat((turned[x] - turned[y]) ** 2, bounds[:-1], axis=1) <= budget
                first = shares[:, block] & ~shares[:, :block].any(axis=1)
                x, y = x[first], y[first]
                close = np.einsum("ij,ij->i", units[x], units[y]) >= least
                yield x[close], y[close]


def vector_links(nodes: DataFrame, least: float, blocks: int = 8, bucket_rows: int = 20_000) -> DataFrame:
    """(a, b, n) from nodes (node, label, embedding, copies): node a hangs together with b and links to n vectors.

    A task returns one row for each node of a cell that has links, not a row for each pair.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for dims in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dims))
                bounds = block_bounds(int(dims), blocks)
                reach = np.sqrt((2 - 2 * least) / (len(bounds) - 1)) * (1 + 1e-6) + 1e-9
                turned = unit(_matrix(part.column("embedding"))) @ rotation(int(dims))
                for k in range(len(bounds) - 1):
                    rows, cells, home = _cells(turned[:, bounds[k] : bounds[k + 1]][:, :GRID_DIMS], reach)
                    found = part.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [*found.columns, pa.array(np.full(len(rows), dims, np.int32)), pa.array(np.full(len(rows), k, np.int32)), pa.array(cells), pa.array(home)],
                        [*part.schema.names, "dims", "block", "cell", "home"],
                    )

    columns = "node bigint, label int, copies bigint, embedding array<float>"
    placed = nodes.selectExpr("node", "label", "copies", "embedding").mapInArrow(spread, f"{columns}, dims int, block int, cell bigint, home boolean")
    keys = ["label", "dims", "block", "cell"]
    dealt = deal(placed, keys, "node", bucket_rows).sortWithinPartitions(*keys, "p", "q")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _groups(batches, [*keys, "p", "q"]):
            if cell.num_rows < 2:
                continue
            dims, block, p, q = (cell.column(c)[0].as_py() for c in ("dims", "block", "p", "q"))
            node, copies, home, part = (cell.column(c).to_numpy() for c in ("node", "copies", "home", "part"))
            label, links = np.arange(len(node)), np.zeros(len(node), np.int64)
            vectors = _matrix(cell.column("embedding").combine_chunks())
            for a, b in linked_pairs(vectors, home, part, p != q, block, block_bounds(dims, blocks), rotation(dims), least):
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                merge_labels(label, a, b)
            some = links > 0
            if some.any():
                yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[label[some]]), pa.array(links[some])], ["a", "b", "n"])

    return dealt.mapInArrow(join, "a bigint, b bigint, n bigint")


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal keys of a sorted partition."""
    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in keys], axis=1)
        starts = np.r_[0, np.flatnonzero((columns[1:] != columns[:-1]).any(axis=1)) + 1, len(columns)]
        for s, e in zip(starts[:-1], starts[1:], strict=True):
            if key is not None and tuple(columns[s]) != key:
                yield pa.Table.from_batches(held)
                held = []
            key = tuple(columns[s])
            held.append(batch.slice(s, e - s))
    if held:
        yield pa.Table.from_batches(held)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, blocks: int = 8) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Two vectors link if their labels are equal and their cosine is ``least`` or more. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest vec_id within reach
    and ``kept`` marks it. A vector that is null, empty, zero, or has a null or non-finite number,
    and one without a label, links with nothing. Equal vectors are joined as one and counted as many.
    """
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("embedding")).withColumns({
        "h": F.when(usable, F.xxhash64("label", "embedding")), "g": F.when(usable, F.hash("embedding", "label")),
    })
    nodes = cut_lineage(
        rows.where("h is not null").groupBy("h", "g")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding"))
    )
    links = cut_lineage(vector_links(nodes, least, blocks))
    named = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    found = nodes.select("h", "g", "node", "copies").join(counts, "node", "left").join(named, "node", "left")
    found = found.select("h", "g", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    out = rows.select("vec_id", "h", "g").join(found, ["h", "g"], "left")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
