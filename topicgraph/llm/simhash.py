"""SimHash near-duplicates: fingerprints of word shingles, linked within a few differing bits.

The join walks binary tries of the fingerprints against themselves. Two fingerprints that
differ in at most d of 64 bits agree wholly in one of d + 1 blocks of bits, so each block in
turn leads the bits and deals the fingerprints out to tasks: equal leading blocks meet in one
trie. There, pairs of nodes are followed down together, the bits in which their paths differ
are added up, and a pair is dropped once it has more than d.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.llm.buckets import deal
from topicgraph.llm.components import components, merge_labels
from topicgraph.llm.words import NOT_SPACE, Words, text_slices
from topicgraph.session import cut_lineage

BITS = 64
SEED = 42
FRONTIER = 1 << 20
LEAF = 256


def fingerprint_column(texts: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text: bit i is set if it is set in over half of the shingles' hashes."""
    words = Words(texts, NOT_SPACE, lower=True)
    joined, start, end = words.joined()
    n = words.counts()
    out = np.zeros(len(n), np.uint64)
    full = np.flatnonzero(n)
    many = np.maximum(n[full] - shingle + 1, 1)
    begin = np.cumsum(many) - many
    at = np.arange(int(many.sum())) + np.repeat(words.first[:-1][full] - begin, many)
    last = np.minimum(at + shingle, np.repeat(words.first[1:][full], many)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(start[at].tolist(), end[last].tolist(), strict=True)),
        np.uint64, len(at),
    )
    for row, a, m in zip(full, begin, many, strict=True):
        ones = np.zeros(BITS, np.int64)
        for k in range(a, a + m, 1 << 16):
            bits = np.unpackbits(hashes[k : min(a + m, k + (1 << 16))].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones += bits.sum(axis=0, dtype=np.int32)
        out[row] = np.packbits(2 * ones > m).view(">u8")[0]
    return out


def fingerprints(docs: DataFrame, shingle: int = 4, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every row; ``keep`` names the whole-number columns kept.

    Words are split at ASCII white space after A-Z are lower-cased; a text of fewer words
    than a shingle is one shingle, and one without words has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            marks = fingerprint_column(part.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([*map(part.column, keep), pa.array(marks)], [*keep, "fingerprint"])

    return docs.select(*keep, "text").mapInArrow(run, ", ".join(f"{name} bigint" for name in [*keep, "fingerprint"]))


def close_pairs(keys: np.ndarray, shared: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the sorted, distinct ``keys`` that agree in the ``shared`` leading bits and
    differ in at most ``distance`` of the rest.

    A trie node is a range of the sorted keys. Node pairs wait on a stack in groups of
    bounded size, so memory stays flat however many keys lie close together.
    """
    lead = keys >> np.uint64(BITS - shared)
    lo = np.flatnonzero(np.r_[True, lead[1:] != lead[:-1]])
    hi = np.r_[lo[1:], len(keys)]
    more = hi - lo > 1
    ones = np.zeros((BITS - shared, len(keys) + 1), np.int32)
    for bit in range(BITS - shared):
        np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), out=ones[bit, 1:])
    stack = [(BITS - shared - 1, np.stack([lo, hi, lo, hi, np.zeros_like(lo)])[:, more])]
    while stack:
        bit, nodes = stack.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            stack += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
            continue
        small = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2]) <= LEAF
        if bit < 0:
            small[:] = True
        yield from _leaves(keys, nodes[:, small], distance)
        a0, a2, b0, b2, used = nodes[:, ~small]
        if not len(a0):
            continue
        a1 = a2 - (ones[bit][a2] - ones[bit][a0])
        b1 = b2 - (ones[bit][b2] - ones[bit][b0])
        other = a0 != b0
        down = np.concatenate([
            np.stack([a0, a1, b0, b1, used]),
            np.stack([a1, a2, b1, b2, used]),
            np.stack([a0, a1, b1, b2, used + 1]),
            np.stack([a1, a2, b0, b1, used + 1])[:, other],
        ], axis=1)
        down = down[:, (down[1] > down[0]) & (down[3] > down[2]) & (down[4] <= distance)]
        stack.append((bit - 1, down))


def _leaves(keys: np.ndarray, nodes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare what is below small node pairs bit by bit."""
    size = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
    ends = np.cumsum(size)
    at = 0
    while at < len(size):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + 4 * FRONTIER, "right")))
        part, many = nodes[:, at:to], size[at:to]
        k = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)
        wide = np.repeat(part[3] - part[2], many)
        a, b = np.repeat(part[0], many) + k // wide, np.repeat(part[2], many) + k % wide
        near = (a < b) & (np.bitwise_count(keys[a] ^ keys[b]) <= distance)
        yield a[near], b[near]
        at = to


def fingerprint_links(prints: DataFrame, distance: int = 4, bucket_rows: int = 100_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (columns node, fingerprint) within ``distance`` bits.

    Each task returns a star for each group that it finds, not every pair, so the links
    are no more than the rows. A block value that more than ``bucket_rows`` fingerprints
    share is dealt out in parts, and every two parts meet in a task of their own.
    """
    blocks = distance + 1
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    turned = []
    for k, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
        key = F.shiftleft("fingerprint", low).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - low)) if k else F.col("fingerprint")
        turned.append(F.struct(F.lit(k).alias("block"), key.alias("key"), F.shiftrightunsigned(key, BITS - high + low).alias("lead")))
    rows = prints.select("node", F.explode(F.array(*turned)).alias("x")).select("node", "x.*")
    rows = deal(rows, ["block", "lead"], "node", bucket_rows).select("block", "p", "q", "node", "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if not table.num_rows:
            return
        block, p, q, node, key = (table.column(c).to_numpy() for c in table.column_names)
        key = key.view(np.uint64)
        order = np.lexsort((key, q, p, block))
        block, p, q, node, key = (x[order] for x in (block, p, q, node, key))
        new = np.r_[True, (block[1:] != block[:-1]) | (p[1:] != p[:-1]) | (q[1:] != q[:-1])]
        starts = np.r_[np.flatnonzero(new), len(new)]
        for s, e in zip(starts[:-1], starts[1:], strict=True):
            label = np.arange(e - s)
            k = block[s]
            for a, b in close_pairs(key[s:e], cuts[k + 1] - cuts[k], distance):
                merge_labels(label, a, b)
            hangs = label != np.arange(e - s)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[s:e][hangs]), pa.array(node[s:e][label[hangs]])], ["a", "b"]
            )

    return rows.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text; others are ignored).

    ``component_id`` is the smallest doc_id that can be reached over links of at most
    ``distance`` differing bits. Equal fingerprints count once in the join. Null and empty
    texts have fingerprint 0 and link like any other. Repeated rows come back as often as
    they occur; a row without doc_id belongs to its fingerprint's component but never names one.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    named = components(fingerprint_links(nodes.where("node is not null"), distance))
    found = nodes.join(named, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def distinct_documents(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest doc_id.

    Documents without doc_id come last in that order, and those with the same doc_id are ordered
    by a hash of their text. So every group keeps one, and repeated rows count once.
    """
    docs = docs.withColumn("_text_hash", F.xxhash64("text"))
    prints = cut_lineage(fingerprints(docs, shingle, ("doc_id", "_text_hash")))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_text_hash")
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min(place).alias("first")).withColumn("node", F.col("fingerprint")))
    named = components(fingerprint_links(nodes.select("node", "fingerprint"), distance))
    group = F.coalesce("component", "node").alias("group")
    kept = nodes.join(named, "node", "left").groupBy(group).agg(F.min("first").alias("first")).select("first.*").alias("kept")
    same = F.col("docs.doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("docs._text_hash") == F.col("kept._text_hash"))
    return docs.alias("docs").join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
