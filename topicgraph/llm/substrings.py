"""Remove long passages that an earlier document has as well, word for word.

Two equal windows of words have the same smallest hash among their short word runs. That hash is
their anchor: the windows of a document fall into segments of one anchor each, and only segments
with a shared anchor can hold a repeated window. These are dealt out by anchor; each task builds a
compressed full-text index of its segments and streams them through it by backward search, which
tells for every window the earliest document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.llm.fmindex import Index
from topicgraph.llm.words import NOT_SPACE, Words, mix, run_hashes, text_slices
from topicgraph.session import cut_lineage, work_path

GRAM = 8
INDEX_WORDS = 500_000
SEGMENT = "anchor bigint, content bigint, doc_id bigint, start int, end int"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def segments(texts: pa.Array, window: int, single: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(row, anchor, content hash, start, end) of the segments of each text, in words.

    With ``single`` (sorted anchors), only their segments, cut into windows that anchor themselves.
    """
    words = Words(texts, NOT_SPACE)
    hashes, first = words.hashes(), words.first
    n = len(hashes)
    if n < window:
        return (np.empty(0, np.int64),) * 5
    at = np.arange(n - GRAM + 1)
    anchor = _sliding_least(run_hashes(hashes, at, at + GRAM), window - GRAM + 1)
    row = np.searchsorted(first, np.arange(len(anchor)), "right") - 1
    inside = np.arange(len(anchor)) + window <= first[row + 1]
    if single is None:
        new = inside & np.r_[True, ~inside[:-1] | (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]
        start = np.flatnonzero(new)
        last = inside & np.r_[~inside[1:] | new[1:], True]
        end = np.flatnonzero(last) + window
        anchors = anchor[start]
    else:
        place = np.minimum(np.searchsorted(single, anchor), len(single) - 1)
        start = np.flatnonzero(inside & (single[place] == anchor))
        end = start + window
        anchors = mix(run_hashes(hashes, start, end))
    rows = row[start]
    return rows, anchors.view(np.int64), run_hashes(hashes, start, end).view(np.int64), start - first[rows], end - first[rows]


def _shared_segments(docs: DataFrame, window: int, single: np.ndarray | None = None) -> DataFrame:
    """The segments whose anchor occurs in more than one document."""
    sent = None if single is None else docs.sparkSession.sparkContext.broadcast(single)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows, anchor, content, start, end = segments(part.column("text"), window, sent and sent.value)
            ids = part.column("doc_id").take(pa.array(rows, pa.int64()))
            columns = [pa.array(anchor, pa.int64()), pa.array(content, pa.int64()), ids, pa.array(start, pa.int32()), pa.array(end, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "doc_id", "start", "end"])

    path = work_path(docs.sparkSession, "segments")
    docs.mapInArrow(run, SEGMENT).write.parquet(path)
    every = docs.sparkSession.read.schema(SEGMENT).parquet(path)
    shared = every.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    return cut_lineage(every.join(shared, "anchor"))


def _repeated_words(held: list[tuple], window: int) -> Iterator[tuple[int, int, int, list[int]]]:
    """(anchor, content, owner, [start, end, ...]) of each segment: the words that earlier documents have too."""
    anchor, content, owner = (np.array([r[k] for r in held], np.int64) for k in range(3))
    words = [np.frombuffer(r[3], np.uint64) for r in held]
    sizes = np.array([len(w) for w in words])
    symbols = np.unique(np.concatenate(words), return_inverse=True)[1] + 1
    index = Index(symbols, np.r_[0, np.cumsum(sizes)], window)
    row, place, at = index.windows(sizes)
    repeated = index.least(owner, at) < owner[row]
    row, place = row[repeated], place[repeated]
    order = np.lexsort((place, row))
    row, place = row[order], place[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (place[1:] > place[:-1] + window)][: len(row)]
    starts = np.flatnonzero(new)
    lasts = np.r_[starts[1:], len(row)] - 1 if len(starts) else starts
    ranges: dict[int, list[int]] = {}
    for r, s, e in zip(row[starts].tolist(), place[starts].tolist(), (place[lasts] + window).tolist(), strict=True):
        ranges.setdefault(r, []).extend((s, e))
    for k in range(len(held)):
        yield int(anchor[k]), int(content[k]), int(owner[k]), ranges.get(k, [])


def repeated_passages(docs: DataFrame, window: int = 50, anchor_segments: int = 5_000) -> DataFrame:
    """(doc_id, start, end): ranges of words covered by windows that a document with a smaller doc_id has too.

    Equal segments are indexed once, under the smallest doc_id that has them. An anchor with more
    than ``anchor_segments`` different segments (a phrase in many surroundings) is too large for a
    task; each of its windows becomes an anchor of its own, so that only equal windows meet.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    shared = _shared_segments(docs, window)
    distinct = shared.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "end")).alias("at"))
    large = distinct.groupBy("anchor").count().where(F.col("count") > anchor_segments).select("anchor").toArrow()
    if large.num_rows:
        single = np.sort(large.column("anchor").to_numpy().view(np.uint64))
        rest = docs.sparkSession.createDataFrame(large)
        shared = cut_lineage(shared.join(F.broadcast(rest), "anchor", "left_anti").union(_shared_segments(docs, window, single)))
        distinct = shared.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "end")).alias("at"))

    wanted = distinct.groupBy("at.doc_id").agg(F.collect_list(F.struct("anchor", "content", "at.start", "at.end")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words(part.column("text"), NOT_SPACE)
            hashes = words.hashes()
            out: list[list] = [[], [], [], []]
            for k, (doc, found) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("wanted").to_pylist(), strict=True)):
                base = words.first[k]
                for s in found:
                    for column, value in zip(out, (s["anchor"], s["content"], doc, hashes[base + s["start"] : base + s["end"]].tobytes()), strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds, strict=True)], ["anchor", "content", "owner", "words"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(held: list[tuple]) -> pa.RecordBatch:
            columns = zip(*_repeated_words(held, window), strict=True)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["anchor", "content", "owner", "ranges"])

        held: list[tuple] = []
        size = 0
        for part in batches:
            for row in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if size >= INDEX_WORDS and row[0] != held[-1][0]:
                    yield batch(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3]) // 8
        if held:
            yield batch(held)

    cuts = docs.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(cut, "anchor bigint, content bigint, owner bigint, words binary")
    judged = cuts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        search, "anchor bigint, content bigint, owner bigint, ranges array<int>"
    )
    found = shared.join(cut_lineage(judged), ["anchor", "content"])
    # A segment that an earlier document has word for word goes whole.
    whole = F.array(F.lit(0), F.col("end") - F.col("start"))
    ranges = F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(F.col("ranges"))
    pairs = F.expr("transform(sequence(0, size(r) - 1, 2), i -> struct(start + r[i] as start, start + r[i + 1] as end))")
    return found.withColumn("r", ranges).where("size(r) > 0").select("doc_id", F.explode(pairs).alias("x")).select("doc_id", "x.*").distinct()


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs`` (doc_id, text): the words left, joined by one space.

    Words are runs without ASCII white space; a null or empty text has none. Every word goes that a
    window of ``window`` words covers which also begins in a document with a smaller doc_id.
    What is repeated is judged on the texts as they came. Rows of the same doc_id should be equal; a
    row without doc_id stays whole.
    """
    ranges = repeated_passages(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words(part.column("text"), NOT_SPACE)
            joined, start, end = words.joined()
            gone, texts = [], []
            for k, found in enumerate(part.column("ranges").to_pylist()):
                a, b = words.first[k], words.first[k + 1]
                keep, pieces = np.ones(b - a + 2, bool), []
                for r in found or ():
                    keep[r["start"] + 1 : r["end"] + 1] = False
                keep[0] = keep[-1] = False
                edges = np.flatnonzero(keep[1:] != keep[:-1]).tolist()
                for s, e in zip(edges[::2], edges[1::2], strict=True):
                    pieces.append(joined[start[a + s] : end[a + e - 1]])
                gone.append(int(b - a - keep.sum()))
                texts.append(b" ".join(pieces))
            columns = [part.column("doc_id"), pa.array(words.counts(), pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    rows = docs.select("doc_id", "text").join(ranges, "doc_id", "left").select("doc_id", "text", "ranges")
    return rows.mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
