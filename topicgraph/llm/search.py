"""Ranked search for many queries at once, in which queries share the sums of their common terms.

A document's score for a query is a sum over the query's terms. Before any document is scored, the
term sets that several queries have in common are mined: the pair of terms that most queries share
becomes one node, then the next pair, which may hold earlier nodes, and so on. Each node is a sum
of two others, so for a batch of documents every shared part is added up once, and the queries are
put together from these parts.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.llm.ranking import best_rows
from topicgraph.llm.words import LETTERS_DIGITS, Words, text_slices
from topicgraph.session import cut_lineage

#: Terms of a query between which pairs are looked for; longer queries are mined in runs of so many.
RUN = 64
#: Numbers that the sums of a batch of documents may hold: 32 MB.
CELLS = 4_000_000


class SharedSums:
    """The sharing graph of ``queries``, each a list of term numbers below ``terms``, repeats included.

    Node ``terms + k`` is the sum of the nodes ``pairs[k]``, and query i is the sum of ``parts[i]``.
    """

    def __init__(self, queries: list[list[int]], terms: int):
        # A term that a query has n times is in n of its sets.
        sets, owner = [], []
        common = Counter(t for q in queries for t in set(q))
        for i, query in enumerate(queries):
            levels = defaultdict(list)
            for term, times in Counter(query).items():
                for level in range(times):
                    levels[level].append(term)
            for members in levels.values():
                members.sort(key=lambda t: (-common[t], t))
                for at in range(0, len(members), RUN):
                    sets.append(set(members[at : at + RUN]))
                    owner.append(i)
        self.pairs = self._mine(sets, common, terms)
        self.parts: list[list[int]] = [[] for _ in queries]
        for i, members in zip(owner, sets, strict=True):
            self.parts[i] += sorted(members)

    @staticmethod
    def _mine(sets: list[set[int]], common: Counter, terms: int) -> list[tuple[int, int]]:
        """Replace shared pairs in ``sets`` by nodes, most shared first; returns the nodes' pairs."""
        where: dict[tuple[int, int], set[int]] = defaultdict(set)
        for i, members in enumerate(sets):
            shared = sorted(t for t in members if common[t] > 1)
            for k, a in enumerate(shared):
                for b in shared[k + 1 :]:
                    where[a, b].add(i)
        heap = [(-len(at), pair) for pair, at in where.items() if len(at) > 1]
        heapq.heapify(heap)
        nodes = []
        while heap:
            many, pair = heapq.heappop(heap)
            at = where.get(pair, set())
            if len(at) != -many:
                if len(at) > 1:
                    heapq.heappush(heap, (-len(at), pair))
                continue
            node, (a, b) = terms + len(nodes), pair
            nodes.append(pair)
            made = set()
            for i in sorted(at):
                sets[i] -= {a, b}
                for other in sets[i]:
                    for old in (a, b):
                        where.get((min(old, other), max(old, other)), set()).discard(i)
                    where[other, node].add(i)
                    made.add((other, node))
                sets[i].add(node)
            del where[pair]
            for new in sorted(made):
                if len(where[new]) > 1:
                    heapq.heappush(heap, (-len(where[new]), new))
        return nodes

    def scores(self, values: np.ndarray) -> np.ndarray:
        """The sums of all queries, one row each, from the ``values`` of all terms, one row each."""
        sums = np.empty((len(values) + len(self.pairs), values.shape[1]), np.int64)
        sums[: len(values)] = values
        for k, (a, b) in enumerate(self.pairs, len(values)):
            np.add(sums[a], sums[b], out=sums[k])
        return np.stack([sums[part].sum(axis=0) for part in self.parts])


def _postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, n, terms, times: how many terms each text has, and how often it has those of the sorted hashes ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for part in text_slices(batches):
            words = Words(part.column("text"), LETTERS_DIGITS, lower=True)
            hashes, counts = words.hashes(), words.counts()
            place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = np.flatnonzero(terms[place] == hashes)
            row = np.repeat(np.arange(len(counts)), counts)[known]
            cells, times = np.unique(row * len(terms) + place[known], return_counts=True)
            upto = pa.array(np.searchsorted(cells, np.arange(len(counts) + 1) * len(terms)), pa.int32())
            lists = [pa.ListArray.from_arrays(upto, pa.array(x, pa.int32())) for x in (cells % len(terms), times)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, times array<int>")


def _document_counts(postings: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])], ["term", "df"])

    found = np.zeros(terms, np.int64)
    rows = postings.select("terms").mapInArrow(run, "term int, df bigint").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    found[rows.column("term").to_numpy()] = rows.column("df").to_numpy()
    return found


def _first(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` rows of each query."""
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    start = np.searchsorted(query, query)
    best = np.arange(len(query)) - start < k
    return query[best], doc[best], score[best]


def _search(docs: DataFrame, texts: pa.Array, k: int) -> DataFrame:
    """query, doc_id, score: the best ``k`` documents of each task for each of ``texts``."""
    spark = docs.sparkSession
    words = Words(texts, LETTERS_DIGITS, lower=True)
    terms, numbers = np.unique(words.hashes(), return_inverse=True)
    if not len(terms):
        return spark.createDataFrame([], "query int, doc_id bigint, score bigint")
    graph = SharedSums([numbers[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)], len(terms))
    postings = cut_lineage(_postings(docs, terms))
    total = postings.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("words")).first()
    many, length = int(total["docs"] or 0), int(total["words"] or 0)
    df = _document_counts(postings, len(terms)).tolist()
    weight = np.array([math.floor(1000 * math.log((2 * many + 2) / (2 * n + 1))) for n in df], np.int64)
    shared = spark.sparkContext.broadcast((graph, weight))
    width = max(1, CELLS // (len(terms) + len(graph.pairs)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, weight = shared.value
        queries = len(graph.parts)
        best = (np.empty(0, np.int64),) * 3
        least = np.ones(queries, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, width):
                part = batch.slice(at, width)
                ids, tf = part.column("terms").flatten().to_numpy(), part.column("times").flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                m = 75 + 25 * part.column("n").to_numpy() * many // max(length, 1)
                values = np.zeros((len(weight), part.num_rows), np.int64)
                values[ids, row] = weight[ids] * (1_000_000_000 * tf // (1000 * tf + 12 * m[row]))
                scores = graph.scores(values)
                query, column = np.nonzero(scores >= least[:, None])
                doc = part.column("doc_id").to_numpy(zero_copy_only=False)[column]
                best = _first(*(np.concatenate(x) for x in zip(best, (query, doc, scores[query, column]), strict=True)), k)
                # A query that has k documents only takes those that score as high as the last of them.
                full = np.flatnonzero(np.bincount(best[0], minlength=queries) == k)
                least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(best[0], pa.int32()), pa.array(best[1], pa.int64()), pa.array(best[2], pa.int64())], ["query", "doc_id", "score"]
        )

    return postings.where("n > 0 and doc_id is not null").mapInArrow(run, "query int, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, block_words: int = 250_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest scores above 0 for each item.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored. Terms are runs
    of letters a-z (after A-Z are lower-cased), digits and characters beyond ASCII. A rare term
    counts more than a common one, more occurrences in a document count less and less, and long documents
    need more of them; all of it in whole numbers, so scores are the same on every machine. Equal scores
    are ordered by doc_id. A null or empty text has no terms. A document without doc_id counts in the
    statistics but isn't returned, one that is there twice ranks twice, and so does a repeated item.

    Queries are planned in blocks of about ``block_words`` words; each block reads the texts once.
    """
    spark = docs.sparkSession
    items = items.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / (4 * block_words)))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        names = spark.createDataFrame(
            [(i, n) for i, n in enumerate(rows.column("item_id").to_pylist())], items.select(F.lit(0).alias("query"), "item_id").schema
        )
        best = best_rows(_search(docs, rows.column("text").combine_chunks(), k), ["query"], [F.desc("score"), F.asc("doc_id")], k)
        best = best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = best if found is None else found.unionAll(best)
    return found
