"""Benchmark decontamination: find test items' words inside training texts with a suffix automaton.

The items' words become one generalised suffix automaton, which knows every run of words of
every item. A text's words are streamed through it; after each word the automaton's state
tells the longest run that ends here and occurs in an item. From ``window`` words on (or the
whole of a shorter item) the run is a hit, and the state names the items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.llm.words import LETTERS_DIGITS, Words, text_slices, utf8
from topicgraph.session import cut_lineage


class Automaton:
    """Generalised suffix automaton over the word sequences of a bounded block of items."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.length, self.link, self.step = [0], [-1], [{}]
        whole = []
        for name, words in items:
            state = 0
            for word in words:
                state = self._add(state, word)
            if 0 < len(words) < window:
                whole.append((name, len(words), state))
        self.shortest = min([window, *(n for _, n, _ in whole)])
        # The state of the last `window` words of a longer run, and the items that hold them.
        at = self.reduced = [0] * len(self.length)
        for state in sorted(range(1, len(at)), key=self.length.__getitem__):
            up = self.link[state]
            at[state] = at[up] if self.length[up] >= window else state
        self.items: dict[int, set[str]] = {}
        for name, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.step[state][word]
                if i + 1 >= window:
                    self.items.setdefault(at[state], set()).add(name)
        # Items shorter than a window that end a run: those of the state itself and of its suffixes.
        self.short: dict[int, list[tuple[int, str]]] = {}
        for name, n, state in whole:
            self.short.setdefault(state, []).append((n, name))
        if whole:
            for state in sorted(range(1, len(at)), key=self.length.__getitem__):
                if above := self.short.get(self.link[state]):
                    self.short[state] = self.short.get(state, []) + above
        self.words = np.sort(np.array(list({w for _, words in items for w in words}), np.uint64))

    def _add(self, last: int, word: int) -> int:
        """The state of the run that ``word`` extends, made if it is new."""
        length, link, step = self.length, self.link, self.step
        known = step[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is None:
            new = self._state(length[last] + 1, 0, {})
            while last >= 0 and word not in step[last]:
                step[last][word] = new
                last = link[last]
            if last < 0:
                return new
            known = step[last][word]
            if length[known] == length[last] + 1:
                link[new] = known
                return new
        else:
            new = None
        part = self._state(length[last] + 1, link[known], dict(step[known]))
        link[known] = part
        while last >= 0 and step[last].get(word) == known:
            step[last][word] = part
            last = link[last]
        if new is None:
            return part
        link[new] = part
        return new

    def _state(self, length: int, link: int, step: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.length) - 1

    def hits(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Disjoint ranges of the words that item windows cover, and the items of those windows."""
        length, link, step, window = self.length, self.link, self.step, self.window
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = matched = 0
        for i, word in enumerate(words):
            to = step[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = step[state].get(word)
            if to is None:
                continue
            state, matched = to, matched + 1
            covers = 0
            if matched >= window:
                covers = matched
                found |= self.items[self.reduced[state]]
            for n, name in self.short.get(state, ()):
                if n <= matched:
                    covers = max(covers, n)
                    found.add(name)
            if covers:
                low = i + 1 - covers
                while spans and spans[-1][1] >= low:
                    low = min(low, spans.pop()[0])
                spans.append((low, i + 1))
        return spans, found


def _blocks(items: DataFrame, block_words: int, window: int) -> Iterator[Automaton]:
    """An automaton for each bounded block of the items; a small test set is one block."""
    items = items.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / (4 * block_words)))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        words = Words(rows.column("text").combine_chunks(), LETTERS_DIGITS, lower=True)
        hashes, first = words.hashes().tolist(), words.first.tolist()
        names = rows.column("item_id").to_pylist()
        yield Automaton([(n, hashes[first[i] : first[i + 1]]) for i, n in enumerate(names)], window)


def find_items(docs: DataFrame, items: DataFrame, window: int = 13, block_words: int = 250_000) -> DataFrame:
    """``docs`` with n_words, hit_spans and hit_items: which words of each text occur in test items.

    ``docs`` needs a column text and ``items`` the columns item_id and text. Words are runs of
    letters a-z (after A-Z are lower-cased), digits and characters beyond ASCII. A span is
    [start, end) in words; spans are disjoint and in order. ``hit_items`` are the ids, as sorted
    strings, of items of which a run of ``window`` words (the whole, if shorter) occurs. Null
    and empty texts have no words, and items without words hit nothing. Columns of ``docs``
    with the names of the new ones are replaced.

    What each task gets is the automaton of at most about ``block_words`` item words. A larger
    test set is dealt into such blocks, and the texts pass through them one after the other.
    """
    docs = docs.drop("n_words", "hit_spans", "hit_items").withColumns({
        "n_words": F.lit(0).cast("bigint"),
        "hit_spans": F.array().cast("array<struct<start:bigint,end:bigint>>"),
        "hit_items": F.array().cast("array<string>"),
    })
    for k, automaton in enumerate(_blocks(items, block_words, window)):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for part in text_slices(batches):
                yield _marked(part, automaton)

        docs = (cut_lineage(docs) if k else docs).mapInArrow(run, docs.schema)
    span = "struct<start:bigint,end:bigint>"
    merged = F.expr(
        f"""aggregate(array_sort(hit_spans), cast(array() as array<{span}>), (a, x) ->
        if(size(a) > 0 and a[size(a) - 1].end >= x.start,
           concat(slice(a, 1, size(a) - 1), array(named_struct('start', a[size(a) - 1].start, 'end', greatest(a[size(a) - 1].end, x.end)))),
           concat(a, array(x))))"""
    )
    return docs.withColumns({"hit_spans": merged, "hit_items": F.array_sort(F.array_distinct("hit_items"))})


def _marked(part: pa.RecordBatch, automaton: Automaton) -> pa.RecordBatch:
    words = Words(part.column("text"), LETTERS_DIGITS, lower=True)
    hashes, first, counts = words.hashes(), words.first, words.counts()
    spans, names = part.column("hit_spans").to_pylist(), part.column("hit_items").to_pylist()
    if len(automaton.words):
        place = np.minimum(np.searchsorted(automaton.words, hashes), len(automaton.words) - 1)
        known = automaton.words[place] == hashes
        # A word that no item has ends every match, so only runs of known words are walked.
        cut = np.zeros(len(known) + 1, bool)
        cut[first] = True
        start = np.flatnonzero(known & (cut[:-1] | ~np.r_[False, known[:-1]]))
        end = np.flatnonzero(known & (cut[1:] | ~np.r_[known[1:], False])) + 1
        long = end - start >= automaton.shortest
        rows = np.searchsorted(first, start[long], "right") - 1
        for row, s, e in zip(rows.tolist(), start[long].tolist(), end[long].tolist(), strict=True):
            found, items = automaton.hits(hashes[s:e].tolist())
            spans[row] += [{"start": int(a + s - first[row]), "end": int(b + s - first[row])} for a, b in found]
            names[row] += sorted(items)
    new = {"n_words": pa.array(counts, pa.int64()), "hit_spans": spans, "hit_items": names}
    columns = [
        c if (x := new.get(n)) is None else x if isinstance(x, pa.Array) else pa.array(x, c.type)
        for n, c in zip(part.schema.names, part.columns, strict=True)
    ]
    return pa.RecordBatch.from_arrays(columns, part.schema.names)


def covered_words(spans: str = "hit_spans") -> F.Column:
    """How many words the spans of :func:`find_items` hold."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])


def clean_documents(docs: DataFrame, items: DataFrame, window: int = 13, max_share: float = 0.05) -> DataFrame:
    """``docs`` without those of whose words test items cover ``max_share`` or more."""
    marked = find_items(docs, items, window)
    covered = covered_words()
    return marked.where((covered == 0) | (covered / F.col("n_words") < max_share)).select(docs.columns)


def cut_spans(docs: DataFrame, items: DataFrame, window: int = 13, min_span: int = 13) -> DataFrame:
    """``docs`` with spans of ``min_span`` or more item words cut out of the texts that hold them."""
    marked = find_items(docs, items, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words(part.column("text"), LETTERS_DIGITS, lower=True)
            texts, begin = part.column("text").to_pylist(), utf8(part.column("text"))[1]
            for row, spans in enumerate(part.column("hit_spans").to_pylist()):
                if not (spans := [x for x in spans if x["end"] - x["start"] >= min_span]):
                    continue
                raw, at, kept = texts[row].encode(), 0, []
                low = words.start[words.first[row] : words.first[row + 1]] - begin[row]
                high = words.end[words.first[row] : words.first[row + 1]] - begin[row]
                for x in spans:
                    kept.append(raw[at : low[x["start"]]])
                    at = high[x["end"] - 1]
                texts[row] = b"".join([*kept, raw[at:]]).decode()
            i = part.schema.get_field_index("text")
            yield part.set_column(i, "text", pa.array(texts, part.schema.field(i).type))

    return marked.mapInArrow(run, marked.schema).select(docs.columns)

