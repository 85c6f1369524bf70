"""Token ids of a corpus in grammar-compressed shards that read back document by document.

Texts are encoded in the order of their ids. In each block of a shard, Re-Pair replaces the
most frequent neighbouring ids by new symbols, again and again, and what is stored is the rules,
how many ids each symbol stands for, and the remaining symbols. No rule crosses the end of a
document, so any document can be decoded by itself from its own symbols.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from topicgraph.llm.words import gather, text_slices, utf8

FILE_SCHEMA = """shard int, block int, doc_ids array<bigint>, n_tokens array<int>, n_symbols array<int>,
    base int, rules binary, lengths binary, symbols binary"""
#: A pair of symbols is frequent if a block has it so many times.
LEAST_COUNT = 8
#: Distinct word stems of which the ids are kept, about 40 bytes each.
PIECES = 500_000
SLICE_BYTES = 8 << 20
#: ASCII punctuation that is a token of its own after a letter or digit: all but the apostrophe.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Letters that stay a single letter in every normal form and in lower case, unlike a capital I with a dot.
LETTERS = (
    r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}\x{391}-\x{3A1}\x{3A3}-\x{3CE}\x{400}-\x{481}\x{48A}-\x{52F}"
    r"\x{3041}-\x{3096}\x{30A1}-\x{30FA}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}"
)


class Encoder:
    """Encodes texts by their distinct words, for BPE tokenizers whose tokens never cross white space
    and mark the end of a word, and that merge the lower-case ASCII letters of a word as they are.

    A word is a stem and the punctuation after it, which never shares a token with it. The ids
    of stems met before are kept in flat arrays: ``names[k]`` has ``ids[ends[k]:ends[k + 1]]``.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.base = self.tokenizer.get_vocab_size()
        suffix = self.tokenizer.model.end_of_word_suffix
        self.closes = np.array([(self.tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(self.base)])
        self.special = [str(t.content).lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # For words of small letters, which need no normalization, and those of ASCII letters, which need no splitting either.
        self.small, self.merges = Tokenizer(self.tokenizer.model), Tokenizer(self.tokenizer.model)
        self.small.pre_tokenizer, self.merges.pre_tokenizer = self.tokenizer.pre_tokenizer, WhitespaceSplit()
        self.names, self.ids, self.ends = pa.array([], pa.string()), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def forget(self, but: int) -> None:
        """Drop all stems but those met first, which are mostly the common ones."""
        self.ids, self.ends = self.ids[: self.ends[but]].copy(), self.ends[: but + 1].copy()
        self.names = pa.concat_arrays([self.names[:but], pa.array([], pa.string())])

    @staticmethod
    def _encode_words(tokenizer: Tokenizer, words: pa.Array, together: int = 1) -> Iterator[list[int]]:
        names = words.to_pylist()
        texts = [" ".join(names[k : k + together]) for k in range(0, len(names), together)]
        return (e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _split(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The stems of words, in lower case where that changes no id, and what follows each."""
        # Beyond ASCII, a capital and an accent may stay apart where the small letter and the accent become one.
        lower = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
        plain = pa.array(np.ones(len(words), bool))
        raw, at = utf8(lower)
        text = raw.tobytes().lower()
        for token in self.special:
            if not token.isascii() or token.encode() in text:
                plain = pc.and_(plain, pc.invert(pc.match_substring(lower, token, ignore_case=True)))
        stems = pc.ascii_rtrim(lower, MARKS)
        cut = pc.and_(pc.and_(plain, pc.not_equal(stems, lower)), pc.match_substring_regex(stems, f"[0-9{LETTERS}]$"))
        length = pc.binary_length(stems).to_numpy()
        size = np.where(cut.to_numpy(zero_copy_only=False), np.diff(at) - length, 0)
        places = np.r_[0, np.cumsum(size)].astype(np.int32)
        tails = pa.StringArray.from_buffers(len(words), pa.py_buffer(places), pa.py_buffer(gather(raw, at[:-1] + length, size)))
        return pc.if_else(cut, stems, pc.if_else(plain, lower, words)), tails

    def _learn(self, pieces: pa.Array) -> pa.Array:
        """Encode and keep ``pieces``; returns them in the order in which they are kept."""
        # A string of letters is one word to the tokenizer, so many can be encoded together and told apart by their ends.
        ascii_, letters = pc.ascii_is_alpha(pieces), pc.match_substring_regex(pieces, f"^[{LETTERS}]+$")
        easy, plain = pieces.filter(ascii_), pieces.filter(pc.and_not(letters, ascii_))
        odd = pieces.filter(pc.invert(letters))
        together = chain(self._encode_words(self.merges, easy, 50), self._encode_words(self.small, pc.utf8_lower(plain), 50))
        ids = np.fromiter(chain.from_iterable(together), np.uint32)
        each = list(self._encode_words(self.tokenizer, odd))
        sizes = np.r_[np.diff(np.r_[0, np.flatnonzero(self.closes[ids]) + 1]), np.fromiter(map(len, each), np.int64)]
        kept = pa.concat_arrays([easy, plain, odd])
        self.names = pa.concat_arrays([self.names, kept])
        self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum(sizes)].astype(np.int64)
        self.ids = np.r_[self.ids, ids, np.fromiter(chain.from_iterable(each), np.uint32)]
        return kept

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each text has. Null counts as empty."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        flat = words.flatten().dictionary_encode()
        parts = pa.concat_arrays(self._split(flat.dictionary)).dictionary_encode()
        if len(self.names) > PIECES:
            self.forget(but=PIECES // 2)
        known, before = pc.index_in(parts.dictionary, self.names), len(self.names)
        learned = self._learn(parts.dictionary.filter(known.is_null()))
        places = pc.coalesce(known, pc.add(pc.index_in(parts.dictionary, learned), pa.scalar(before, pa.int32())))
        rows = places.to_numpy()[parts.indices.to_numpy()].reshape(2, -1).T.ravel()
        start, size = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        # The ids of this batch's distinct words, then of all its words in turn.
        own, size = gather(self.ids, start, size), size.reshape(-1, 2).sum(axis=1)
        at = flat.indices.to_numpy()
        ids, upto = gather(own, (np.cumsum(size) - size)[at], size[at]), np.r_[0, np.cumsum(size[at])]
        return ids, np.diff(upto[np.r_[0, np.cumsum(pc.list_value_length(words).to_numpy())]])


def _linked(symbols: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols with the places after and before each; the place behind them all stands for none."""
    n = len(symbols)
    after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    after[:n][last] = n
    before[0], before[1:n][last[:-1]] = n, n
    return np.r_[symbols, 0].astype(np.uint32), after, before


def compress(ids: np.ndarray, last: np.ndarray, base: int, least: int = LEAST_COUNT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: (rules, symbols, ends). Rule k stands for symbol ``base + k``; ``last`` marks each document's
    last id and ``ends`` are the ends of the documents in the symbols.

    Goes on until no pair occurs ``least`` times. All pairs that reach a limit are replaced together,
    and the limit is halved when there are none left; where two of them overlap, the more frequent one
    is taken. The symbols are a linked list, closed up when the limit is lowered. A pair only loses occurrences after
    the round in which its newer symbol was made, so it is counted again only once the limit has come down to its last count.
    """
    n = left = len(ids)
    symbol, after, before = _linked(ids, last)
    new = np.iinfo(np.int32).max
    alive, bound = np.ones(n, bool), np.where(after[:n] < n, new, 0).astype(np.int32)
    rank, made, count, limit = np.zeros(n + 1, np.uint64), [], 0, new
    at = np.flatnonzero(bound)
    while True:
        if len(at):
            pairs = symbol[at].astype(np.uint64) << np.uint64(32) | symbol[after[at]]
            bits = max(int(len(at)).bit_length(), 8)
            slot = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)
            # A slot may hold several pairs, so its count is an upper bound.
            bound[at] = many = np.bincount(slot, minlength=1 << bits)[slot]
        some = many >= limit if len(at) else np.zeros(0, bool)
        if not some.any():
            highest = int(bound.max(initial=0))
            if highest < least:
                break
            limit = max(min(limit, highest + 1) // 2, least)
            if left < 0.9 * n:
                bound = bound[alive]
                symbol, after, before = _linked(symbol[:n][alive], after[:n][alive] == n)
                n, alive, rank = left, np.ones(left, bool), np.zeros(left + 1, np.uint64)
            at = np.flatnonzero(bound >= limit)
            continue
        at = at[some]
        chosen, inverse, times = np.unique(pairs[some], return_inverse=True, return_counts=True)
        bound[at] = times[inverse]
        good = times >= limit
        order = np.cumsum(good) - 1
        frequent = at = at[good[inverse]]
        if not len(at):
            continue
        which = order[inverse[good[inverse]]]
        chosen, times = chosen[good], times[good]
        place = np.empty(len(chosen), np.int64)
        place[np.argsort(-times, kind="stable")] = np.arange(len(chosen), 0, -1)
        # Equal pairs that overlap, as in a run of one id, are told apart by a hash of their position.
        spread = at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        weight, taken = place[which].astype(np.uint64) << np.uint64(32) | spread | np.uint64(1), []
        while len(at):
            rank[at] = weight
            best = (weight > rank[before[at]]) & (weight > rank[after[at]])
            first, second = at[best], after[at[best]]
            taken.append((first, which[best]))
            rank[at] = 0
            rank[first] = rank[second] = 1
            free = (rank[at] == 0) & (rank[after[at]] == 0)
            rank[first] = rank[second] = 0
            at, which, weight = at[free], which[free], weight[free]
        first, which = (np.concatenate(x) for x in zip(*taken, strict=True))
        second = after[first]
        alive[second], bound[second] = False, 0
        symbol[first] = base + count + which
        after[first] = after[second]
        before[after[first]] = first
        before[n] = n
        prior = before[first]
        prior = prior[prior < n]
        bound[prior] = new
        bound[first] = np.where(after[first] < n, new, 0)
        # Only pairs left over and those with a new symbol can reach the limit now.
        rank[frequent] = 1
        at = np.concatenate([frequent[bound[frequent] >= limit], prior[(rank[prior] == 0) & (bound[prior] >= limit)]])
        rank[frequent] = 0
        left -= len(first)
        made.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1))
        count += len(chosen)
    grammar = np.concatenate(made).astype(np.uint32) if made else np.empty((0, 2), np.uint32)
    return grammar, symbol[:n][alive], np.flatnonzero(after[:n][alive] == n) + 1


def _rounds(rules: np.ndarray, base: int) -> Iterator[slice]:
    """Runs of rules that only use symbols from before the run."""
    newest, start = rules.max(axis=1, initial=0).astype(np.int64) - base, 0
    while start < len(rules):
        later = newest[start:] >= start
        end = start + int(np.argmax(later)) if later.any() else len(rules)
        yield slice(start, end)
        start = end


def expansion_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    size = np.ones(base + len(rules), np.int64)
    for part in _rounds(rules, base):
        size[base + part.start : base + part.stop] = size[rules[part]].sum(axis=1)
    return size[base:]


def decode(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, base: int) -> np.ndarray:
    """The ids that ``symbols`` stand for: of a block, a document or any part of one."""
    start = np.r_[np.arange(base), base + np.cumsum(lengths) - lengths]
    size = np.r_[np.ones(base, np.int64), lengths]
    flat = np.zeros(base + int(lengths.sum()), np.uint32)
    flat[:base] = np.arange(base)
    for part in _rounds(rules, base):
        halves = rules[part].ravel()
        text = gather(flat, start[halves], size[halves])
        flat[start[base + part.start] :][: len(text)] = text
    return gather(flat, start[symbols], size[symbols])


_encoders: dict[str, Encoder] = {}


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, ordered: bool = True, block_tokens: int = 2_000_000
) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write it below ``path``, with ``end_id`` after each.

    ``tokenizer`` is a file of the tokenizers library, there on every executor, whose tokens never
    cross white space. Documents go in ascending order of doc_id (null first, ties by text), or in
    the order in which they come if not ``ordered``. A null text counts as empty. A block has about
    ``block_tokens`` ids, or one document if that has more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, Encoder(tokenizer))
        shard, block, held, size = TaskContext.get().partitionId(), 0, [], 0
        for part in text_slices(batches, limit=SLICE_BYTES):
            ids, counts = encoder.encode(part.column("text"))
            full = np.insert(ids, np.cumsum(counts), end_id)
            held.append((part.column("doc_id"), full, counts + 1))
            size += len(full)
            if size >= block_tokens:
                yield _block(shard, block, held, encoder.base)
                block, held, size = block + 1, [], 0
        if held:
            yield _block(shard, block, held, encoder.base)
        # Spark keeps its Python processes for other stages, which need the memory. The stems are few and serve the next partition.
        held.clear()
        pa.default_memory_pool().release_unused()

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if ordered:
        tie = F.xxhash64("text")
        docs = docs.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    docs.mapInArrow(run, FILE_SCHEMA).write.mode("overwrite").parquet(path)


def _kind(symbols: int) -> type:
    """The number type that a block with so many different symbols is stored in."""
    return np.uint16 if symbols <= 1 << 16 else np.uint32


def _block(shard: int, block: int, held: list, base: int) -> pa.RecordBatch:
    ids, counts = np.concatenate([x[1] for x in held]), np.concatenate([x[2] for x in held])
    doc_ids = pa.concat_arrays([x[0] for x in held])
    last = np.zeros(len(ids), bool)
    last[np.cumsum(counts) - 1] = True
    rules, symbols, ends = compress(ids, last, base)
    kind = _kind(base + len(rules))
    one = lambda x, t: pa.array([x], t)
    numbers = lambda x, t: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, t))
    return pa.RecordBatch.from_arrays([
        one(shard, pa.int32()), one(block, pa.int32()),
        numbers(doc_ids, pa.int64()), numbers(counts, pa.int32()), numbers(np.diff(np.r_[0, ends]), pa.int32()),
        one(base, pa.int32()), one(rules.astype(kind).tobytes(), pa.binary()),
        one(expansion_lengths(rules, base).astype(np.uint32).tobytes(), pa.binary()), one(symbols.astype(kind).tobytes(), pa.binary()),
    ], ["shard", "block", "doc_ids", "n_tokens", "n_symbols", "base", "rules", "lengths", "symbols"])


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Each stored block: its row, its rules, their expansion lengths and its symbols."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            lengths = np.frombuffer(row["lengths"], np.uint32).astype(np.int64)
            kind = _kind(row["base"] + len(lengths))
            yield row, np.frombuffer(row["rules"], kind).reshape(-1, 2), lengths, np.frombuffer(row["symbols"], kind)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document stored below ``path``, from its decoded ids.

    ``start`` is the number of ids of all documents before it, and ``ids_crc32`` the checksum of its
    ids as little-endian 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, rules, lengths, symbols in read_blocks(batches):
            raw = decode(symbols, rules, lengths, row["base"]).astype("<u4").tobytes()
            counts = np.array(row["n_tokens"], np.int64)
            ends = np.cumsum(counts)
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
            n = len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, row[c], np.int32)) for c in ("shard", "block")]
                + [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                ["shard", "block", "doc_id", "at", "n_tokens", "ids_crc32"],
            )

    stored = spark.read.parquet(path)
    blocks = stored.select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n"))
    upto = lambda *by: F.sum("n").over(Window.partitionBy(*by[:-1]).orderBy(by[-1])) - F.col("n")
    shards = blocks.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", upto("shard").alias("shard_start"))
    begins = blocks.select("shard", "block", upto("shard", "block").alias("block_start")).join(shards, "shard")
    found = stored.mapInArrow(run, "shard int, block int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(begins, ["shard", "block"]).select(
        "doc_id", (F.col("shard_start") + F.col("block_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
