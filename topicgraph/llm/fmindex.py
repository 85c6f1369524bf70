"""A compressed full-text index of word sequences: Burrows-Wheeler transform and wavelet matrix.

Backward search extends a match to the left, one word at a time, and counts the word in the
transform before the match's interval. The counts come from a wavelet matrix: one packed bit
vector for each bit of the words' numbers. Many sequences are searched in step, so every
operation is one on whole arrays.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits that count how many are set before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)].astype(np.int32)

    def count(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    """Counts any symbol before any place of a sequence."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The place after all levels; from that of place 0 it differs by the count."""
        for bit, vector, zeros in self.levels:
            ones = vector.count(place)
            place = np.where(symbol >> bit & 1, zeros + ones, place - ones)
        return place


class Index:
    """Index of several sequences of ``symbols`` (dense numbers from 1), each from first[i] to first[i + 1].

    ``window`` is the longest match that is told apart.
    """

    def __init__(self, symbols: np.ndarray, first: np.ndarray, window: int):
        sizes = np.diff(first)
        ends = np.cumsum(sizes + 1) - 1
        self.start = ends - sizes
        text = np.zeros(int(ends[-1]) + 1, np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = symbols
        size = int(symbols.max()) + 1

        # Sort all suffixes by their first `window` words or more; each sequence's end is unlike any other.
        rank = text + len(ends)
        rank[ends] = np.arange(len(ends))
        reach, short, ranks = 1, window - 1, {1: rank}
        while reach < window:
            pair = rank << 32 | np.r_[rank[reach:], np.zeros(min(reach, len(rank)), np.int64)][: len(rank)]
            rank = np.unique(pair, return_inverse=True)[1]
            reach *= 2
            ranks[reach] = rank
        self.order = np.argsort(rank, kind="stable")
        self.from_, self.to = self._alike(ranks, short)
        self.whole, _ = self._alike(ranks, window)

        self.matrix = WaveletMatrix(text[self.order - 1], size)
        every = np.arange(size)
        smaller = np.r_[0, np.cumsum(np.bincount(text, minlength=size))[:-1]]
        self.shift = smaller - self.matrix.descend(every, np.zeros(size, np.int64))
        self.text, self.window = text, window

    def _alike(self, ranks: dict[int, np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each place in the order, the bounds of the suffixes that share its first ``length`` words."""
        half = 1 << (length.bit_length() - 1)
        a = ranks[half][self.order]
        b = ranks[half][np.minimum(self.order + length - half, len(self.order) - 1)]
        new = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]
        starts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        return starts[group], np.r_[starts[1:], len(new)][group]

    def windows(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stream the indexed sequences through the index: (sequence, place, interval's first suffix) for each
        place from which ``window`` words match. Matches grow to the left and lose their last word when
        they are longer than that, so each word costs one step."""
        live = np.argsort(-sizes, kind="stable")
        low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(self.text), np.int64)
        found = []
        for step in range(int(sizes.max(initial=0))):
            live = live[: np.searchsorted(-sizes[live], -step, "left")]
            place = sizes[live] - 1 - step
            word = self.text[self.start[live] + place]
            a, b = low[live], high[live]
            if step >= self.window:
                a, b = self.from_[a], self.to[b - 1]
            a, b = (self.shift[word] + self.matrix.descend(word, x) for x in (a, b))
            low[live], high[live] = a, b
            if step + 1 >= self.window:
                matched = b > a
                found.append((live[matched], place[matched], a[matched]))
        if not found:
            return (np.empty(0, np.int64),) * 3
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def least(self, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The smallest owner of the sequences that hold the ``window`` words at these places in the order."""
        of_suffix = np.repeat(owner, np.diff(np.r_[self.start, len(self.text)]))[self.order]
        starts = np.unique(self.whole)
        return np.minimum.reduceat(of_suffix, starts)[np.searchsorted(starts, self.whole[at])]
