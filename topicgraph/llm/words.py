"""Words of whole Arrow text columns as NumPy arrays.

The corpus operators cut billions of words; doing it a column at a time keeps the work
at a few nanoseconds a byte. A word is a run of bytes that a table marks as word bytes;
every byte of a multi-byte UTF-8 character has the same mark, so words never cut one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 18

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, small letters and every character beyond ASCII.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[0x30:0x3A] = LETTERS_DIGITS[0x61:0x7B] = LETTERS_DIGITS[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or one row if that is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and the last ends. Null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, places, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """values[start:start + size] of every range, one after the other."""
    full = size > 0
    start, size = start[full], size[full]
    at = np.ones(int(size.sum()), np.int64)
    if len(size):
        ends = np.cumsum(size)
        at[0] = start[0]
        at[ends[:-1]] = start[1:] - start[:-1] - size[:-1] + 1
    return values[np.cumsum(at)]


def powers(n: int, base: np.uint64) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_UP, _DOWN = powers(1 << 16, _ODD), powers(1 << 16, _INVERSE)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if n > len(_UP):
        size = 1 << int(n).bit_length()
        _UP, _DOWN = powers(size, _ODD), powers(size, _INVERSE)
    return _UP, _DOWN


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values in each range [start, end): equal runs have equal hashes."""
    up, down = _tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


class Words:
    """The words of a column: word i of the column is bytes start[i] to end[i] of data, and
    row r has words first[r] to first[r + 1]."""

    def __init__(self, texts: pa.Array, marks: np.ndarray, lower: bool = False):
        data, offsets = utf8(texts)
        self.data = LOWER[data] if lower else data
        inside = marks[self.data]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        before = np.empty(len(data), bool)
        before[:1], before[1:] = False, inside[:-1]
        before[edges] = False
        self.start = np.flatnonzero(inside & ~before)
        after = before
        after[-1:], after[:-1] = False, inside[1:]
        after[edges - 1] = False
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, offsets)

    def counts(self) -> np.ndarray:
        """Words of each row."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        out = np.empty(len(self.start), np.uint64)
        for a in range(0, len(out), _BLOCK):
            s, e = self.start[a : a + _BLOCK], self.end[a : a + _BLOCK]
            out[a : a + _BLOCK] = run_hashes(_BYTE[self.data[s[0] : e[-1]]], s - s[0], e - s[0])
        return out

    def joined(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """All words, one space after each, and where each begins and ends in that."""
        size = self.end - self.start
        end = np.cumsum(size + 1) - 1
        start = end - size
        out = np.full(int(end[-1]) + 1 if len(end) else 0, 0x20, np.uint8)
        shift = np.repeat(self.start - start, size)
        at = np.arange(len(shift)) + np.repeat(np.arange(len(size)), size)
        out[at] = self.data[at + shift]
        return out.tobytes(), start, end
