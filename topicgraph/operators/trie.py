"""A dictionary as a trie in one sorted array, which finds the words in a whole column of text at once.

An edge leads from a node by a character to the next node. Edges are numbered level by level, so the
array of (node, character) is sorted, and the edge at place k leads to node k + 1. A search starts at every
character and goes on only where a word begins so: a long word costs nothing where its beginning doesn't occur.
"""

from __future__ import annotations

import numpy as np

CHARACTER_BITS = 21


def characters(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


class Trie:
    """Finds non-empty ``words``; a word is known by its place in the list."""

    def __init__(self, words: list[str]):
        text, size = characters("".join(words)), np.array([len(w) for w in words], np.int64)
        start = np.cumsum(size) - size
        edges, last = [], [np.full(1, -1)]
        node, word, made = np.zeros(len(words), np.int64), np.arange(len(words)), 0
        depth = 0
        while len(word):
            level, place = np.unique(node << CHARACTER_BITS | text[start[word] + depth], return_inverse=True)
            node, depth = made + place + 1, depth + 1
            made += len(level)
            edges.append(level)
            here, ends = np.full(len(level), -1), size[word] == depth
            here[place[ends]] = word[ends]
            last.append(here)
            node, word = node[~ends], word[~ends]
        self.edges = np.concatenate(edges) if edges else np.empty(0, np.int64)
        #: Where the edges of each level begin.
        self.level = np.cumsum([0, *map(len, edges)]).tolist()
        #: For each node the word that ends there, or -1.
        self.word = np.concatenate(last)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, word) of all words in ``text`` (code points), by start, then length."""
        found = [(np.empty(0, np.int64),) * 3]
        at, node, depth = np.arange(len(text)), np.zeros(len(text), np.int64), 0
        for first, end in zip(self.level, self.level[1:]):
            key, edges = node << CHARACTER_BITS | text[at + depth], self.edges[first:end]
            place = np.minimum(np.searchsorted(edges, key), len(edges) - 1)
            goes_on = edges[place] == key
            at, node, depth = at[goes_on], first + place[goes_on] + 1, depth + 1
            ends = self.word[node] >= 0
            found.append((at[ends], np.full(int(ends.sum()), depth), self.word[node[ends]]))
            inside = at + depth < len(text)
            at, node = at[inside], node[inside]
            if not len(at):
                break
        start, size, word = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((size, start))
        return start[order], size[order], word[order]
