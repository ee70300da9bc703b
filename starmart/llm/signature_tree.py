"""Links between similar sets, found by walking a tree of signatures with itself.

A leaf holds a few sets that start alike. Every node has the bitmap of all
tokens below it, OR-combined, and the range of their sizes. A pair of nodes
is left out if even the largest overlap that its bitmaps allow is too small
for its smallest sets, or if all its sets are connected already.
"""

from __future__ import annotations

import numpy as np

LEAF = 16


class SignatureTree:
    def __init__(self, sets: list[np.ndarray], percent: int, known: list | None = None):
        """``known``: a label per set; sets that share one count as connected."""
        self.sets, self.percent = sets, percent
        self.size = np.array([len(s) for s in sets], dtype=np.int64)
        self.parent = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []
        first: dict = {}
        for i, label in enumerate(known or ()):
            self.parent[i] = first.setdefault(label, i)
        self.order = np.array(sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i]))))
        bits = 1 << int(np.clip(2 * self.size.max(), 64, 8192) - 1).bit_length()
        self.maps = np.zeros((len(sets), bits // 64), dtype=np.uint64)
        for i, own in enumerate(sets):
            flags = np.zeros(bits, dtype=np.uint8)
            flags[(own & np.uint64(bits - 1)).astype(np.int64)] = 1
            self.maps[i] = np.packbits(flags).view(np.uint64)
        #: Tokens that share their bit with another one of the same set.
        self.hidden = self.size - np.bitwise_count(self.maps).sum(axis=1, dtype=np.int64)
        self.nodes: dict[tuple[int, int], tuple] = {}

    def node(self, begin: int, end: int) -> tuple[np.ndarray, int, int, int]:
        """The OR of the bitmaps, smallest and largest size, most hidden tokens."""
        if (begin, end) not in self.nodes:
            rows = self.order[begin:end]
            self.nodes[begin, end] = (np.bitwise_or.reduce(self.maps[rows], axis=0), int(self.size[rows].min()),
                                      int(self.size[rows].max()), int(self.hidden[rows].max()))
        return self.nodes[begin, end]

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = int(self.parent[i])
        return i

    def connected(self, *spans: tuple[int, int]) -> bool:
        rows = np.concatenate([self.order[b:e] for b, e in spans])
        top = self.root(int(rows[0]))
        return all(self.parent[i] == top or self.root(int(i)) == top for i in rows)

    def possible(self, overlap, a, b):
        """Whether sets of sizes a and b with at most this overlap can be similar."""
        return (100 + self.percent) * overlap >= self.percent * (a + b)

    def walk(self) -> list[tuple[int, int]]:
        """Links that connect all similar sets, directly or through others."""
        pairs = [((0, len(self.sets)), (0, len(self.sets)))]
        while pairs:
            one, two = pairs.pop()
            bits, low, high, hidden = self.node(*one)
            bits2, low2, high2, hidden2 = self.node(*two)
            if 100 * high < self.percent * low2 or 100 * high2 < self.percent * low:
                continue
            overlap = min(int(np.bitwise_count(bits & bits2).sum()) + min(hidden, hidden2), high, high2)
            if not self.possible(overlap, low, low2) or self.connected(one, two):
                continue
            if one[1] - one[0] <= LEAF and two[1] - two[0] <= LEAF:
                self._compare(one, two)
                continue
            halves = [self._halves(*one), self._halves(*two)]
            if one == two:
                left, right = halves[0]
                pairs += [(left, right), (right, right), (left, left)]
            else:
                pairs += [(x, y) for x in halves[0] for y in halves[1]]
        return self.links

    @staticmethod
    def _halves(begin: int, end: int) -> list[tuple[int, int]]:
        if end - begin <= LEAF:
            return [(begin, end)]
        middle = (begin + end) // 2
        return [(begin, middle), (middle, end)]

    def _compare(self, one: tuple[int, int], two: tuple[int, int]) -> None:
        rows, cols = self.order[slice(*one)], self.order[slice(*two)]
        shared = np.bitwise_count(self.maps[rows][:, None] & self.maps[cols][None]).sum(axis=2, dtype=np.int64)
        shared += np.minimum(self.hidden[rows][:, None], self.hidden[cols][None])
        likely = self.possible(np.minimum(shared, np.minimum(self.size[rows][:, None], self.size[cols][None])),
                               self.size[rows][:, None], self.size[cols][None])
        for x, y in np.argwhere(likely).tolist():
            i, j = int(rows[x]), int(cols[y])
            if (one == two and x >= y) or self.root(i) == self.root(j):
                continue
            small, large = sorted((self.sets[i], self.sets[j]), key=len)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            overlap = int((large[at] == small).sum())
            if 100 * overlap >= self.percent * (len(small) + len(large) - overlap):
                self.parent[self.root(j)] = self.root(i)
                self.links.append((i, j))
