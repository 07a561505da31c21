"""An R-tree over count vectors that finds the pairs whose overlap may be large.

A set's count vector says how many of its elements fall into each of a fixed
number of hash groups.  Two sets share at most the sum, over the groups, of the
smaller of their two counts.  The same sum over the largest counts below two
tree nodes bounds every pair of sets below them, so whole branches drop out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LEAF = 32


def may_link(bound: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether an overlap of ``bound`` is enough for a Jaccard similarity of ``percent``/100."""
    return bound * (100 + percent) >= percent * (sizes_a + sizes_b)


def fold(counts: np.ndarray, groups: int) -> np.ndarray:
    """Count vectors (one a row) over fewer groups; both numbers of groups are powers of two."""
    return counts.reshape(len(counts), -1, groups).sum(axis=1, dtype=np.int64)


def overlap_bounds(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """The most elements that each pair of sets can share, by their count vectors of one byte a group.

    Of two vectors with different numbers of groups the finer one is folded.
    """
    widths = np.array([[len(x), len(y)] for x, y in zip(a, b, strict=True)]).reshape(-1, 2)
    out = np.zeros(len(widths), np.int64)
    for width_a, width_b in np.unique(widths, axis=0):
        rows = np.flatnonzero((widths == (width_a, width_b)).all(axis=1))
        groups = min(width_a, width_b)
        sides = (np.frombuffer(b"".join(x[i] for i in rows), np.uint8).reshape(-1, w) for x, w in ((a, width_a), (b, width_b)))
        out[rows] = np.minimum(*(fold(x, groups) for x in sides)).sum(axis=1)
    return out


class CountTree:
    """Points packed into leaves by set size and then by their counts; inner nodes hold the largest counts below."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.counts, self.sizes = counts.astype(np.int32), sizes.astype(np.int64)
        slab = LEAF * max(1, int(np.sqrt(len(sizes) / LEAF)))
        by_size = np.argsort(self.sizes, kind="stable")
        order = []
        for i in range(0, len(by_size), slab):
            part = by_size[i : i + slab]
            widest = np.argmax(self.counts[part].std(axis=0)) if len(part) > LEAF else 0
            order.append(part[np.argsort(self.counts[part, widest], kind="stable")])
        order = np.concatenate(order) if order else by_size
        self.leaves = [order[i : i + LEAF] for i in range(0, len(order), LEAF)]
        #: levels[0] has the leaves' boxes, the last level one root: largest counts, smallest and largest set.
        self.levels = [self._boxes([(self.counts[x].max(0), self.sizes[x].min(), self.sizes[x].max()) for x in self.leaves])]
        while len(self.levels[-1][1]) > 1:
            most, least, largest = self.levels[-1]
            self.levels.append(
                self._boxes([(most[i : i + LEAF].max(0), least[i : i + LEAF].min(), largest[i : i + LEAF].max()) for i in range(0, len(least), LEAF)])
            )

    @staticmethod
    def _boxes(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])

    def join(self, other: CountTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of points, in this tree and in ``other``, that may be similar. A tree joined with itself gives each pair once."""
        same = self is other
        top_a, top_b = len(self.levels) - 1, len(other.levels) - 1
        open_pairs = [(top_a, 0, top_b, 0)]
        while open_pairs:
            level_a, a, level_b, b = open_pairs.pop()
            most_a, least_a, largest_a = (x[a] for x in self.levels[level_a])
            most_b, least_b, largest_b = (x[b] for x in other.levels[level_b])
            if 100 * largest_a < percent * least_b or 100 * largest_b < percent * least_a:
                continue
            if not may_link(np.minimum(most_a, most_b).sum(), least_a, least_b, percent):
                continue
            if level_a == level_b == 0:
                rows_a, rows_b = self.leaves[a], other.leaves[b]
                bound = np.minimum(self.counts[rows_a][:, None], other.counts[rows_b][None]).sum(axis=2)
                found = may_link(bound, self.sizes[rows_a][:, None], other.sizes[rows_b][None], percent)
                if same and a == b:
                    found = np.triu(found, 1)
                i, j = np.nonzero(found)
                yield rows_a[i], rows_b[j]
            elif level_a >= level_b:
                for k in range(a * LEAF, min((a + 1) * LEAF, len(self.levels[level_a - 1][1]))):
                    if same and level_a == level_b:
                        open_pairs += [(level_a - 1, k, level_b - 1, m) for m in range(b * LEAF, min((b + 1) * LEAF, len(other.levels[level_b - 1][1]))) if k <= m]
                    else:
                        open_pairs.append((level_a - 1, k, level_b, b))
            else:
                open_pairs += [(level_a, a, level_b - 1, m) for m in range(b * LEAF, min((b + 1) * LEAF, len(other.levels[level_b - 1][1])))]
