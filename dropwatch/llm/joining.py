"""Exact comparison of the sets that one task holds, as far as it connects anything."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def joining_links(sets: list[np.ndarray], percent: int, groups: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets, as places, that together connect all sets which any similar pairs connect.

    The sets are sorted 64-bit hashes, none of them empty; two are similar at a
    Jaccard similarity of ``percent``/100 or more.  ``groups`` says which are
    connected already.  There are fewer pairs than sets, however many are similar.
    """
    group = np.arange(len(sets)) if groups is None else np.unique(groups, return_inverse=True)[1]
    for i, one in enumerate(sets):
        others = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        sizes = np.array([len(sets[j]) for j in others])
        near = (100 * np.minimum(sizes, len(one)) >= percent * np.maximum(sizes, len(one))) if len(others) else np.zeros(0, bool)
        others, sizes = others[near], sizes[near]
        if not len(others):
            continue
        values = np.concatenate([sets[j] for j in others])
        at = np.minimum(np.searchsorted(one, values), len(one) - 1)
        shared = np.add.reduceat((one[at] == values).astype(np.int64), np.cumsum(sizes) - sizes)
        for j in others[shared * (100 + percent) >= percent * (sizes + len(one))]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                yield i, int(j)
