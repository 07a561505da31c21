"""Signatures that every two similar sets have in common, from cutting sets into parts.

The range of hashes is cut into a fixed number of parts.  Two similar sets differ in
few elements, so in few parts; with more parts than that, some part has the same
elements in both.  A set is named by its fullest parts, as many as may differ and one
more, in an order that is the same for all sets.  Two similar sets then always share a
name, and others hardly ever, since a part has several elements.
"""

from __future__ import annotations

import numpy as np

from .words import mix


def size_bounds(largest: int, percent: int) -> list[int]:
    """Sizes at which intervals begin, such that similar sets lie in the same interval or in neighbouring ones."""
    bounds = [1, 2]
    while bounds[-2] <= largest:
        bounds.append(max(bounds[-1] + 1, (bounds[-1] - 1) * 100 // percent + 1))
    return [*bounds, max(bounds[-1] + 1, (bounds[-1] - 1) * 100 // percent + 1)]


def part_names(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """For each set of sorted 64-bit hashes the names of its parts, as signed numbers; none for an empty set.

    Sets of an interval of sizes are cut once together with those of the next
    interval and once together with those of the one before.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return [np.zeros(0, np.int64) for _ in sets]
    n, values = sizes[full], np.concatenate(sets)
    bounds = np.array([0, *size_bounds(int(n.max()), percent)])
    interval = np.searchsorted(bounds, n, "right") - 1
    owner = np.repeat(np.arange(len(full)), n)
    spread = mix(values ^ np.uint64(0x2545F4914F6CDD1D))
    owners, names = [], []
    for lower in (0, 1):
        group = interval - lower
        # Elements in which a set may differ from a similar one that is in the next interval, or not larger.
        apart = n * (100 - percent) // percent if lower == 0 else 2 * n * (100 - percent) // (100 + percent)
        small, large = bounds[group + 1] - 1, bounds[group + 2] - 1
        parts = np.maximum(small * (100 - percent) // percent, 2 * large * (100 - percent) // (100 + percent)) * 4 // 3 + 8
        part = ((values >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])]))
        place = part[starts] + (group[owner[starts]].astype(np.uint64) << np.uint64(32))
        name = mix(np.add.reduceat(spread, starts) ^ mix(place + np.uint64(1)))
        count, of = np.diff(np.append(starts, len(values))), owner[starts]
        # Sets with too few parts that have elements are named by empty parts too.
        for i in np.flatnonzero(np.bincount(of, minlength=len(full)) <= apart):
            empty = np.setdiff1d(np.arange(parts[i], dtype=np.uint64), part[starts[owner[starts] == i]])
            of, count = np.append(of, np.full(len(empty), i)), np.append(count, np.zeros(len(empty), np.int64))
            name = np.append(name, mix(mix(empty + (np.uint64(group[i]) << np.uint64(32)) + np.uint64(1))))
        order = np.lexsort((name, -count, of))
        of, name = of[order], name[order]
        rank = np.arange(len(of)) - np.searchsorted(of, of)
        keep = rank <= apart[of]
        owners.append(of[keep])
        names.append(name[keep])
    owners, names = np.concatenate(owners), np.concatenate(names)
    order = np.argsort(owners, kind="stable")
    found = np.split(names[order].view(np.int64), np.searchsorted(owners[order], np.arange(1, len(full))))
    out = [np.zeros(0, np.int64) for _ in sets]
    for i, x in zip(full, found, strict=True):
        out[i] = x
    return out
