"""A lexicon of words and their token ids as a minimal acyclic automaton in one mapped file."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np


def build(entries: Iterable[tuple[bytes, list[int]]]) -> dict[str, np.ndarray]:
    """Compile words with their ids; the words must come sorted and without repeats.

    States with the same continuations are one state, so suffixes are shared.
    Each arc also carries how many words sort before those behind it; the sum
    along a path numbers the word, and the number leads to its ids.
    """
    first_arc, final, below = [], [], []  # by state
    labels, targets, skipped = [], [], []  # by arc, those of a state in a row
    known: dict[tuple, int] = {}

    def close(state: list) -> int:
        """The number of a finished state, which an equal one shares."""
        is_final, arcs = state
        key = (is_final, tuple(arcs))
        if key not in known:
            known[key] = len(final)
            first_arc.append(len(labels))
            final.append(is_final)
            n = int(is_final)
            for label, target in arcs:
                labels.append(label)
                targets.append(target)
                skipped.append(n)
                n += below[target]
            below.append(n)
        return known[key]

    path: list[list] = [[False, []]]  # open states along the last word
    last, ids, ends = b"", [], [0]
    for word, tokens in entries:
        shared = next((i for i, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
        for i in range(len(last), shared, -1):
            path[i - 1][1].append((last[i - 1], close(path.pop())))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        last = word
        ids += tokens
        ends.append(len(ids))
    for i in range(len(last), 0, -1):
        path[i - 1][1].append((last[i - 1], close(path.pop())))
    root = close(path[0])
    owner = np.repeat(np.arange(len(final)), np.diff([*first_arc, len(labels)]))
    return {
        "arcs": owner.astype(np.int64) * 256 + np.array(labels, np.int64),
        "targets": np.array(targets, np.int64),
        "skipped": np.array(skipped, np.int64),
        "final": np.array(final, np.int64),
        "root": np.array([root]),
        "ends": np.array(ends, np.int64),
        "ids": np.array(ids, np.int64),
    }


def pack(lexicon: dict[str, np.ndarray]) -> bytes:
    """The content of a lexicon's file: the lengths of all arrays, then their 64-bit numbers."""
    lengths = np.array([len(x) for x in lexicon.values()], np.int64)
    return b"".join(x.astype(np.int64).tobytes() for x in (lengths, *lexicon.values()))


class Lexicon:
    """A saved lexicon, mapped into memory: processes of one machine share its pages."""

    def __init__(self, path: str):
        data = np.memmap(path, np.int64, "r")
        bounds = np.cumsum([7, *data[:7]])
        self._arcs, self._targets, self._skipped, self._final, root, self._ends, self._ids = (data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))
        self._root = int(root[0])

    def look_up(self, words: list[bytes]) -> Iterator[np.ndarray | None]:
        """The ids of each word, or None; all words take each step at once."""
        lengths = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(words), np.uint8)
        state = np.full(len(words), self._root)
        number = np.zeros(len(words), np.int64)
        alive = np.arange(len(words)) if len(self._arcs) else np.zeros(0, np.int64)
        lost = np.full(len(words), not len(self._arcs))
        step = 0
        while len(alive := alive[lengths[alive] > step]):
            wanted = state[alive] * 256 + letters[starts[alive] + step]
            at = np.minimum(np.searchsorted(self._arcs, wanted), len(self._arcs) - 1)
            found = self._arcs[at] == wanted
            lost[alive[~found]] = True
            alive, at = alive[found], at[found]
            number[alive] += self._skipped[at]
            state[alive] = self._targets[at]
            step += 1
        lost |= self._final[state] == 0
        for n, gone in zip(number.tolist(), lost.tolist(), strict=True):
            yield None if gone else self._ids[self._ends[n] : self._ends[n + 1]]
