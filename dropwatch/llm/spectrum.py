"""The leading eigenvalues of a symmetric matrix, isolated by counting and refined by Rayleigh quotients.

For a shift ``s``, the factorization ``V - sI = L D L'`` has as many positive
pivots in ``D`` as ``V`` has eigenvalues above ``s``.  Halving an interval by such
counts isolates an eigenvalue; Rayleigh quotient iteration then finds it with its
vector in a few steps, and counts on both sides of it certify its number.
"""

from __future__ import annotations

import numpy as np

#: Pivots below this share of the matrix are left to a block of two rows; see Bunch and Kaufman.
ALPHA = (1 + np.sqrt(17)) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above ``shift``: the positive pivots of the shifted matrix, taken by symmetric pivoting."""
    a = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(a):
        diagonal = np.abs(a.diagonal())
        p = int(diagonal.argmax())
        off = np.abs(a - np.diag(a.diagonal()))
        q, r = divmod(int(off.argmax()), len(a))
        if diagonal[p] >= ALPHA * off[q, r]:
            block = [p]
            if diagonal[p] == 0:
                return positive  # nothing but zeros is left
            positive += int(a[p, p] > 0)
        else:
            block = [q, r]
            positive += 1  # such a block has one eigenvalue of each sign
        rest = np.delete(np.arange(len(a)), block)
        side = a[np.ix_(rest, block)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(block, block)], side.T)
    return positive


def _isolate(matrix: np.ndarray, number: int, low: float, high: float, width: float) -> tuple[float, float]:
    """Halve an interval that holds eigenvalue ``number`` until it holds no other or is narrower than ``width``."""
    above_low, above_high = count_above(matrix, low), count_above(matrix, high)
    while above_low - above_high > 1 and high - low > width:
        middle = (low + high) / 2
        above = count_above(matrix, middle)
        if above >= number:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return low, high


def _refine(matrix: np.ndarray, found: np.ndarray, low: float, high: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, orthogonal to the vectors found before."""
    size = np.abs(matrix).max() or 1.0
    vector, value = np.random.default_rng(len(found)).normal(size=len(matrix)), (low + high) / 2
    for step in range(60):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(shifted + 1e-15 * size * np.eye(len(matrix)), vector)
        vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        quotient = vector @ matrix @ vector
        residual = np.linalg.norm(matrix @ vector - quotient * vector)
        # The first steps keep to the middle, so that they lead into the interval.
        if step >= 3 and low <= quotient <= high:
            value = quotient
        if residual <= 1e-14 * size * np.sqrt(len(matrix)):
            break
    return quotient, vector


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as rows, with the largest entry positive."""
    if not matrix.any():
        return np.zeros(min(k, len(matrix))), np.eye(len(matrix))[:k]
    bound = np.abs(matrix).sum(axis=1).max(initial=0) * (1 + 1e-9) + np.finfo(float).tiny
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    tight = 1e-13 * bound
    for number in range(1, min(k, len(matrix)) + 1):
        low, high = _isolate(matrix, number, -bound, bound, tight)
        while True:
            value, vector = _refine(matrix, vectors, low, high)
            near = 1e-11 * bound
            if high - low <= tight or count_above(matrix, value - near) >= number > count_above(matrix, value + near):
                break
            # Another eigenvalue was found: look closer.
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
        vector = vector * np.sign(vector[np.abs(vector).argmax()])
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors
