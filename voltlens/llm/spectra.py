"""Eigenvalues and eigenvectors of a scatter matrix, kept current one vector at a time.

A scatter matrix is the sum of the outer products of centred vectors. Adding a vector, or
joining the spectra of two sets of vectors, adds outer products to it, and each of these is
a rank-one update: the new eigenvalues are the roots of a secular equation between the old
ones, and the new eigenvectors follow from them. The matrix itself is never formed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(float).eps
_MAX_STEPS = 80


@dataclass
class Spectrum:
    """Of ``n`` vectors: their mean, and the ascending ``values`` and ``vectors`` (columns) of
    their scatter matrix. Directions in which all vectors agree are left out."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(0), np.zeros((size, 0)))

    def add(self, x: np.ndarray) -> None:
        """Take in one more vector."""
        self._join_mean(1, x)

    def join(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum, by one update for each of its directions."""
        for value, vector in zip(other.values, other.vectors.T):
            self._update(np.sqrt(max(value, 0.0)) * vector)
        self._join_mean(other.n, other.mean)

    def _join_mean(self, n: int, mean: np.ndarray) -> None:
        """Count ``n`` more vectors around ``mean``; their own scatter is added apart."""
        apart = mean - self.mean
        total = self.n + n
        if self.n and n:
            self._update(np.sqrt(self.n * n / total) * apart)
        if total:
            self.mean = self.mean + apart * (n / total)
        self.n = total

    def _update(self, u: np.ndarray) -> None:
        """Add the outer product of ``u`` with itself to the scatter matrix."""
        z = self.vectors.T @ u
        rest = u - self.vectors @ z
        again = self.vectors.T @ rest
        rest, z = rest - self.vectors @ again, z + again
        length = np.linalg.norm(rest)
        if len(z) < len(u) and length > 1e-12 * np.linalg.norm(u):  # a direction not met before
            self.values = np.concatenate([[0.0], self.values])
            self.vectors = np.column_stack([rest / length, self.vectors])
            z = np.concatenate([[length], z])
        if len(z):
            self.values, self.vectors = updated(self.values, self.vectors, z)


def updated(values: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum after adding ``(vectors @ z)(vectors @ z)^T``; ``values`` ascend."""
    size = z @ z
    tiny = 8 * _EPS * max(values[-1], size)
    vectors, z, moving = _deflated(values, vectors, z, tiny)
    if not len(moving):
        return values, vectors
    poles = values[moving]
    roots, distance = _secular_roots(poles, z[moving] ** 2)
    # The vector for which these roots are exact: its eigenvectors are orthogonal even where
    # roots and poles nearly meet.
    gaps = poles[:, None] - poles[None, :]
    np.fill_diagonal(gaps, 1.0)
    exact = np.copysign(np.sqrt(np.abs(np.prod(distance / gaps, axis=0))), z[moving])
    inner = exact[:, None] / distance.T
    inner /= np.linalg.norm(inner, axis=0)
    values, vectors = values.copy(), vectors.copy()
    values[moving] = roots
    vectors[:, moving] = vectors[:, moving] @ inner
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _deflated(
    values: np.ndarray, vectors: np.ndarray, z: np.ndarray, tiny: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions that the update leaves alone are set aside.

    These are directions in which ``z`` vanishes. Of two directions with (almost) the same
    value, a rotation makes ``z`` vanish in the first. Returns the rotated vectors, ``z``, and
    the positions that move.
    """
    moving = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > tiny)
    first, second = z[moving[:-1]], z[moving[1:]]
    alike = np.diff(values[moving]) * np.abs(first * second) <= tiny * (first**2 + second**2)
    if not alike.any():
        return vectors, z, moving
    vectors, z, kept = vectors.copy(), z.copy(), []
    before = moving[0]
    for at in moving[1:]:
        length = np.hypot(z[before], z[at])
        cosine, sine = z[at] / length, z[before] / length
        if (values[at] - values[before]) * abs(cosine * sine) <= tiny:
            rotation = np.array([[cosine, sine], [-sine, cosine]])
            vectors[:, [before, at]] = vectors[:, [before, at]] @ rotation
            z[before], z[at] = 0.0, length
        else:
            kept.append(before)
        before = at
    return vectors, z, np.array([*kept, before])


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - root))``, and ``distance[i, j] = root i - pole j``.

    There is one root to the right of each pole. All are found together: the poles on either
    side of a root are replaced by one pole each that matches value and slope, whose root is
    the next guess; a guess outside the interval known to hold the root is replaced by its
    middle. A root is kept as the distance from the nearer pole, which keeps its digits.
    """
    k = len(poles)
    right = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + right) / 2
    near_left = 1 + (weights / (poles - middle[:, None])).sum(axis=1) > 0
    origin = np.where(near_left, poles, right)
    shifted = poles - origin[:, None]
    to_left, to_right = poles - origin, right - origin
    low = np.where(near_left, 0.0, to_left / 2)
    high = np.where(near_left, to_right / 2, 0.0)
    at = (low + high) / 2
    below = np.tri(k)
    for _ in range(_MAX_STEPS):
        inverse = 1 / (shifted - at[:, None])
        share = weights * inverse
        slope = share * inverse
        left, left_slope = (share * below).sum(axis=1), (slope * below).sum(axis=1)
        total, total_slope = share.sum(axis=1), slope.sum(axis=1)
        f = 1 + total
        done = np.abs(f) <= 4 * _EPS * (1 + np.abs(left) + np.abs(total - left))
        low, high = np.where(f < 0, at, low), np.where(f < 0, high, at)
        if done.all():
            break
        a, b = to_left - at, to_right - at
        q, s = a * a * left_slope, b * b * (total_slope - left_slope)
        c = f - a * left_slope - b * (total_slope - left_slope)
        linear, constant = c * (a + b) + q + s, a * b * f
        with np.errstate(divide="ignore", invalid="ignore"):
            root = np.sqrt(np.maximum(linear * linear - 4 * constant * c, 0))
            step = np.where(linear > 0, 2 * constant / (linear + root), (linear - root) / (2 * c))
        guess = at + step
        inside = (guess > low) & (guess < high)
        guess = np.where(inside, guess, (low + high) / 2)
        guess = np.where(done | (guess == low) | (guess == high), at, guess)
        if (guess == at).all():
            break
        at = guess
    return origin + at, at[:, None] - shifted
