"""A modified Kneser-Ney model over short symbol n-grams, held in sorted arrays.

An n-gram is an integer: its symbols in groups of ``BITS`` bits, the newest
lowest. The model keeps, for each order, the sorted integers of the n-grams seen
with their log probabilities, and the sorted contexts with their log back-off
weights. Looking up is a binary search.
"""

from __future__ import annotations

import numpy as np

BITS = 6


def discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken off n-grams counted 1, 2 and 3 or more times (at indexes 1 to 3)."""
    n = np.array([np.count_nonzero(counts == c) for c in range(5)], float)
    if not n[1:].all():
        return np.array([0, 0.5, 0.75, 0.9])
    y = n[1] / (n[1] + 2 * n[2])
    raw = [0] + [c - (c + 1) * y * n[c + 1] / n[c] for c in (1, 2, 3)]
    return np.clip(raw, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities from the counts of the longest n-grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        order_by = np.argsort(grams)
        levels = [(grams[order_by].astype(np.int64), counts[order_by].astype(np.int64))]
        for n in range(order - 1, 0, -1):
            # Shorter n-grams count by how many different symbols come before them.
            levels.append(np.unique(levels[-1][0] & ((1 << BITS * n) - 1), return_counts=True))
        self.grams: list[np.ndarray] = []
        self.log_p: list[np.ndarray] = []
        self.contexts: list[np.ndarray] = []
        self.log_backoff: list[np.ndarray] = []
        for n, (keys, seen) in enumerate(reversed(levels), start=1):
            off = discounts(seen)[np.minimum(seen, 3)]
            contexts, context = np.unique(keys >> BITS, return_inverse=True)
            total = np.bincount(context, seen, len(contexts))
            backoff = np.bincount(context, off, len(contexts)) / np.maximum(total, 1)
            shorter = self._known(n - 1, keys & ((1 << BITS * (n - 1)) - 1)) if n > 1 else 1 / (1 << BITS)
            self.log_p.append(np.log((seen - off) / total[context] + backoff[context] * shorter))
            self.grams.append(keys)
            self.contexts.append(contexts)
            self.log_backoff.append(np.log(backoff))

    def _known(self, n: int, keys: np.ndarray) -> np.ndarray:
        return np.exp(self.log_p[n - 1][np.searchsorted(self.grams[n - 1], keys)])

    def log_prob(self, keys: np.ndarray) -> np.ndarray:
        """Log probability of the newest symbol of each longest n-gram given those before it."""
        return self._log_prob(len(self.grams), keys)

    def _log_prob(self, n: int, keys: np.ndarray) -> np.ndarray:
        if n == 0:
            return np.full(len(keys), -np.log(1 << BITS))
        grams = self.grams[n - 1]
        if not len(grams):
            return self._log_prob(n - 1, keys & ((1 << BITS * (n - 1)) - 1))
        at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
        out = self.log_p[n - 1][at]
        new = np.flatnonzero(grams[at] != keys)
        if len(new):
            contexts, missing = self.contexts[n - 1], keys[new]
            at = np.minimum(np.searchsorted(contexts, missing >> BITS), len(contexts) - 1)
            weight = np.where(contexts[at] == missing >> BITS, self.log_backoff[n - 1][at], 0)
            out[new] = weight + self._log_prob(n - 1, missing & ((1 << BITS * (n - 1)) - 1))
        return out
