"""Long-run distribution of a small Markov chain estimated from transition counts."""

from __future__ import annotations

import numpy as np


def transition_matrix(counts: dict[tuple[str, str], int], states: list[str]) -> np.ndarray:
    """Row-normalised transition matrix; a state without outgoing transitions stays put."""
    n = len(states)
    idx = {s: i for i, s in enumerate(states)}
    m = np.zeros((n, n))
    for (a, b), c in counts.items():
        if a in idx and b in idx:
            m[idx[a], idx[b]] += c
    for i in range(n):
        total = m[i].sum()
        if total > 0:
            m[i] /= total
        else:
            m[i, i] = 1.0
    return m


def cesaro_limit(p: np.ndarray, start: np.ndarray, doublings: int = 40) -> np.ndarray:
    """``lim (1/n) sum_{k<n} start P^k``: the stationary distribution, and for chains with
    several, the one reached on average from ``start``.

    Computed by repeated doubling of ``S_n = sum_{k<n} P^k`` (``S_2n = S_n + P^n S_n``); the
    error of the average after 2^d steps is O(2^-d).
    """
    n = p.shape[0]
    s = np.eye(n)
    pk = p.copy()
    steps = 1
    for _ in range(doublings):
        s = s + pk @ s
        pk = pk @ pk
        pk /= pk.sum(axis=1, keepdims=True)  # else rounding errors double each time
        steps *= 2
    pi = start @ (s / steps)
    pi = np.clip(pi, 0.0, None)
    return pi / pi.sum()
