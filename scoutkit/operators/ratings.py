"""Ratings from paired contests: least squares on the graph of who met whom."""

from __future__ import annotations

import numpy as np


def contest_ratings(team: np.ndarray, opponent: np.ndarray, games: np.ndarray, margin: np.ndarray, teams: int,
                    tolerance: float = 1e-11) -> np.ndarray:
    """Ratings whose differences fit the winning margins best, summing to 0 within each group of linked teams.

    Every pair of teams that met stands twice, once from each side, with its number of ``games`` and summed ``margin``.
    The normal equations are solved by conjugate gradients, which only multiply by that sparse list. Starting from
    zero, the search never leaves the differences within linked groups, so each group keeps its zero sum.
    """
    degree = np.bincount(team, games, teams)
    apply = lambda x: degree * x - np.bincount(team, games * x[opponent], teams)
    rating = np.zeros(teams)
    rest = np.bincount(team, margin, teams).astype(np.float64)
    limit = tolerance * max(1.0, np.abs(rest).max(initial=0.0))
    step, size = rest.copy(), rest @ rest
    for _ in range(20 * teams):
        if np.abs(rest).max(initial=0.0) <= limit:
            break
        along = apply(step)
        by = size / (step @ along)
        rating += by * step
        rest -= by * along
        size, before = rest @ rest, size
        step = rest + size / before * step
    return rating
