"""Weighted MinHash signatures by hashed darts.

Every element owns an endless strip one unit wide for each unit of weight.  Hashing throws
darts into the strip at a rate of one per unit of area, at heights that depend on the element
alone.  A set looks at its own strips up to a height at which about ``k (ln k + 4)`` darts have
landed, so its cost does not grow with ``k`` times its size.  Each dart names one of ``k``
coordinates, and the lowest dart of a coordinate is kept.  Two sets keep the same dart with a
probability equal to their weighted Jaccard similarity, sum of minima over sum of maxima.
"""

from __future__ import annotations

import numpy as np

_UNIT = 1 << 18
_NONE = np.iinfo(np.uint64).max


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _throw(best: np.ndarray, seeds: np.ndarray, owner: np.ndarray, room: np.ndarray, height: np.ndarray) -> None:
    """Put the lowest dart of each coordinate of each set into ``best``."""
    k = np.uint64(best.shape[1])
    flat = best.reshape(-1)
    at = np.zeros(len(seeds), np.uint64)
    turn = 0
    while len(seeds):
        turn += 1
        u = mix(seeds + np.uint64(turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        gap = -np.log(((u >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        at = at + (gap * _UNIT).astype(np.uint64)  # whole steps, so that every machine agrees
        low = np.flatnonzero(at < height[owner])
        seeds, owner, room, at, u = seeds[low], owner[low], room[low], at[low], u[low]
        dart = mix(u + np.uint64(1))
        inside = np.flatnonzero((dart >> np.uint64(40)).astype(np.float64) * 2.0**-24 < room)
        place = owner[inside] * int(k) + (dart[inside] % k).astype(np.int64)
        np.minimum.at(flat, place, at[inside] << np.uint64(32) | (mix(dart[inside]) >> np.uint64(32)))


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, k: int) -> np.ndarray:
    """``(sets, k)`` signatures of weighted sets; a set without weight keeps the largest integer everywhere.

    ``elements`` are 64-bit hashes, one entry per distinct element of the set numbered by ``owner``.
    """
    cells = np.ceil(weights).astype(np.int64)
    row = np.repeat(np.arange(len(elements)), cells)
    cell = np.arange(len(row)) - np.repeat(np.cumsum(cells) - cells, cells)
    room = weights[row] - cell  # at most 1 counts
    seeds = mix(elements[row] + mix(cell.astype(np.uint64)))
    owner = owner[row]
    total = np.bincount(owner, room.clip(max=1), minlength=sets)
    best = np.full((sets, k), _NONE, np.uint64)
    height = np.zeros(sets)
    full = total > 0
    height[full] = k * (np.log(k) + 4) / total[full]
    todo = full
    while todo.any():
        mine = todo[owner]
        _throw(best, seeds[mine], owner[mine], room[mine], np.minimum(height * _UNIT, 2.0**32 - 1).astype(np.uint64))
        todo = full & (best == _NONE).any(axis=1) & (height * _UNIT < 2.0**32 - 1)
        height *= 2
    return best
