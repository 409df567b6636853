"""Anchors: few places of a text that every long enough string of it shares with its copies.

A window of ``length`` bytes is represented by the smallest hash among its runs
of ``RUN`` bytes. That depends on the window's content alone, so equal strings
have an anchor at the same place, and neighbouring windows mostly share theirs.
"""

from __future__ import annotations

import numpy as np

from cardflow.llm.words import mix, powers

RUN = 20
_SEGMENT = 1 << 20
_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0xD1342543DE82EF95
_POWER = powers(_BASE, _SEGMENT + 4096)
_INVERSE = powers(pow(_BASE, -1, 1 << 64), _SEGMENT + 4096)


def _sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = best(x[:-step], x[step:])
        done += step
    return x


def anchors(raw: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Place in ``raw`` and hash of each anchor; ``bounds`` has the start of every text and the end."""
    runs_of = length - RUN + 1
    found, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start in range(0, len(raw) - length + 1, _SEGMENT):
        data = raw[start : start + _SEGMENT + length - 1]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUE[data] * _POWER[: len(data)], out=sums[1:])
        h = (sums[RUN:] - sums[:-RUN]) * _INVERSE[: len(data) - RUN + 1]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(29)
        h |= np.uint64(1)
        least = _sliding(np.minimum, h, runs_of)
        for end in bounds[np.searchsorted(bounds, start, "right") : np.searchsorted(bounds, start + len(data))]:
            least[max(0, end - start - length + 1) : end - start] = 0  # these windows would cross into the next text
        padded = np.zeros(len(least) + 2 * (runs_of - 1), np.uint64)
        padded[runs_of - 1 : runs_of - 1 + len(least)] = least
        chosen = np.flatnonzero(_sliding(np.maximum, padded, runs_of) == h)
        found.append(chosen + start)
        hashes.append(h[chosen])
    place, first = np.unique(np.concatenate(found), return_index=True)
    # The smallest of many hashes are small: mix them, so that shards by leading bits are even.
    return place, mix(np.concatenate(hashes)[first])
