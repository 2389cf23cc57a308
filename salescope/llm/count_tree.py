"""An R-tree over count vectors that finds sets which may overlap enough.

The elements of a set are hashed into groups, and the set becomes the point of its counts per
group. Two sets share at most the sum of the smaller count of every group; a box of the tree
holds the largest counts of its points, so the same sum bounds the overlap with all of them."""

from __future__ import annotations

import numpy as np

GROUPS = 256
FANOUT = 16


def group_counts(hashes: np.ndarray) -> np.ndarray:
    """The point of a set of hashed elements."""
    return np.bincount((hashes >> np.uint64(56)).astype(np.int64), minlength=GROUPS)


class CountTree:
    """A packed tree over points with the sizes of their sets."""

    def __init__(self, sizes: np.ndarray, counts: np.ndarray):
        # neighbours in size, then in their fullest groups, share a box
        order = np.lexsort((*counts.argsort(1)[:, :-4:-1].T, sizes // 8))
        self._order = order
        self._levels = [(counts[order], sizes[order])]
        while len(self._levels[-1][1]) > FANOUT:
            top, low = self._levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self._levels.append((np.maximum.reduceat(top, starts), np.minimum.reduceat(low, starts)))

    def search(self, sizes: np.ndarray, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """``(query, point)``: all pairs whose bound on the overlap allows the Jaccard similarity."""
        share = similarity / (1 + similarity)
        boxes = len(self._levels[-1][1])
        query, box = (x.ravel() for x in np.indices((len(sizes), boxes)))
        for level in range(len(self._levels) - 1, -1, -1):
            top, low = self._levels[level]
            found = []
            for part in range(0, len(query), 1 << 14):  # bounds the memory of the comparison
                q, b = query[part : part + (1 << 14)], box[part : part + (1 << 14)]
                bound = np.minimum(counts[q], top[b]).sum(1)
                found.append(bound >= share * (sizes[q] + low[b]) - 1e-9)
            keep = np.concatenate(found) if found else np.zeros(0, bool)
            query, box = query[keep], box[keep]
            if level:
                query = np.repeat(query, FANOUT)
                box = (box[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = box < len(self._levels[level - 1][1])
                query, box = query[inside], box[inside]
        return query, self._order[box]
