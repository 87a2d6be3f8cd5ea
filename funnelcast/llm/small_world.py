"""Hierarchical navigable small-world graphs over unit vectors, built and searched for many queries at once.

Each layer holds about one in sixteen of the vectors of the layer below.  On
every layer, vectors are linked with the most similar ones, and with the most
similar members of the layer above, so that no crowded place is an island.  A
search keeps a beam of the best vectors and takes it down from layer to layer.
"""

from __future__ import annotations

import numpy as np

#: Links to the most similar vectors of the same layer, and to those that the layer above has too.
LINKS, LINKS_UP = 8, 3
#: A layer holds one in so many of the vectors below; the top layer has at most ``TOP``.
FEWER, TOP = 16, 256
#: Vectors compared or searched together.
BATCH = 256


def _best(score: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` highest scores of each row, in no order."""
    if count >= score.shape[1]:
        return np.broadcast_to(np.arange(score.shape[1]), score.shape)
    return np.argpartition(-score, count - 1, axis=1)[:, :count]


class Graph:
    """A graph over the rows of ``vectors`` (float32, unit length)."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.order = np.random.default_rng(seed).permutation(len(vectors))
        self.vectors = vectors[self.order]  # a layer of n members holds the first n
        sizes = [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(sizes[-1] // FEWER)
        self.top = sizes[-1]
        self.layers = [self._linked(size, above) for above, size in zip(sizes[:0:-1], sizes[-2::-1], strict=True)]

    def _linked(self, size: int, above: int) -> tuple[np.ndarray, np.ndarray]:
        """Links of a layer's members, both ways: where each member's links begin, and the links."""
        pairs = []
        for a in range(0, size, BATCH):
            new = np.arange(a, min(a + BATCH, size))
            score = self.vectors[new] @ self.vectors[:size].T
            score[new - a, new] = -np.inf
            found = np.hstack([_best(score, LINKS), _best(score[:, :above], LINKS_UP)])
            pairs.append(np.repeat(new, found.shape[1]) * size + found.ravel())
        one, other = np.divmod(np.concatenate(pairs), size)
        one, other = np.divmod(np.unique(np.concatenate([one * size + other, other * size + one])), size)
        return np.searchsorted(one, np.arange(size + 1)), other.astype(np.int32)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` similar vectors of each query, in no order, with their cosines; ``-inf`` fills up."""
        score = queries @ self.vectors[: self.top].T
        ids = _best(score, width)
        score = np.take_along_axis(score, ids, 1)
        for layer in self.layers:
            ids, score = self._beam(queries, ids, score, layer, width)
        return self.order[ids], score

    def _beam(self, queries: np.ndarray, ids: np.ndarray, score: np.ndarray, layer: tuple[np.ndarray, np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
        """The best vectors met from a beam by following the links of all its members until it stays as it is."""
        begin, links = layer
        size = len(begin) - 1
        seen = np.zeros((len(queries), size), dtype=bool)
        np.put_along_axis(seen, ids, True, axis=1)
        open_ = score > -np.inf
        while open_.any():
            row, column = np.nonzero(open_)
            at = ids[row, column]
            count = begin[at + 1] - begin[at]
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            met = np.repeat(row, count) * size + links[np.repeat(begin[at], count) + place]
            met = np.unique(met[~seen.ravel()[met]])
            seen.ravel()[met] = True
            row, met = np.divmod(met, size)
            count = np.bincount(row, minlength=len(queries))
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            new = np.zeros((len(queries), count.max()), dtype=ids.dtype)
            new_score = np.full(new.shape, -np.inf, dtype=np.float32)
            new[row, place] = met
            new_score[row, place] = np.einsum("nd,nd->n", self.vectors[met], queries[row])
            ids, score = np.hstack([ids, new]), np.hstack([score, new_score])
            best = _best(score, width)
            open_ = (best >= open_.shape[1]) & (np.take_along_axis(score, best, 1) > -np.inf)
            ids, score = np.take_along_axis(ids, best, 1), np.take_along_axis(score, best, 1)
        return ids, score
