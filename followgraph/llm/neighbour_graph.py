"""A hierarchical navigable small-world graph over the vectors of one shard, in flat arrays.

Every level holds the links of its vectors in one array with a row per vector and ``-1`` for
free places. Level 0 has all vectors; each level above a sixteenth of the one below. Searches
walk all their queries at once, so every step is a few array operations.
"""

from __future__ import annotations

import numpy as np

LINKS = 32          # links of a vector on a level
THINNING = 16       # a level has so many times the vectors of the one above
BUILD_BEAM = 96     # nearest vectors kept while looking for a new vector's links
BATCH = 256         # vectors added, or queries walked, at once
STEPS_AT_ONCE = 4   # vectors of a beam whose links are followed in one step


def build(vectors: np.ndarray, seed: int = 42) -> list[np.ndarray]:
    """Links of every level, level 0 first. Level ``l`` covers the first ``len(level)`` vectors.

    The vectors must be in an order that has nothing to do with where they lie.
    """
    sizes = [len(vectors)]
    while sizes[-1] > BATCH:
        sizes.append(-(-sizes[-1] // THINNING))
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        levels.insert(0, _build_level(vectors[:size], levels))
    return levels


def search(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, beam: int) -> np.ndarray:
    """For every query, the ``beam`` nearest vectors found, nearest first; ``-1`` where there are fewer."""
    starts = _descend(vectors, levels, queries)
    return _walk(vectors, levels[0], len(levels[0]), queries, starts, beam)[0]


def _descend(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The best vector found on the levels above the lowest, from which a walk there starts."""
    starts = np.zeros(len(queries), np.int64)
    for links in reversed(levels[1:]):
        starts = _walk(vectors, links, len(links), queries, starts, STEPS_AT_ONCE)[0][:, 0]
    return starts


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between each row of ``b`` and the rows of ``a`` beside it."""
    apart = a - b[:, None, :]
    return np.einsum("qcd,qcd->qc", apart, apart)


def _walk(vectors: np.ndarray, links: np.ndarray, size: int, queries: np.ndarray, starts: np.ndarray,
          beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow links towards the queries among the first ``size`` vectors; (vectors, squared distances)."""
    beam = max(beam, STEPS_AT_ONCE)
    rows = np.arange(len(queries))
    found = np.full((len(queries), beam), -1, np.int64)
    far = np.full((len(queries), beam), np.inf, np.float32)
    open_ = np.zeros((len(queries), beam), bool)
    found[:, 0], open_[:, 0] = starts, True
    far[:, 0] = _squares(vectors[starts][:, None, :], queries)[:, 0]
    seen = np.zeros((len(queries), size + 1), bool)  # the last column stands for free places
    seen[rows, starts], seen[:, -1] = True, True
    going = rows
    while len(going):
        # Beams are sorted, so the first open places are the nearest.
        rank = np.cumsum(open_[going], axis=1)
        at, place = np.nonzero(open_[going] & (rank <= STEPS_AT_ONCE))
        open_[going[at], place] = False
        near = np.full((len(going), STEPS_AT_ONCE, links.shape[1]), -1, np.int64)
        near[at, rank[at, place] - 1] = links[found[going[at], place]]
        near = np.sort(near.reshape(len(going), -1), axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[going[:, None], near]] = -1
        width = int((near >= 0).sum(axis=1).max())
        if width:
            near = -np.sort(-near, axis=1)[:, :width]
            seen[going[:, None], near] = True
            new = _squares(vectors[near], queries[going])
            new[near < 0] = np.inf
            both = np.concatenate((far[going], new), axis=1)
            order = np.argsort(both, axis=1, kind="stable")[:, :beam]
            far[going] = np.take_along_axis(both, order, 1)
            found[going] = np.take_along_axis(np.concatenate((found[going], near), axis=1), order, 1)
            fresh = np.concatenate((open_[going], near >= 0), axis=1)
            open_[going] = np.take_along_axis(fresh, order, 1)
        going = going[open_[going].any(axis=1)]
    return found, far


def _build_level(vectors: np.ndarray, above: list[np.ndarray]) -> np.ndarray:
    """Links of one level, whose vectors are added a batch at a time."""
    links = np.full((len(vectors), LINKS), -1, np.int64)
    far = np.full((len(vectors), LINKS), np.inf, np.float32)
    for first in range(0, len(vectors), BATCH):
        new = vectors[first:first + BATCH]
        ids = np.arange(first, first + len(new))
        # Vectors of the same batch are compared directly, earlier ones are found by a walk.
        others = np.broadcast_to(ids, (len(new), len(new)))
        apart = _squares(np.broadcast_to(new, (len(new), *new.shape)), new)
        np.fill_diagonal(apart, np.inf)
        if first:
            starts = _descend(vectors, [links, *above], new)
            starts[starts >= first] = 0  # the level above has some that this one still lacks
            found, distances = _walk(vectors, links, first, new, starts, BUILD_BEAM)
            others, apart = np.concatenate((others, found), axis=1), np.concatenate((apart, distances), axis=1)
        links[ids], far[ids] = _spread(vectors, others, apart, LINKS // 2)
        _link_back(vectors, links, far, ids)
    return links


def _spread(vectors: np.ndarray, others: np.ndarray, apart: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each row's vectors, up to ``most`` near ones in different directions, then the nearest others.

    A vector is set back if it is closer to one already chosen than to the row's own vector.
    """
    order = np.argsort(apart, axis=1, kind="stable")[:, :LINKS + LINKS // 2]
    others, apart = np.take_along_axis(others, order, 1), np.take_along_axis(apart, order, 1)
    points = vectors[others]
    norms = np.einsum("rcd,rcd->rc", points, points)
    between = norms[:, :, None] + norms[:, None, :] - 2 * (points @ points.transpose(0, 2, 1))
    chosen = np.zeros(others.shape, bool)
    for k in range(others.shape[1]):
        hidden = (chosen[:, :k] & (between[:, k, :k] < apart[:, k:k + 1])).any(axis=1)
        chosen[:, k] = ~hidden & np.isfinite(apart[:, k])
    rank = np.argsort(np.where(np.isfinite(apart), ~chosen, 2), axis=1, kind="stable")[:, :most]
    links = np.full((len(others), LINKS), -1, np.int64)
    far = np.full((len(others), LINKS), np.inf, np.float32)
    far[:, :rank.shape[1]] = np.take_along_axis(apart, rank, 1)
    links[:, :rank.shape[1]] = np.take_along_axis(others, rank, 1)
    links[~np.isfinite(far)] = -1
    return links, far


def _link_back(vectors: np.ndarray, links: np.ndarray, far: np.ndarray, ids: np.ndarray) -> None:
    """Link what the new vectors ``ids`` are linked to back to them."""
    at, place = np.nonzero(links[ids] >= 0)
    targets, sources, apart = links[ids[at], place], ids[at], far[ids[at], place]
    order = np.lexsort((apart, targets))
    targets, sources, apart = targets[order], sources[order], apart[order]
    own, first, counts = np.unique(targets, return_index=True, return_counts=True)
    nth = np.arange(len(targets)) - np.repeat(first, counts)
    keep = nth < LINKS
    row = np.repeat(np.arange(len(own)), counts)[keep]
    wide = int(min(LINKS, counts.max(initial=0)))
    more = np.full((len(own), wide), -1, np.int64)
    distances = np.full((len(own), wide), np.inf, np.float32)
    more[row, nth[keep]], distances[row, nth[keep]] = sources[keep], apart[keep]
    repeated = (more[:, :, None] == links[own][:, None, :]).any(axis=2)
    distances[repeated] = np.inf
    others = np.concatenate((links[own], more), axis=1)
    apart = np.concatenate((far[own], distances), axis=1)
    full = np.isfinite(apart).sum(axis=1) > LINKS
    order = np.argsort(apart[~full], axis=1, kind="stable")[:, :LINKS]
    far[own[~full]] = np.take_along_axis(apart[~full], order, 1)
    links[own[~full]] = np.where(np.isfinite(far[own[~full]]), np.take_along_axis(others[~full], order, 1), -1)
    if full.any():
        links[own[full]], far[own[full]] = _spread(vectors, others[full], apart[full], LINKS)
