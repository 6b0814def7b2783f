"""A flat search graph over the unit vectors of one shard, pruned robustly, and range search on it.

Every vector keeps edges to a few others: near ones, but none that is much nearer to a neighbour
it already has, so that the edges lead in all directions. A few random edges lead out of crowds of
near copies. A greedy walk from the medoids gets anywhere in few steps. All walks of a batch move in step, as array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLACK = 1.2  # how much nearer a neighbour must be to make an edge superfluous
TOGETHER = 1024  # walks in one batch
SPREAD = 64  # range searches in one batch
MEDOIDS = 16
RANDOM = 4  # random edges of each vector


def medoids(units: np.ndarray) -> np.ndarray:
    """The vectors nearest to the middle of all and of the surroundings of some random ones."""
    seeds = np.random.default_rng(1).permutation(len(units))[:MEDOIDS]
    nearest = (units @ units[seeds].T).argmax(axis=1)
    middles = [units.mean(axis=0), *(units[nearest == i].mean(axis=0) for i in np.unique(nearest))]
    return np.unique((units @ np.array(middles).T).argmax(axis=0))


def walk(units: np.ndarray, edges: np.ndarray, starts: np.ndarray, aims: np.ndarray, beam: int) -> np.ndarray:
    """Greedy search: the ``beam`` nearest vectors found for each of ``aims``, nearest first; -1
    fills up. ``edges`` has a row of neighbours for each vector, with -1 for none."""
    found = np.full((len(aims), beam), -1)
    close = np.full((len(aims), beam), -np.inf)
    seen = np.ones((len(aims), beam), bool)
    near = aims @ units[starts].T
    order = np.argsort(-near, axis=1, kind="stable")[:, :beam]
    some = slice(order.shape[1])
    found[:, some], close[:, some], seen[:, some] = starts[order], np.take_along_axis(near, order, axis=1), False
    rows = np.arange(len(aims))
    while len(rows := rows[~seen[rows].all(axis=1)]):
        at = (~seen[rows]).argmax(axis=1)
        seen[rows, at] = True
        new = edges[found[rows, at]]
        known = (new[:, :, None] == found[rows][:, None, :]).any(axis=2) | (new < 0)
        near = np.where(known, -np.inf, np.einsum("rkd,rd->rk", units[new], aims[rows]))
        every = np.concatenate([close[rows], near], axis=1)
        best = np.argsort(-every, axis=1, kind="stable")[:, :beam]
        close[rows] = np.take_along_axis(every, best, axis=1)
        found[rows] = np.where(np.isinf(close[rows]), -1, np.take_along_axis(np.concatenate([found[rows], new], axis=1), best, axis=1))
        seen[rows] = np.take_along_axis(np.concatenate([seen[rows], known], axis=1), best, axis=1)
    return found


def _pruned(units: np.ndarray, owners: np.ndarray, others: np.ndarray, degree: int) -> np.ndarray:
    """For each owner the edges to keep of ``others`` (a row each, nearest first, -1 for none)."""
    near = units[others]
    own = 2 - 2 * np.einsum("rkd,rd->rk", near, units[owners])
    apart = 2 - 2 * near @ near.transpose(0, 2, 1)
    left, rows = others >= 0, np.arange(len(owners))
    kept = np.full((len(owners), degree), -1)
    for place in range(degree):
        if not left.any():
            break
        pick = left.argmax(axis=1)
        some = left[rows, pick]
        kept[some, place] = others[some, pick[some]]
        left[rows, pick] = False
        left &= ~(some[:, None] & (SLACK**2 * apart[rows, pick] <= own))
    return kept


def _with_ways_back(units: np.ndarray, edges: np.ndarray, new: np.ndarray, degree: int) -> None:
    """Link the neighbours of the vectors ``new`` back to them."""
    source = np.repeat(new, edges.shape[1])
    target = edges[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    owners = np.unique(target)
    old = edges[owners]
    source = np.concatenate([source, old[old >= 0]])
    target = np.concatenate([target, np.repeat(owners, (old >= 0).sum(axis=1))])
    order = np.lexsort((-np.einsum("rd,rd->r", units[source], units[target]), target))
    source, target = source[order], target[order]
    first = np.searchsorted(target, owners)
    place = np.arange(len(target)) - np.repeat(first, np.diff(first, append=len(target)))
    fits = place < 3 * degree  # a graph needs no more; range search also follows edges backwards
    others = np.full((len(owners), 3 * degree), -1)
    others[np.searchsorted(owners, target[fits]), place[fits]] = source[fits]
    for at in range(0, len(owners), TOGETHER):
        part = slice(at, at + TOGETHER)
        edges[owners[part]] = _pruned(units, owners[part], others[part], degree)


def build(units: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """The neighbours of each vector, -1 for none. Vectors enter in batches that double in size;
    each looks for its neighbours among those already there."""
    units = units.astype(np.float32)
    rng, edges, starts = np.random.default_rng(0), np.full((len(units), degree), -1), medoids(units)
    order = rng.permutation(len(units))
    order, done = np.concatenate([starts, order[~np.isin(order, starts)]]), len(starts)
    edges[starts] = np.resize(starts, degree)
    while done < len(order):
        new = order[done : done + min(done, TOGETHER)]
        shortcuts = order[rng.integers(0, done, (len(units), RANDOM))]
        found = walk(units, np.hstack([edges, shortcuts]), starts, units[new], beam)
        edges[new] = _pruned(units, new, found, degree)
        _with_ways_back(units, edges, new, degree)
        done += len(new)
    return np.hstack([edges, rng.integers(0, len(units), (len(units), RANDOM))])


def within(units: np.ndarray, edges: np.ndarray, threshold: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (a, b) with a cosine of at least ``threshold``, in batches that hold all pairs of
    their a. A greedy walk from the medoids finds where the range of a begins; from there the
    search spreads along edges, in either direction, for as long as it stays in range."""
    source, target = np.repeat(np.arange(len(edges)), edges.shape[1]), edges.ravel()
    source, target = source[target >= 0], target[target >= 0]
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    target = target[np.argsort(source, kind="stable")]
    count = np.bincount(source, minlength=len(units))
    first = np.cumsum(count) - count
    rough, starts = units.astype(np.float32), medoids(units)
    for begin in range(0, len(units), TOGETHER):
        walks = walk(rough, edges, starts, rough[begin : begin + TOGETHER], beam)
        for at in range(0, len(walks), SPREAD):
            found = walks[at : at + SPREAD]
            own = np.arange(begin + at, begin + at + len(found))
            seen = np.zeros((len(found), len(units)), bool)
            row, place = np.nonzero(found >= 0)
            seen[row, found[row, place]] = True
            seen[np.arange(len(found)), own] = True  # each spreads from itself as well
            row, node = np.nonzero(seen)
            hits: list[tuple[np.ndarray, np.ndarray]] = []
            while len(row):
                near = np.einsum("rd,rd->r", units[own[row]], units[node]) >= threshold
                row, node = row[near], node[near]
                hits.append((own[row], node))
                many = count[node]
                ahead = np.repeat(first[node] - (np.cumsum(many) - many), many) + np.arange(many.sum())
                row, node = np.repeat(row, many), target[ahead]
                new = ~seen[row, node]
                key = np.unique(row[new] * len(units) + node[new])
                row, node = key // len(units), key % len(units)
                seen[row, node] = True
            a, b = (np.concatenate(side) for side in zip(*hits, strict=True))
            yield a[a != b], b[a != b]
