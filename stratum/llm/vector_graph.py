"""A directed neighbour graph over unit vectors with robust pruning, searched by beams.

All searches and prunings work on many rows at once, so that numpy does the inner loops.
"""

from __future__ import annotations

import numpy as np

DEGREE, BEAM, SPREAD = 32, 64, 1.2
EXPANDED = 4  # nodes expanded per step of a search
BATCH = 512


def _distances(x: np.ndarray, q: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distance of each query row to its own row of ids; an id of -1 is infinitely far."""
    near = 2 - 2 * np.einsum("qd,qcd->qc", q, x[ids])
    near[ids < 0] = np.inf
    return near


def beam_search(x: np.ndarray, graph: np.ndarray, entry: int, q: np.ndarray,
                beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query, nearest first, and their squared distances.

    Starts at ``entry`` and goes on to the neighbours of the nearest nodes not expanded yet, until all
    nodes in the beam are.
    """
    n = len(q)
    ids = np.full((n, beam), -1, np.int64)
    ids[:, 0] = entry
    far = _distances(x, q, ids)
    open_ = ids >= 0
    seen = np.zeros((n, len(x) + 1), bool)  # the last column stands for -1
    seen[:, [entry, -1]] = True
    active = np.arange(n)
    while len(active):
        # The beam is sorted: the first open places are the nearest ones.
        order = np.argsort(~open_[active], axis=1, kind="stable")[:, :EXPANDED]
        usable = np.take_along_axis(open_[active], order, 1)
        nodes = np.where(usable, np.take_along_axis(ids[active], order, 1), -1)
        open_[active[:, None], order] = False
        new = np.where(nodes[:, :, None] >= 0, graph[nodes], -1).reshape(len(active), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[active[:, None], new]] = -1
        seen[active[:, None], new] = True
        merged = np.hstack([ids[active], new])
        distance = np.hstack([far[active], _distances(x, q[active], new)])
        fresh = np.hstack([open_[active], new >= 0])
        best = np.argsort(distance, axis=1, kind="stable")[:, :beam]
        ids[active], far[active] = np.take_along_axis(merged, best, 1), np.take_along_axis(distance, best, 1)
        open_[active] = np.take_along_axis(fresh, best, 1)
        active = active[open_[active].any(1)]
    return ids, far


def robust_prune(x: np.ndarray, nodes: np.ndarray, ids: np.ndarray, spread: float,
                 degree: int = DEGREE) -> np.ndarray:
    """Choose up to ``degree`` neighbours for each node from its candidates ``ids`` (-1: none).

    Takes the nearest candidate again and again; each one taken rules out those that are closer to it than
    to the node by the factor ``spread``, so the edges point in different directions.
    """
    ids = np.sort(ids, axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    ids[ids == nodes[:, None]] = -1
    far = _distances(x, x[nodes], ids)
    points, left, rows = x[ids], far.copy(), np.arange(len(nodes))
    chosen = np.full((len(nodes), degree), -1, np.int64)
    for k in range(degree):
        best = left.argmin(1)
        valid = np.isfinite(left[rows, best])
        if not valid.any():
            break
        chosen[valid, k] = ids[rows, best][valid]
        between = 2 - 2 * np.einsum("qd,qcd->qc", points[rows, best], points)
        left[spread**2 * between <= far] = np.inf
        left[rows, best] = np.inf
    return chosen


def build_graph(x: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Neighbour lists (n, DEGREE) and the entry node for unit vectors ``x``.

    Every node searches the graph so far, takes its neighbours from what the search found, and offers
    itself to them; a second pass with a wider spread adds long edges.
    """
    n, r = len(x), np.random.default_rng(seed)
    entry = int((x @ x.mean(0)).argmax())
    if n <= DEGREE + 1:  # everybody knows everybody
        graph = np.full((n, DEGREE), -1, np.int64)
        for i in range(n):
            graph[i, :n - 1] = np.delete(np.arange(n), i)
        return graph, entry
    graph = r.integers(0, n, (n, DEGREE))
    for spread in (1.0, SPREAD):
        for nodes in np.array_split(r.permutation(n), -(-n // BATCH)):
            found, _ = beam_search(x, graph, entry, x[nodes])
            graph[nodes] = robust_prune(x, nodes, np.hstack([found, graph[nodes]]), spread)
            _offer_back(x, graph, nodes, spread)
    return graph, entry


def _offer_back(x: np.ndarray, graph: np.ndarray, nodes: np.ndarray, spread: float) -> None:
    """Add edges from the neighbours of ``nodes`` back to them; full lists are pruned again."""
    target, source = graph[nodes].ravel(), np.repeat(nodes, graph.shape[1])
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    target, source = target[target >= 0], source[target >= 0]
    own, first, count = np.unique(target, return_index=True, return_counts=True)
    for at in range(0, int(count.max(initial=0)), DEGREE):  # a popular node takes its offers in turns
        here = count > at
        place = first[here, None] + at + np.arange(DEGREE)
        offered = np.where(at + np.arange(DEGREE) < count[here, None], source[np.minimum(place, len(source) - 1)], -1)
        for part in np.array_split(np.arange(here.sum()), -(-int(here.sum()) // BATCH)):
            who = own[here][part]
            graph[who] = robust_prune(x, who, np.hstack([graph[who], offered[part]]), spread)
