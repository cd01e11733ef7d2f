"""Hierarchical navigable small-world graph over unit vectors, in NumPy.

Level 0 links all vectors, each higher level a share of those below.  A search
walks down from the top level and keeps a beam of the best vectors seen on
level 0.  Many queries walk at once, so each step is a few array operations.
"""

from __future__ import annotations

import numpy as np


def _top(sims: np.ndarray, keep: int) -> np.ndarray:
    """Columns of the ``keep`` largest values of each row, largest first."""
    if sims.shape[1] > keep:
        part = np.argpartition(-sims, keep - 1, axis=1)[:, :keep]
        return np.take_along_axis(part, np.argsort(-np.take_along_axis(sims, part, 1), axis=1, kind="stable"), 1)
    return np.argsort(-sims, axis=1, kind="stable")


class SmallWorldGraph:
    """``vectors``: one unit vector per row.  ``links``: neighbours of a vector
    on level 0; ``beam``: vectors looked at when one is inserted."""

    def __init__(self, vectors: np.ndarray, links: int = 32, beam: int = 48, shrink: int = 16, batch: int = 512):
        self.vectors = vectors.astype(np.float32)
        self.links, self.beam, self.batch = links, beam, batch
        sizes = [len(vectors)]
        while sizes[-1] > 4 * links:
            sizes.append(max(links, sizes[-1] // shrink))
        self.levels: list[np.ndarray] = []  # from the top down; level 0 is the last
        for size in reversed(sizes):
            self._add_level(size)

    def _add_level(self, size: int) -> None:
        graph = np.full((size, self.links), -1, dtype=np.int32)
        above = list(self.levels)
        self.levels.append(graph)
        done = min(size, self.links + 1)
        for node in range(done):
            graph[node, : done - 1] = np.delete(np.arange(done), node)
        while done < size:
            new = np.arange(done, min(size, done + min(done, self.batch)))
            found, sims = self._walk(self.vectors[new], self.beam, above, done)
            near = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(near, -2)
            found = np.hstack([found, np.broadcast_to(new, (len(new), len(new)))])
            sims = np.hstack([sims, near])
            best = _top(sims, self.beam)
            found, sims = np.take_along_axis(found, best, 1), np.take_along_axis(sims, best, 1)
            graph[new] = self._choose(found, sims)
            self._link_back(graph, new)
            done = int(new[-1]) + 1

    def _choose(self, found: np.ndarray, sims: np.ndarray) -> np.ndarray:
        """Neighbours in different directions first, then the nearest others."""
        found = np.where(sims > -1.5, found, -1)
        near = self.vectors[found]
        between = near @ near.transpose(0, 2, 1)
        kept = np.zeros(found.shape, bool)
        closest = np.full(found.shape, -2.0, np.float32)  # to the neighbours kept so far
        for at in range(found.shape[1]):
            keep = (found[:, at] >= 0) & (sims[:, at] > closest[:, at])
            kept[:, at] = keep
            np.maximum(closest, np.where(keep[:, None], between[:, at], -2), out=closest)
        order = np.argsort(np.where(found < 0, 2, ~kept), axis=1, kind="stable")[:, : self.links]
        chosen = np.take_along_axis(found, order, 1)
        return np.pad(chosen, ((0, 0), (0, self.links - chosen.shape[1])), constant_values=-1)

    def _link_back(self, graph: np.ndarray, new: np.ndarray) -> None:
        """Links each neighbour of ``new`` back, and thins out what is too much."""
        source, target = np.repeat(new, self.links), graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        sims = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-sims, target))
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(first, counts)
        fits = rank < self.links
        added = np.full((len(nodes), self.links), -1, np.int32)
        added[np.repeat(np.arange(len(nodes)), counts)[fits], rank[fits]] = source[fits]
        for lo in range(0, len(nodes), self.batch):
            part = slice(lo, lo + self.batch)
            found = np.hstack([graph[nodes[part]], added[part]])
            sims = np.einsum("ijk,ik->ij", self.vectors[found], self.vectors[nodes[part]])
            twice = (added[part][:, :, None] == graph[nodes[part]][:, None, :]).any(axis=2)
            sims[:, self.links :][twice] = -2
            sims[found < 0] = -2
            best = _top(sims, 2 * self.links)
            graph[nodes[part]] = self._choose(np.take_along_axis(found, best, 1), np.take_along_axis(sims, best, 1))

    def _walk(self, queries: np.ndarray, beam: int, levels: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Walks down ``levels`` and then searches the first ``size`` vectors of
        the level below them."""
        entries = np.zeros((len(queries), 1), np.int64)
        for graph in levels:
            entries = self._search(queries, graph, entries, 4, len(graph))[0][:, :4]
            entries = np.where(entries < 0, entries[:, :1], entries)
        return self._search(queries, self.levels[len(levels)], entries, beam, size)

    def _search(self, queries: np.ndarray, graph: np.ndarray, entries: np.ndarray, beam: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        count, step = len(queries), 4
        rows = np.arange(count)[:, None]
        seen = np.zeros((count, size + 1), bool)
        seen[:, -1] = True
        ids = np.full((count, beam), -1, np.int64)
        sims = np.full((count, beam), -2, np.float32)
        opened = np.ones((count, beam), bool)
        entries = np.where(entries < size, entries, 0)
        first = np.sort(entries, axis=1)
        first[:, 1:][first[:, 1:] == first[:, :-1]] = -1
        width = min(beam, first.shape[1])
        ids[:, :width] = first[:, :width]
        sims[:, :width] = np.where(ids[:, :width] >= 0, np.einsum("ijk,ik->ij", self.vectors[ids[:, :width]], queries), -2)
        opened[:, :width] = ids[:, :width] < 0
        seen[rows, ids[:, :width]] = True
        live = np.arange(count)
        while len(live):
            closed = np.where(opened[live], -3, sims[live])
            pick = _top(closed, min(step, beam))
            good = np.take_along_axis(closed, pick, 1) > -3
            opened[live[:, None], pick] = True
            nodes = np.where(good, ids[live[:, None], pick], -1)
            near = np.where(nodes[:, :, None] >= 0, graph[nodes], -1).reshape(len(live), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near = np.where(seen[live[:, None], near], -1, near)
            seen[live[:, None], near] = True
            new = np.full(near.shape, -2, np.float32)
            row, column = np.nonzero(near >= 0)
            new[row, column] = np.einsum("ij,ij->i", self.vectors[near[row, column]], queries[live[row]])
            every = np.hstack([sims[live], new])
            best = _top(every, beam)
            sims[live] = np.take_along_axis(every, best, 1)
            ids[live] = np.take_along_axis(np.hstack([ids[live], near]), best, 1)
            opened[live] = np.take_along_axis(np.hstack([opened[live], near < 0]), best, 1)
            live = live[~opened[live].all(axis=1)]
        return ids, sims

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and similarities of up to ``beam`` near vectors for each query,
        nearest first; -1 where there are fewer."""
        return self._walk(queries.astype(np.float32), beam, self.levels[:-1], len(self.vectors))
