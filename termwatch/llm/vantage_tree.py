"""A vantage-point tree (Yianilos, 1993) for exact nearest-centroid search over integer points.

Each internal node holds one centroid, its vantage point, and splits the rest into a nearer and a farther half. By the
triangle inequality, a point's distance to the shell containing a half is a lower bound for every centroid in that half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from termwatch.llm.arrays import squared_norms

LEAF_SIZE = 4
# Bounds involve square roots. Lower them by this relative margin, well above any rounding error, so ties are never pruned.
_ROUNDING_MARGIN = 1e-12
_NO_CHILD = -1


@dataclass(frozen=True)
class VantageTree:
    """A tree stored as per-node arrays: `members` (leaf centroids or the vantage point), two `children` and their `shells`.

    Members are sorted in ascending order and padded by repeating the last one. A shell is the minimum and maximum distance
    from the vantage point to the centroids in that child's subtree. The root is node 0.
    """

    centroids: np.ndarray
    members: np.ndarray
    children: np.ndarray
    shells: np.ndarray

    @classmethod
    def over(cls, centres: np.ndarray) -> VantageTree:
        """Build a tree over the centroids of a single subspace. Splitting by rank keeps it balanced even with duplicates."""
        (centroids,), groups, members, children, shells = (
            centres,
            [np.arange(centres.shape[1])],
            [],
            [],
            [],
        )
        for group in groups:
            if len(group) <= LEAF_SIZE:
                members.append(
                    np.pad(np.sort(group), (0, LEAF_SIZE - len(group)), "edge")
                )
                children.append([_NO_CHILD] * 2)
                shells.append(np.zeros((2, 2)))
                continue
            # Choose the centroid farthest from the group mean, which gives the widest spread of distances to the others.
            vantage = group[
                np.argmax(
                    squared_norms(
                        centroids[group] - centroids[group].sum(axis=0) // len(group)
                    )
                )
            ]
            others = group[group != vantage]
            distances = np.sqrt(squared_norms(centroids[others] - centroids[vantage]))
            halves = np.array_split(np.argsort(distances, kind="stable"), 2)
            members.append(np.full(LEAF_SIZE, vantage))
            children.append([len(groups), len(groups) + 1])
            shells.append([distances[half[[0, -1]]] for half in halves])
            groups += [others[half] for half in halves]
        return cls(centroids, np.array(members), np.array(children), np.array(shells))

    @property
    def centres(self) -> np.ndarray:
        return self.centroids[None]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance as column vectors. Ties go to the lower index."""
        search = BestFirstSearch(self, points)
        search.run()
        return search.best[:, None], search.best_distance[:, None]


class BestFirstSearch:
    """Vectorised branch-and-bound search. Each point has its own priority queue and traverses the tree independently.

    A queue is a row of `_nodes` with their lower bounds in `_bounds`, where infinity marks an empty slot.
    """

    def __init__(self, tree: VantageTree, points: np.ndarray) -> None:
        self._tree, self._points = tree, points
        self.best = np.zeros(len(points), np.int64)
        self.best_distance = np.full(len(points), np.iinfo(np.int64).max)
        self.distances_taken = 0
        num_leaves = np.count_nonzero(tree.children[:, 0] == _NO_CHILD)
        self._nodes = np.zeros((len(points), num_leaves), np.int32)
        self._bounds = np.full((len(points), num_leaves), np.inf)
        self._bounds[:, 0] = 0
        self._lengths = np.ones(len(points), np.intp)

    def run(self) -> None:
        """Visit each point's node with the smallest lower bound, until no node is within its best distance so far."""
        rows = np.arange(len(self._points))
        while len(rows):
            slots = self._bounds[rows, : self._lengths[rows].max()].argmin(axis=1)
            # The radius is inclusive, because a node exactly on it may hold a tied centroid with a lower index.
            within_radius = self._bounds[rows, slots] <= np.sqrt(
                self.best_distance[rows]
            )
            rows = rows[within_radius]
            slots = slots[within_radius]
            is_leaf = self._tree.children[self._nodes[rows, slots], 0] == _NO_CHILD
            self._visit_leaves(rows[is_leaf], slots[is_leaf])
            self._branch(rows[~is_leaf], slots[~is_leaf])

    def _visit_leaves(self, rows: np.ndarray, slots: np.ndarray) -> None:
        self._measure(rows, self._tree.members[self._nodes[rows, slots]])
        self._bounds[rows, slots] = np.inf

    def _branch(self, rows: np.ndarray, slots: np.ndarray) -> None:
        """Compute distances to the vantage points, then enqueue one child in its parent's slot and append the other."""
        nodes = self._nodes[rows, slots]
        vantage_distance = np.sqrt(self._measure(rows, self._tree.members[nodes, :1]))
        inner, outer = self._tree.shells[nodes].transpose(2, 0, 1)
        shell_distance = np.maximum(
            inner - vantage_distance, vantage_distance - outer
        ) - _ROUNDING_MARGIN * (vantage_distance + outer)
        child_slots = rows[:, None], np.stack([slots, self._lengths[rows]], axis=1)
        self._bounds[child_slots] = np.maximum(
            shell_distance, self._bounds[rows, slots, None]
        )
        self._nodes[child_slots] = self._tree.children[nodes]
        self._lengths[rows] += 1

    def _measure(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return exact squared distances from each point to its candidates (in ascending order), and update the best match."""
        distances = squared_norms(
            self._tree.centroids[candidates] - self._points[rows, None]
        )
        closest = np.arange(len(rows)), distances.argmin(axis=1)
        index = candidates[closest]
        distance = distances[closest]
        current_best = self.best_distance[rows]
        improved = (distance < current_best) | (distance == current_best) & (
            index < self.best[rows]
        )
        self.best[rows[improved]], self.best_distance[rows[improved]] = (
            index[improved],
            distance[improved],
        )
        self.distances_taken += distances.size
        return distances
