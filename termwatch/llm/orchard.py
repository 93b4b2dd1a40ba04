"""Orchard's algorithm (1991) for exact nearest-centroid search in a codebook.

Each centroid stores a list of the others, sorted by distance. A search scans the list of the current best centroid and
restarts on a new list whenever it finds a better one. By the triangle inequality, a centroid more than twice as far
from the current best as the query vector is can neither beat it nor tie with it, so the search stops there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from termwatch.llm.arrays import squared_norms

_SENTINEL_DISTANCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class OrchardIndex:
    """The `centres`, their sorted `neighbours` and the squared distances to them (`gaps`), by subspace and centroid.

    Each neighbour list ends with a sentinel distance that stops the search. `starts` holds the initial centroid for
    each subspace.
    """

    centres: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray
    starts: np.ndarray

    @classmethod
    def over(cls, codebooks: np.ndarray) -> OrchardIndex:
        distances = np.array(
            [
                [squared_norms(codebook - centroid) for centroid in codebook]
                for codebook in codebooks
            ]
        )
        medoids = distances.sum(axis=2, dtype=float).argmin(axis=1)
        diagonal = np.arange(codebooks.shape[1])
        distances[:, diagonal, diagonal] = _SENTINEL_DISTANCE
        neighbours = np.argsort(distances, axis=2, kind="stable")
        return cls(
            codebooks,
            neighbours,
            np.take_along_axis(distances, neighbours, axis=2),
            medoids,
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid and its squared distance per point and subspace. Ties go to the lower index."""
        best, best_distance, _ = self.walk(points)
        return best, best_distance

    def walk(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the results of `nearest`, plus a mask by point, subspace and centroid of the distances computed.

        The search is vectorised over all points and subspaces: each iteration advances every active search by one
        position in its neighbour list.
        """
        num_subspaces, num_centroids, subspace_dim = self.centres.shape
        subvectors = points.reshape(len(points) * num_subspaces, subspace_dim)
        centroids = self.centres.reshape(num_subspaces * num_centroids, subspace_dim)
        active = np.arange(len(subvectors))
        codebook_offsets = np.tile(
            np.arange(num_subspaces) * num_centroids, len(points)
        )
        best = np.tile(self.starts, len(points))
        best_distance = squared_norms(subvectors - centroids[codebook_offsets + best])
        visited = np.zeros(len(subvectors) * num_centroids, bool)
        visited[active * num_centroids + best] = True

        # Each cursor is an index into the flattened neighbour lists.
        cursors = (codebook_offsets + best) * num_centroids
        while len(active):
            within_bound = np.flatnonzero(
                self.gaps.take(cursors) <= 4 * best_distance.take(active)
            )
            active = active.take(within_bound)
            cursors = cursors.take(within_bound)
            next_neighbours = self.neighbours.take(cursors)
            cursors += 1

            unvisited = np.flatnonzero(
                ~visited.take(active * num_centroids + next_neighbours)
            )
            search_ids = active.take(unvisited)
            candidates = next_neighbours.take(unvisited)
            visited[search_ids * num_centroids + candidates] = True
            rows = codebook_offsets.take(search_ids) + candidates
            min_distance = best_distance.take(search_ids)
            distances = squared_norms(
                subvectors.take(search_ids, axis=0) - centroids.take(rows, axis=0)
            )

            improved = np.flatnonzero(
                (distances < min_distance)
                | (distances == min_distance) & (candidates < best.take(search_ids))
            )
            best[search_ids[improved]], best_distance[search_ids[improved]] = (
                candidates[improved],
                distances[improved],
            )
            cursors[unvisited[improved]] = rows[improved] * num_centroids
        shape = len(points), num_subspaces
        return (
            best.reshape(shape),
            best_distance.reshape(shape),
            visited.reshape(*shape, num_centroids),
        )
