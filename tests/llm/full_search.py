"""Pure-Python reference implementation of k-means (Lloyd's algorithm) with brute-force nearest-centroid search."""

from __future__ import annotations

import math
from collections.abc import Sequence

Point = Sequence[int]

NAN, INFINITY = float("nan"), float("inf")


def quantize_vector(
    vector: Sequence[float | None] | None, dimension: int
) -> list[int] | None:
    if (
        vector is None
        or len(vector) != dimension
        or not all(x is not None and abs(x) < 1e5 for x in vector)
    ):
        return None
    return [math.floor(256 * x) for x in vector]


def nearest(point: Point, centres: Sequence[Point]) -> tuple[int, int]:
    """Return the index of the nearest centroid and the squared distance to it."""
    distances = [
        sum((x - y) ** 2 for x, y in zip(point, centre, strict=True))
        for centre in centres
    ]
    return distances.index(min(distances)), min(distances)


def refine_centroids(
    points: Sequence[Point], centres: Sequence[Point], iterations: int
) -> list[Point]:
    for _ in range(iterations):
        clusters = [[] for _ in centres]
        for point in points:
            clusters[nearest(point, centres)[0]].append(point)
        centres = [
            [sum(axis) // len(pts) for axis in zip(*pts)] if pts else old
            for pts, old in zip(clusters, centres)
        ]
    return list(centres)
