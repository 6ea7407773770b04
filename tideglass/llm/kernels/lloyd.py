"""The assignment step of Lloyd's algorithm in exact integers, skipping unchanged centroids."""

import numpy as np


def update_assignments(
    points: np.ndarray,
    centroids: np.ndarray,
    moved: np.ndarray,
    labels: np.ndarray,
    distances: np.ndarray,
) -> np.ndarray:
    """Update each point's nearest centroid and squared distance in place.

    If a point's centroid is unchanged, it is still the nearest of the unchanged centroids, so only
    the ``moved`` ones need checking. All other points are compared with every centroid. Ties go to
    the lower index. Returns the number of centroids checked per point.
    """
    moved_idx = np.flatnonzero(moved)
    needs_rescan = moved[labels]
    rescan_idx = np.flatnonzero(needs_rescan)
    stable_idx = np.flatnonzero(~needs_rescan)
    if len(moved_idx):
        labels[rescan_idx], distances[rescan_idx] = _nearest_centroids(
            points[rescan_idx], centroids
        )
        nearest, new_dist = _nearest_centroids(points[stable_idx], centroids[moved_idx])
        candidates = moved_idx[nearest]
        old_dist = distances[stable_idx]
        reassign = (new_dist < old_dist) | (
            (new_dist == old_dist) & (candidates < labels[stable_idx])
        )
        labels[stable_idx[reassign]], distances[stable_idx[reassign]] = (
            candidates[reassign],
            new_dist[reassign],
        )
    return np.where(needs_rescan, len(centroids), len(moved_idx))


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index and squared distance.

    Uses |p - c|^2 = |p|^2 + |c|^2 - 2 * dot(p, c), where only the last two terms depend on c.
    """
    partial_dist = points @ (-2 * centroids.T)
    partial_dist += np.einsum("ij,ij->i", centroids, centroids)
    nearest = partial_dist.argmin(axis=1)
    return nearest, partial_dist[np.arange(len(points)), nearest] + np.einsum(
        "ij,ij->i", points, points
    )
