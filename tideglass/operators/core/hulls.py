"""Convex hull helpers that prune a point set to the candidates for farthest-point queries."""

import numpy as np

_PRUNING_THRESHOLD = 24


def outline(positions: np.ndarray) -> np.ndarray:
    """Return a subset of positions (``lat + 1j * lon``) that includes all spherical hull vertices.

    Any circle smaller than a hemisphere that contains the subset therefore contains every position.
    Positions are mapped onto a cube by gnomonic projection, which turns great circles into straight
    lines, and the vertices of each face's planar hull are kept.
    """
    positions = np.unique(positions)
    if len(positions) <= _PRUNING_THRESHOLD:
        return positions
    lat = np.radians(positions.real)
    lon = np.radians(positions.imag)
    vectors = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    major_axis = np.abs(vectors).argmax(axis=0)
    indices = np.arange(len(positions))
    depth, u, v = (vectors[(major_axis + offset) % 3, indices] for offset in range(3))
    projected = (u + 1j * v) / depth
    faces = 2 * major_axis + (depth < 0)
    vertices = {
        i
        for face in set(faces)
        for i in _hull_vertices(projected, indices[faces == face])
    }
    return positions[sorted(vertices)]


def hull_boundary_indices(points: np.ndarray, tolerance: float) -> np.ndarray:
    """Return the first index of each distinct point within ``tolerance`` of the hull boundary.

    Points are encoded as ``x + 1j * y``.
    """
    return np.unique(
        _hull_vertices(points, np.unique(points, return_index=True)[1], tolerance)
    )


def _hull_vertices(
    points: np.ndarray, indices: np.ndarray, tolerance: float = 0.0
) -> list[int]:
    """Return hull vertex indices using Quickhull: split each edge at its farthest outside point."""
    first = indices[points[indices].argmin()]
    last = indices[points[indices].argmax()]
    vertices = [first, last]
    edges = [(first, last, indices), (last, first, indices)]
    while edges:
        start, end, candidates = edges.pop()
        edge = points[end] - points[start]
        cross_products = ((points[candidates] - points[start]) * np.conj(edge)).imag
        outside = candidates[cross_products > -tolerance * abs(edge)]
        if cross_products.max(initial=0) > tolerance * abs(edge):
            vertices.append(vertex := candidates[cross_products.argmax()])
            outside = outside[outside != vertex]
            edges += [(start, vertex, outside), (vertex, end, outside)]
        else:
            vertices.extend(outside)
    return vertices
