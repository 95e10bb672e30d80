"""Brute-force reference geometry on (lat, lon) or (x, y) arrays, used to verify the distributed implementations."""

import json

import numpy as np

RADIUS_M = 250_000


def to_mercator(points: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(points).T
    return 6378137 * np.column_stack([lon, np.arcsinh(np.tan(lat))])


def from_mercator(centres) -> np.ndarray:
    x, y = np.asarray(centres, dtype=float).T / 6378137
    return np.degrees(np.column_stack([np.arctan(np.sinh(y)), x]))


def great_circle_km(points_a: np.ndarray, points_b: np.ndarray) -> np.ndarray:
    def to_unit_vectors(points):
        lat, lon = np.radians(points).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    a = to_unit_vectors(points_a)
    b = to_unit_vectors(points_b)
    return 6371.0 * np.arctan2(np.linalg.norm(np.cross(a[:, None], b), axis=2), a @ b.T)


def nearest_distance(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centres, axis=2).min(axis=1)


def union_area_km2(centres: np.ndarray, step: float = 500.0) -> float:
    """Approximate the area of the discs' union by summing the exact covered length of closely spaced scanlines."""
    x, y = centres.T
    scanlines = np.arange(y.min() - RADIUS_M + step / 2, y.max() + RADIUS_M, step)[
        :, None
    ]
    half_chords = np.sqrt(np.maximum(RADIUS_M**2 - (scanlines - y) ** 2, 0))
    starts = np.sort(x - half_chords)
    ends = np.sort(x + half_chords)
    gaps = np.maximum(starts[:, 1:] - ends[:, :-1], 0)
    return ((ends[:, -1] - starts[:, 0]).sum() - gaps.sum()) * step / 1e6


def piece_numbers(centres: np.ndarray) -> list[int]:
    """Label the connected components of overlapping discs, numbered from 1 in order of first appearance."""
    adjacency = np.linalg.norm(centres[:, None] - centres, axis=2) < 2 * RADIUS_M
    labels = np.zeros(len(centres), dtype=int)
    while not labels.all():
        visited = np.arange(len(centres)) == labels.argmin()
        while (expanded := adjacency[visited].any(axis=0)).sum() > visited.sum():
            visited = expanded
        labels[visited] = labels.max() + 1
    return labels.tolist()


def parse_polygon_rings(wkt: str) -> list[list[np.ndarray]]:
    """Parse a WKT multipolygon into the rings of each polygon, in Web Mercator metres."""
    as_json = (
        wkt.removeprefix("MULTIPOLYGON ")
        .replace("(", "[")
        .replace(")", "]")
        .replace(", ", ",")
        .replace(" ", ",")
    )
    return [
        [to_mercator(np.reshape(ring, (-1, 2))[:, ::-1]) for ring in polygon]
        for polygon in json.loads(as_json)
    ]


def signed_area_km2(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return (x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / 2e6
