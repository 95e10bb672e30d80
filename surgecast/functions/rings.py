"""Assemble a geometry's boundary segments into rings and serialize them as WKT."""

import numpy as np

POLYGON = "struct<parts: int, holes: int, vertices: int, wkt: string>"


def stretches_to_polygon(stretches: list[dict]) -> dict:
    """Build a multipolygon from directed segments that connect end to start and have the interior on their left."""
    rings = _build_closed_rings(stretches)
    shells = sorted(
        (ring for ring in rings if _signed_area(ring) > 0), key=_signed_area
    )
    holes = [ring for ring in rings if _signed_area(ring) < 0]
    parts = [[shell] for shell in shells]
    for hole in holes:
        # Shells are sorted by area, so the first one that contains a hole is the innermost.
        next(
            (part for part in parts if _contains_point(part[0], hole[0])), parts[-1]
        ).append(hole)
    parts_wkt = ", ".join(
        f"({', '.join(map(_ring_to_wkt, part))})" for part in reversed(parts)
    )
    return {
        "parts": len(parts),
        "holes": len(holes),
        "vertices": len(stretches),
        "wkt": f"MULTIPOLYGON ({parts_wkt})",
    }


def _build_closed_rings(stretches: list[dict]) -> list[np.ndarray]:
    unvisited = {
        (segment["piece_no"], segment["start"]): segment for segment in stretches
    }
    rings = []
    for segment_key in sorted(unvisited):
        vertices = []
        while segment := unvisited.pop(segment_key, None):
            vertices.append((segment["lon"], segment["lat"]))
            segment_key = (segment["piece_no"], segment["end"])
        if vertices:
            rings.append(np.array([*vertices, vertices[0]]))
    return rings


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1])) / 2


def _contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
    x, y = (ring - point).T
    angles = np.unwrap(np.arctan2(y, x))
    return abs(angles[-1] - angles[0]) > np.pi


def _ring_to_wkt(ring: np.ndarray) -> str:
    return f"({', '.join(f'{lon:.6f} {lat:.6f}' for lon, lat in ring.tolist())})"
