"""Check storm buffer areas, connected components and outlines against brute-force geometry on synthetic and sample tracks."""

from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest

from surgecast.operators.buffer_outline import build_buffer_outline
from surgecast.operators.buffer_pieces import find_buffer_components
from surgecast.operators.buffer_size import compute_buffer_area
from surgecast.plans.geo import queries
from surgecast.plans.statements import inline_dependencies
from surgecast.session import create_local_df
from tests import geometry
from tests.builders import NAN, NOON, to_sorted_tuples

KM = 1000


def circle_points(
    radius_km: float, count: int, arc_fraction: float = 1.0
) -> np.ndarray:
    angles = np.linspace(0, 2 * np.pi * arc_fraction, count, endpoint=False)
    return radius_km * KM * np.column_stack([np.cos(angles), np.sin(angles)])


SHAPES = {
    "single": [(-9000 * KM, 3000 * KM)],
    "repeated": [(123 * KM, -45 * KM)] * 5,
    "due west": [(-55 * KM * step, 0) for step in range(120)],
    "due north": [(0, 55 * KM * step) for step in range(120)],
    "returning": [
        (0, 0),
        (2000 * KM, 0),
        (900 * KM, 0),
        (450 * KM, 0),
        (2000 * KM, 499.9 * KM),
    ],
    "date line": [(20_000 * KM, 0), (-20_000 * KM, 0)],
    "nested rings": np.vstack([circle_points(2000, 60), circle_points(700, 20)]),
    "wandering": np.random.default_rng(3).normal(0, 260 * KM, (150, 2)).cumsum(axis=0),
    "just apart": np.vstack(
        [circle_points(40, 200, 0.25), circle_points(540.001, 200, 0.25)]
    ),
    "just touching": np.vstack(
        [
            circle_points(40, 200, 0.25),
            circle_points(540.001, 200, 0.25),
            circle_points(539.999, 200, 0.25)[77],
        ]
    ),
}


@pytest.fixture(scope="module")
def rows():
    return [
        (name, NOON + timedelta(hours=step) if step else None, lat, lon)
        for name in sorted(SHAPES)
        for step, (lat, lon) in enumerate(geometry.from_mercator(SHAPES[name]).tolist())
    ]


@pytest.fixture(scope="module")
def points(spark, rows):
    invalid_rows = [
        ("single", NOON, 90.0, 0.0),
        ("lost", NOON, NAN, 0.0),
        ("lost", None, 10.0, None),
    ]
    return create_local_df(
        spark,
        rows + invalid_rows,
        "storm_id string, pub_date timestamp, lat double, lon double",
    )


def sample_rows(duck, table: str) -> list[tuple]:
    valid_points_sql = f"SELECT storm_id, pub_date, lat, lon FROM {table} WHERE abs(lat) < 90 AND abs(lon) <= 180"
    return duck.sql(
        inline_dependencies(valid_points_sql)
        + " ORDER BY storm_id, pub_date NULLS FIRST"
    ).fetchall()


def project_tracks(rows) -> dict[str, np.ndarray]:
    by_storm = groupby(rows, key=lambda row: row[0])
    return {
        storm_id: geometry.to_mercator(np.array([row[2:] for row in track]))
        for storm_id, track in by_storm
    }


def check_areas(result_df, rows):
    assert to_sorted_tuples(result_df) == [
        (
            storm_id,
            len(np.unique(centres, axis=0)),
            pytest.approx(geometry.union_area_km2(centres), rel=0.02),
        )
        for storm_id, centres in project_tracks(rows).items()
    ]


def check_pieces(result_df, rows):
    labels_by_track = map(geometry.piece_numbers, project_tracks(rows).values())
    components = [
        (label, labels.count(label)) for labels in labels_by_track for label in labels
    ]
    assert to_sorted_tuples(result_df) == [
        row[:2] + component for row, component in zip(rows, components, strict=True)
    ]


def check_outlines(result_df, rows) -> dict[str, tuple[int, int]]:
    outlines = {row.storm_id: row for row in result_df.collect()}
    assert outlines.keys() == project_tracks(rows).keys()
    for storm_id, centres in project_tracks(rows).items():
        parts = geometry.parse_polygon_rings(outlines[storm_id].wkt)
        rings = [ring for part in parts for ring in part]
        assert (
            len(parts)
            == outlines[storm_id].parts
            == max(geometry.piece_numbers(centres))
        )
        assert all((ring[0] == ring[-1]).all() for ring in rings)
        assert all(
            (geometry.signed_area_km2(ring) > 0) == (ring is part[0])
            for part in parts
            for ring in part
        )
        assert sum(len(ring) - 1 for ring in rings) == outlines[storm_id].vertices
        assert sum(map(geometry.signed_area_km2, rings)) == pytest.approx(
            geometry.union_area_km2(centres), rel=0.01
        )
        relative_error = np.abs(
            geometry.nearest_distance(np.vstack(rings), centres) / geometry.RADIUS_M - 1
        )
        assert np.median(relative_error) < 0.005 and relative_error.max() < 1 / 8
    return {storm_id: (row.parts, row.holes) for storm_id, row in outlines.items()}


def test_buffer_areas_of_synthetic_tracks(points, rows):
    check_areas(compute_buffer_area(points), rows)


def test_buffer_components_of_synthetic_tracks(points, rows):
    check_pieces(find_buffer_components(points), rows)
    component_counts = {
        storm_id: max(geometry.piece_numbers(centres))
        for storm_id, centres in project_tracks(rows).items()
    }
    assert (
        component_counts["just apart"],
        component_counts["just touching"],
        component_counts["returning"],
    ) == (2, 1, 2)


def test_buffer_outlines_of_synthetic_tracks(points, rows):
    outlines_df = build_buffer_outline(points).cache()
    topology = check_outlines(outlines_df, rows)
    assert [topology[name] for name in ("repeated", "due west", "date line")] == [
        (1, 0),
        (1, 0),
        (2, 0),
    ]

    nested_parts = geometry.parse_polygon_rings(
        outlines_df.filter("storm_id = 'nested rings'").first().wkt
    )
    radii_km = [
        [np.linalg.norm(ring, axis=1).mean() / KM for ring in part]
        for part in nested_parts
    ]
    np.testing.assert_allclose(radii_km, [[2250, 1750], [950, 450]], atol=20)


def test_buffer_areas_of_sample_storms(spark, data_dir, duck):
    check_areas(
        queries.storm_buffer_area(spark, data_dir),
        sample_rows(duck, "storm_points_merged"),
    )


def test_buffer_components_of_sample_storms(spark, data_dir, duck):
    check_pieces(
        queries.storm_buffer_pieces(spark, data_dir),
        sample_rows(duck, "storm_points_merged"),
    )


def test_buffer_outlines_of_sample_storms(spark, data_dir, duck):
    check_outlines(
        queries.storm_buffer_polygon(spark, data_dir),
        sample_rows(duck, "silver_storms"),
    )
