"""Distance joins between storm positions and refineries, by great-circle or Web Mercator distance.

Space is divided into grid cells as wide as the search radius. Each position is assigned to one cell
and each site is replicated to its own and all adjacent cells, so an equi-join finds each nearby pair
exactly once without a cross join. There is no join hint: Spark broadcasts the sites while they are
below its size threshold, and otherwise shuffles by cell and lets AQE split skewed partitions.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.functions.geodesy import (
    EARTH_RADIUS_KM,
    great_circle_km,
    mercator_x,
    mercator_y,
    on_globe,
    on_map,
    unit_vector,
)
from surgecast.functions.once import with_columns_no_pushdown

RISK_RADIUS_KM = 250.0

# Search slightly beyond the radius so that floating-point error never drops a pair on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-6


def validate_radius(radius_km: float) -> None:
    """Raise ``ValueError`` unless the radius is a positive, finite number."""
    if not 0 < radius_km < math.inf:
        raise ValueError(f"the radius must be positive, got {radius_km}")


def project_to_mercator(points: DataFrame) -> DataFrame:
    """Add ``x`` and ``y`` in Web Mercator metres, dropping rows that cannot be projected."""
    lat, lon = F.col("lat"), F.col("lon")
    valid_points = with_columns_no_pushdown(points, lat=lat, lon=lon).filter(
        on_map(lat, lon)
    )
    return with_columns_no_pushdown(valid_points, x=mercator_x(lon), y=mercator_y(lat))


def _project_to_cartesian(points: DataFrame) -> DataFrame:
    lat, lon = F.col("lat"), F.col("lon")
    x, y, z = unit_vector(lat, lon)
    valid_points = with_columns_no_pushdown(points, lat=lat, lon=lon).filter(
        on_globe(lat, lon)
    )
    return with_columns_no_pushdown(valid_points, x=x, y=y, z=z)


def join_within_great_circle_radius(
    points: DataFrame, refineries: DataFrame, radius_km: float = RISK_RADIUS_KM
) -> DataFrame:
    """Join each point to every refinery at a great-circle distance of at most ``radius_km``.

    Adds ``refinery_id``, ``capacity_bpd`` and ``distance_km``. ``points`` may be a streaming DataFrame.
    """
    validate_radius(radius_km)
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    distance = great_circle_km(*map(F.col, ("lat", "lon", "site_lat", "site_lon")))
    return (
        _find_candidate_pairs(
            _project_to_cartesian(points),
            _project_to_cartesian(refineries),
            ["x", "y", "z"],
            chord,
        )
        .select(
            *points.columns,
            "refinery_id",
            "capacity_bpd",
            "is_well_inside",
            distance.alias("distance_km"),
        )
        .filter(F.col("is_well_inside") | (F.col("distance_km") <= radius_km))
        .drop("is_well_inside")
    )


def join_within_mercator_radius(
    points: DataFrame, refineries: DataFrame, radius_km: float = RISK_RADIUS_KM
) -> DataFrame:
    """Join each point to every refinery at a Web Mercator distance strictly below ``radius_km``.

    Adds ``refinery_id``, ``capacity_bpd`` and ``distance_m``. Projected distances exceed true ones
    away from the equator, and the projection does not wrap at the antimeridian.
    """
    validate_radius(radius_km)
    distance = F.hypot(F.col("x") - F.col("site_x"), F.col("y") - F.col("site_y"))
    return (
        _find_candidate_pairs(
            project_to_mercator(points),
            project_to_mercator(refineries),
            ["x", "y"],
            radius_km * 1000,
        )
        .select(
            *points.columns, "refinery_id", "capacity_bpd", distance.alias("distance_m")
        )
        .filter(F.col("distance_m") < radius_km * 1000)
    )


def _find_candidate_pairs(
    points: DataFrame, sites: DataFrame, axes: list[str], radius: float
) -> DataFrame:
    """Return pairs within a Euclidean distance of ``radius``, plus a small tolerance.

    ``is_well_inside`` flags the pairs that are within ``radius`` regardless of rounding error.
    """
    search_radius = radius * _TOLERANCE_FACTOR

    def cell_index(axis: str) -> Column:
        return F.floor(F.col(axis) / search_radius)

    site_cells = sites
    for axis in axes:
        site_cells = site_cells.withColumn(
            f"cell_{axis}",
            F.explode(F.sequence(cell_index(axis) - 1, cell_index(axis) + 1)),
        )
    cell_columns = {f"cell_{axis}": cell_index(axis) for axis in axes}
    site_position = [
        F.col(name).alias(f"site_{name}") for name in ("lat", "lon", *axes)
    ]
    site_cells = site_cells.select(
        *cell_columns, "refinery_id", "capacity_bpd", *site_position
    )

    deltas = [F.col(axis) - F.col(f"site_{axis}") for axis in axes]
    squared_distance = reduce(add, (delta * delta for delta in deltas))
    return (
        points.withColumns(cell_columns)
        .join(site_cells, list(cell_columns))
        .filter(squared_distance <= search_radius**2)
        .withColumn(
            "is_well_inside", squared_distance < (radius / _TOLERANCE_FACTOR) ** 2
        )
    )
