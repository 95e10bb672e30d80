"""Build the outline polygon of each storm's buffer using marching squares.

The distance to the nearest storm position is aggregated on a tiled grid. The outline is the contour
where that distance equals the radius, and each grid square computes its segments independently.
Only these segments are collected per storm, so the group size depends on the projected perimeter
rather than on the number of positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.functions.arrow import apply_in_batches
from surgecast.functions.geodesy import mercator_lat, mercator_lon
from surgecast.functions.rings import POLYGON, stretches_to_polygon
from surgecast.operators.buffer_pieces import find_projected_components
from surgecast.operators.proximity import RISK_RADIUS_KM
from surgecast.session import get_shuffle_partitions

# Corner offsets of a grid square, counter-clockwise. Side k runs from corner k to corner k + 1.
_CORNERS = ((0, 0), (1, 0), (1, 1), (0, 1))
# If the outline crosses a square, all four corners are within one diagonal of the outline.
_OUTLINE_BAND_WIDTH = 1.5
_TILE_SIZE_STEPS = 32
# Positions are snapped to this many subdivisions per step, which bounds the distinct positions per tile.
_SUBDIVISIONS_PER_STEP = 32
# Added to the radius so that snapping never disconnects overlapping discs.
_MAX_ROUNDING_ERROR = 0.5**0.5 / _SUBDIVISIONS_PER_STEP

_TILE_KEY = ("storm_id", "piece_no", "tile_x", "tile_y")


def build_buffer_outline(
    points: DataFrame, radius_km: float = RISK_RADIUS_KM, steps_per_radius: int = 8
) -> DataFrame:
    """Return each storm's buffer as a WKT multipolygon in degrees, with part, hole and vertex counts.

    Shells are counter-clockwise and holes clockwise. With eight grid steps per radius, arcs are
    accurate to within 1% of the radius. Connected components are traced separately, which preserves
    even the narrowest gaps between them. Within a component, notches narrower than a step are smoothed out.
    """
    components = find_projected_components(points, radius_km)
    step_m = radius_km * 1000 / steps_per_radius
    squares = _build_grid_squares(
        _compute_signed_distances(
            _replicate_to_tiles(components, step_m, steps_per_radius), steps_per_radius
        )
    )
    segments = F.array_compact(
        F.array(*(_contour_segment(side, step_m) for side in range(4)))
    )
    return (
        squares.select("storm_id", F.explode(segments).alias("stretch"))
        .groupBy("storm_id")
        .agg(F.collect_list("stretch").alias("stretches"))
        .withColumn(
            "polygon",
            apply_in_batches(stretches_to_polygon, F.col("stretches"), POLYGON),
        )
        .select("storm_id", "polygon.*")
    )


def _replicate_to_tiles(
    points: DataFrame, step_m: float, radius_steps: int
) -> DataFrame:
    """Convert positions to grid steps and replicate them to every tile in range, to avoid shuffling grid nodes."""
    snapped_coords = [
        (
            F.rint(F.col(axis) / step_m * _SUBDIVISIONS_PER_STEP)
            / _SUBDIVISIONS_PER_STEP
        ).alias(axis)
        for axis in "xy"
    ]
    centres = points.select("storm_id", "piece_no", *snapped_coords).distinct()
    for axis in "xy":
        first_tile, last_tile = (
            F.floor(
                (F.col(axis) + sign * (radius_steps + _OUTLINE_BAND_WIDTH))
                / _TILE_SIZE_STEPS
            )
            for sign in (-1, 1)
        )
        centres = centres.withColumn(
            f"tile_{axis}", F.explode(F.sequence(first_tile, last_tile))
        )
    return centres.repartition(get_shuffle_partitions(points), *_TILE_KEY)


def _compute_signed_distances(centres: DataFrame, radius_steps: int) -> DataFrame:
    """Return grid nodes near the outline with their signed distance to it (negative inside the buffer)."""
    max_distance = radius_steps + _OUTLINE_BAND_WIDTH
    for index_col, axis in ("ix", "jy"):
        # Nodes on the border between two tiles belong to both.
        tile_origin = F.col(f"tile_{axis}") * _TILE_SIZE_STEPS
        first_node = F.greatest(F.ceil(F.col(axis) - max_distance), tile_origin)
        last_node = F.least(
            F.floor(F.col(axis) + max_distance), tile_origin + _TILE_SIZE_STEPS
        )
        centres = centres.withColumn(
            index_col, F.explode(F.sequence(first_node, last_node))
        )
    return (
        centres.withColumn("squared", F.expr("(i - x) * (i - x) + (j - y) * (j - y)"))
        .filter(F.col("squared") <= max_distance**2)
        .groupBy(*_TILE_KEY, "i", "j")
        .agg(
            (F.sqrt(F.min("squared")) - radius_steps - _MAX_ROUNDING_ERROR).alias(
                "clearance"
            )
        )
        .filter(F.col("clearance") >= -_OUTLINE_BAND_WIDTH)
    )


def _build_grid_squares(nodes: DataFrame) -> DataFrame:
    """Return grid squares, keyed by their lower-left node, with the signed distance at all four corners."""
    adjacent_squares = F.array(
        *(
            F.struct((F.col("i") - di).alias("i"), (F.col("j") - dj).alias("j"))
            for di, dj in _CORNERS
        )
    )
    corner_distances = [
        F.min(F.when(F.col("corner") == k, F.col("clearance"))).alias(f"corner_{k}")
        for k in range(4)
    ]
    return (
        nodes.select(
            *_TILE_KEY,
            "clearance",
            F.posexplode(adjacent_squares).alias("corner", "square"),
        )
        .groupBy(*_TILE_KEY, "square.i", "square.j")
        .agg(*corner_distances)
        .dropna()
    )


def _corner_distance(k: int) -> Column:
    return F.col(f"corner_{k % 4}")


def _side_id(k: int) -> Column:
    """Encode the doubled midpoint of side k as an ID that is the same for both adjacent squares."""
    (i0, j0), (i1, j1) = _CORNERS[k % 4], _CORNERS[(k + 1) % 4]
    return F.expr(f"shiftleft(2 * i + {i0 + i1}, 32) + 2 * j + {j0 + j1}")


def _contour_segment(k: int, step_m: float) -> Column:
    """Return the segment from side k to the next side that re-enters the buffer, or null if side k does not exit it."""
    (i0, j0), (i1, j1) = _CORNERS[k], _CORNERS[(k + 1) % 4]
    start_distance = _corner_distance(k)
    end_distance = _corner_distance(k + 1)
    # Clamp vertices away from grid nodes so that rings never touch each other.
    fraction = F.least(
        F.greatest(
            F.try_divide(start_distance, start_distance - end_distance), F.lit(0.001)
        ),
        F.lit(0.999),
    )
    reentry_side_id = F.when(_corner_distance(k + 2) < 0, _side_id(k + 1)).when(
        _corner_distance(k + 3) < 0, _side_id(k + 2)
    )
    segment = F.struct(
        "piece_no",
        _side_id(k).alias("start"),
        reentry_side_id.otherwise(_side_id(k + 3)).alias("end"),
        mercator_lon((F.col("i") + i0 + fraction * (i1 - i0)) * step_m).alias("lon"),
        mercator_lat((F.col("j") + j0 + fraction * (j1 - j0)) * step_m).alias("lat"),
    )
    return F.when((start_distance < 0) & (end_distance >= 0), segment)
