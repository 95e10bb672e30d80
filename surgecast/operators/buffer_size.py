"""Extent and area of a storm's buffer, the union of equal-radius discs around its projected positions."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.functions.geodesy import mercator_lat, mercator_lon
from surgecast.operators.proximity import (
    RISK_RADIUS_KM,
    validate_radius,
    project_to_mercator,
)
from surgecast.session import get_shuffle_partitions

PIXELS_PER_RADIUS = 32
# Each tile scanline is stored in one 64-bit integer; two bits are left unused so that masks never overflow.
_TILE_WIDTH = 62
_TILE_HEIGHT = 16


def compute_buffer_extent(
    points: DataFrame, radius_km: float = RISK_RADIUS_KM
) -> DataFrame:
    """Return the bounding box of each storm's buffer in degrees; it may extend past the antimeridian."""
    validate_radius(radius_km)
    radius_m = radius_km * 1000
    return (
        project_to_mercator(points)
        .groupBy("storm_id")
        .agg(
            F.count("*").alias("points"),
            mercator_lon(F.min("x") - radius_m).alias("west"),
            mercator_lon(F.max("x") + radius_m).alias("east"),
            mercator_lat(F.min("y") - radius_m).alias("south"),
            mercator_lat(F.max("y") + radius_m).alias("north"),
        )
    )


def compute_buffer_area(
    points: DataFrame, radius_km: float = RISK_RADIUS_KM
) -> DataFrame:
    """Return each storm's count of distinct ``positions`` and projected buffer area, counting overlaps once.

    Each disc is rasterized into the few bitmap tiles it intersects. Tiles are merged with a bitwise OR,
    partially aggregated before the shuffle, so no pairwise comparison is needed. A buffer is at least 64
    pixels across, so the error is about 1/64 at worst and usually below 0.3%.
    """
    validate_radius(radius_km)
    pixel_km = radius_km / PIXELS_PER_RADIUS
    positions = project_to_mercator(points.select("storm_id", "lat", "lon").distinct())
    centres = positions.select(
        "storm_id", *((F.col(axis) / (pixel_km * 1000)).alias(axis) for axis in "xy")
    )
    # Range partitioning balances the load and co-locates nearby positions, so their tiles merge map-side.
    discs = centres.repartitionByRange(
        get_shuffle_partitions(points), "storm_id", "x", "y"
    )
    for axis, tile_size in (("x", _TILE_WIDTH), ("y", _TILE_HEIGHT)):
        first_tile, last_tile = (
            F.floor((F.col(axis) + sign * PIXELS_PER_RADIUS) / tile_size)
            for sign in (-1, 1)
        )
        discs = discs.select(
            "*",
            F.posexplode(F.sequence(first_tile, last_tile)).alias(
                f"copy_{axis}", f"tile_{axis}"
            ),
        )
        discs = discs.withColumn(axis, F.col(axis) - F.col(f"tile_{axis}") * tile_size)

    covered_pixels = reduce(
        add,
        (
            F.bit_count(F.bit_or(_chord_mask(scanline)))
            for scanline in range(_TILE_HEIGHT)
        ),
    )
    return (
        discs.groupBy("storm_id", "tile_x", "tile_y")
        .agg(
            F.count_if(F.expr("copy_x = 0 AND copy_y = 0")).alias("positions"),
            covered_pixels.alias("pixels"),
        )
        .groupBy("storm_id")
        .agg(
            F.sum("positions").alias("positions"),
            (F.sum("pixels") * pixel_km**2).alias("area_km2"),
        )
    )


def _chord_mask(scanline: int) -> Column:
    """Return a bitmask of the pixels in a tile scanline that lie inside the disc centred at ``x``, ``y``."""
    half_chord = f"sqrt(greatest({PIXELS_PER_RADIUS**2} - (y - {scanline}) * (y - {scanline}), 0))"
    start, end = (
        f"int(least(greatest(ceil(x {sign} {half_chord}), 0), {_TILE_WIDTH}))"
        for sign in "-+"
    )
    return F.expr(f"shiftleft(1L, {end}) - shiftleft(1L, {start})")
