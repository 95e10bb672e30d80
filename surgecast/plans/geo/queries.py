"""Queries for storm-to-refinery distances and storm buffer geometry."""

from pyspark.sql import DataFrame, SparkSession

from surgecast.operators import exposure
from surgecast.operators.buffer_outline import build_buffer_outline
from surgecast.operators.buffer_pieces import find_buffer_components
from surgecast.operators.buffer_size import compute_buffer_area, compute_buffer_extent
from surgecast.operators.proximity import (
    RISK_RADIUS_KM,
    join_within_great_circle_radius,
)
from surgecast.plans.workspace import Workspace


def refineries_at_risk(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = RISK_RADIUS_KM,
    storm_id: str | None = None,
) -> DataFrame:
    """Return the refineries inside each live storm's Web Mercator buffer, optionally filtered by ``storm_id``."""
    workspace = Workspace(spark, data_dir)
    return exposure.find_refineries_in_buffer(
        workspace.live_storms(), workspace.refineries(), radius_km, storm_id
    )


def storm_refinery_distances(
    spark: SparkSession, data_dir: str, radius_km: float = RISK_RADIUS_KM
) -> DataFrame:
    """Return the great-circle distance from each storm position to every refinery within the radius."""
    workspace = Workspace(spark, data_dir)
    pairs = join_within_great_circle_radius(
        workspace.storm_points(), workspace.refineries(), radius_km
    )
    return pairs.select(
        "storm_id",
        "pub_date",
        "refinery_id",
        "wind_speed_kt",
        "capacity_bpd",
        "distance_km",
    )


def weekly_capacity_at_risk(
    spark: SparkSession, data_dir: str, radius_km: float = RISK_RADIUS_KM
) -> DataFrame:
    """Return the refinery capacity within the radius of any storm position, by week."""
    workspace = Workspace(spark, data_dir)
    return exposure.compute_capacity_at_risk(
        workspace.storm_points(), workspace.refineries(), radius_km
    )


def risk_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly capacity at risk for radii of 50, 100, 250 and 500 km."""
    workspace = Workspace(spark, data_dir)
    return exposure.compute_capacity_at_risk_by_radius(
        workspace.storm_points(), workspace.refineries()
    )


def risk_metric_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report refineries within each live storm's great-circle radius but outside its Web Mercator buffer."""
    workspace = Workspace(spark, data_dir)
    return exposure.find_refineries_missed_by_buffer(
        workspace.live_storms(), workspace.refineries()
    )


def refinery_season_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency, proximity and intensity of nearby storms, by refinery and year."""
    workspace = Workspace(spark, data_dir)
    return exposure.compute_season_exposure(
        workspace.storm_points(), workspace.refineries()
    )


def mercator_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storm positions and refinery sites in Web Mercator metres."""
    workspace = Workspace(spark, data_dir)
    return exposure.build_map_layer(workspace.storm_points(), workspace.refineries())


def storm_buffer_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of each storm's buffer, in degrees."""
    return compute_buffer_extent(Workspace(spark, data_dir).storm_points())


def storm_buffer_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected area of each storm's buffer."""
    return compute_buffer_area(Workspace(spark, data_dir).storm_points())


def storm_buffer_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each storm position to its connected component of the storm's buffer."""
    return find_buffer_components(Workspace(spark, data_dir).storm_points())


def storm_buffer_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live storm's buffer as a WKT multipolygon in degrees."""
    return build_buffer_outline(Workspace(spark, data_dir).live_storms())
