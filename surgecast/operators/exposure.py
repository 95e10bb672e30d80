"""Refinery exposure to storms and the resulting refining capacity at risk."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.functions.geodesy import mercator_x, mercator_y, on_map
from surgecast.functions.times import to_utc_date, week_of_instant
from surgecast.operators.proximity import (
    RISK_RADIUS_KM,
    join_within_great_circle_radius,
    join_within_mercator_radius,
)

RISK_SHARE_COLUMN = "refinery_capacity_at_risk_pct"


def with_week(points: DataFrame) -> DataFrame:
    """Drop points with a null ``pub_date`` and add a ``week`` column."""
    return points.filter("pub_date IS NOT NULL").withColumn(
        "week", week_of_instant(F.col("pub_date"))
    )


def _share_of_total_capacity(capacity: Column, refineries: DataFrame) -> Column:
    # Cap at 1 because the two sums may round differently when every refinery is at risk.
    return F.least(
        capacity / refineries.agg(F.sum("capacity_bpd")).scalar(), F.lit(1.0)
    )


def compute_capacity_at_risk(
    points: DataFrame, refineries: DataFrame, radius_km: float = RISK_RADIUS_KM
) -> DataFrame:
    """Return the weekly count of distinct refineries near any storm position and their share of total capacity."""
    weekly_positions = with_week(points).select("week", "lat", "lon").distinct()
    return (
        join_within_great_circle_radius(weekly_positions, refineries, radius_km)
        .select("week", "refinery_id", "capacity_bpd")
        .distinct()
        .groupBy("week")
        .agg(
            F.count("*").alias("refineries_at_risk"),
            F.sum("capacity_bpd").alias("capacity_at_risk_bpd"),
        )
        .withColumn(
            RISK_SHARE_COLUMN,
            _share_of_total_capacity(F.col("capacity_at_risk_bpd"), refineries),
        )
    )


def compute_capacity_at_risk_by_radius(
    points: DataFrame,
    refineries: DataFrame,
    radii_km: Sequence[int] = (50, 100, 250, 500),
) -> DataFrame:
    """Return the weekly capacity at risk for several radii, using a single join at the largest radius."""
    min_distances = (
        join_within_great_circle_radius(with_week(points), refineries, max(radii_km))
        .groupBy("week", "refinery_id", "capacity_bpd")
        .agg(F.min("distance_km").alias("closest_km"))
    )
    return (
        min_distances.withColumn("radius_km", F.explode(F.lit(sorted(set(radii_km)))))
        .filter("closest_km <= radius_km")
        .groupBy("radius_km", "week")
        .agg(
            F.count("*").alias("refineries_at_risk"),
            F.sum("capacity_bpd").alias("capacity"),
        )
        .withColumn(
            RISK_SHARE_COLUMN, _share_of_total_capacity(F.col("capacity"), refineries)
        )
        .drop("capacity")
    )


def find_refineries_in_buffer(
    points: DataFrame,
    refineries: DataFrame,
    radius_km: float = RISK_RADIUS_KM,
    storm_id: str | None = None,
) -> DataFrame:
    """Return refineries in the Mercator buffer of each storm (or only ``storm_id``), with their minimum distance.

    A site is inside a union of discs if and only if it is inside one of them, so no polygon is needed.
    """
    if storm_id is not None:
        points = points.filter(F.col("storm_id") == storm_id)
    pairs = join_within_mercator_radius(points, refineries, radius_km)
    return pairs.groupBy("storm_id", "refinery_id").agg(
        F.min("distance_m").alias("nearest_m")
    )


def find_refineries_missed_by_buffer(
    points: DataFrame, refineries: DataFrame, radius_km: float = RISK_RADIUS_KM
) -> DataFrame:
    """For each storm, summarize the refineries within the great-circle radius but outside the Mercator buffer."""
    group_cols = ["storm_id", "refinery_id", "capacity_bpd"]
    mercator_matches = join_within_mercator_radius(
        points, refineries, radius_km
    ).select(*group_cols, F.lit(True).alias("by_map"))
    great_circle_matches = join_within_great_circle_radius(
        points, refineries, radius_km
    ).select(*group_cols, F.lit(False).alias("by_map"))
    is_missed = F.col("on_globe") & ~F.col("on_map")
    return (
        mercator_matches.unionByName(great_circle_matches)
        .groupBy(*group_cols)
        .agg(
            F.bool_or("by_map").alias("on_map"),
            F.bool_or(~F.col("by_map")).alias("on_globe"),
        )
        .groupBy("storm_id")
        .agg(
            F.count_if("on_map").alias("map_sites"),
            F.count_if("on_globe").alias("globe_sites"),
            F.count_if(is_missed).alias("missed_sites"),
            F.sum(F.when(is_missed, F.col("capacity_bpd")).otherwise(0.0)).alias(
                "missed_capacity_bpd"
            ),
        )
    )


def compute_season_exposure(
    points: DataFrame, refineries: DataFrame, radius_km: float = RISK_RADIUS_KM
) -> DataFrame:
    """Return storm count, weeks at risk, minimum distance and peak wind per refinery and calendar year."""
    dated_points = with_week(points).withColumn(
        "season", F.year(to_utc_date(F.col("pub_date")))
    )
    # Pre-aggregate by storm and week so that the two distinct counts do not expand every joined row.
    weekly_exposure = (
        join_within_great_circle_radius(dated_points, refineries, radius_km)
        .groupBy("refinery_id", "season", "storm_id", "week")
        .agg(
            F.min("distance_km").alias("closest_km"),
            F.max("wind_speed_kt").alias("max_wind_kt"),
        )
    )
    return weekly_exposure.groupBy("refinery_id", "season").agg(
        F.count_distinct("storm_id").alias("storms"),
        F.count_distinct("week").alias("weeks_at_risk"),
        F.min("closest_km").alias("closest_km"),
        F.max("max_wind_kt").alias("max_wind_kt"),
    )


def refinery_alerts(
    advisories: DataFrame, refineries: DataFrame, radius_km: float = RISK_RADIUS_KM
) -> DataFrame:
    """Return one alert per storm and refinery in range, with first-seen time, minimum distance and peak wind."""
    return (
        join_within_great_circle_radius(advisories, refineries, radius_km)
        .groupBy("storm_id", "refinery_id")
        .agg(
            F.min("ingested_at").alias("first_seen_at"),
            F.min("distance_km").alias("closest_km"),
            F.max("wind_speed_kt").alias("max_wind_kt"),
        )
    )


def build_map_layer(points: DataFrame, refineries: DataFrame) -> DataFrame:
    """Project storm positions and refinery sites to Web Mercator metres; out-of-bounds coordinates become null."""
    lat, lon = F.col("lat"), F.col("lon")
    storms = points.select(
        F.lit("storm").alias("kind"),
        F.col("storm_id").alias("point_id"),
        "pub_date",
        lat,
        lon,
    )
    sites = refineries.select(
        F.lit("refinery").alias("kind"),
        F.col("refinery_id").alias("point_id"),
        lat,
        lon,
    )
    return storms.unionByName(sites, allowMissingColumns=True).select(
        "kind",
        "point_id",
        "pub_date",
        F.when(on_map(lat, lon), mercator_x(lon)).alias("x_m"),
        F.when(on_map(lat, lon), mercator_y(lat)).alias("y_m"),
    )
