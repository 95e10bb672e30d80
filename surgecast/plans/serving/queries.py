"""Dashboard queries computed directly from the input tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from surgecast.operators import serving, weather
from surgecast.plans.workspace import Workspace
from surgecast.sources.price_service import ROUTINE_POLL_WEEKS
from surgecast.sources.weather_service import parse_weather_observations


def price_history(
    spark: SparkSession,
    data_dir: str,
    region: str = "gulf-coast",
    grade: str = "regular",
    days: int = 90,
    as_of: date | None = None,
) -> DataFrame:
    """Return the recent prices for one region and grade in time order."""
    workspace = Workspace(spark, data_dir)
    as_of = as_of or workspace.recent_period()
    prices = workspace.prices_since(
        serving.get_history_start(as_of, days), region=region, grade=grade
    )
    return serving.get_market_history(prices, region, grade, days, as_of)


def latest_prices(spark: SparkSession, data_dir: str, limit: int = 9) -> DataFrame:
    """Return the most recent prices, nine by default."""
    workspace = Workspace(spark, data_dir)
    return serving.get_latest_prices(
        workspace.prices_since(workspace.recent_period(limit)), limit
    )


def latest_price_per_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and its staleness for each region and grade."""
    return serving.get_latest_price_per_market(Workspace(spark, data_dir).prices())


def latest_periods_per_series(
    spark: SparkSession, data_dir: str, periods: int = ROUTINE_POLL_WEEKS
) -> DataFrame:
    """Return the latest ``periods`` prices for each series, defaulting to the routine poll window."""
    return serving.get_latest_periods(Workspace(spark, data_dir).prices(), periods)


def price_grade_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two years of prices per region, pivoted to one column per grade."""
    workspace = Workspace(spark, data_dir)
    as_of = workspace.recent_period()
    return serving.pivot_prices_by_grade(
        workspace.prices_since(
            serving.get_history_start(as_of, serving.MAX_HISTORY_DAYS)
        ),
        as_of=as_of,
    )


def active_storms(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    max_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each storm with its latest advisory and whether it is still being reported."""
    snapshot = serving.build_storm_snapshot(
        Workspace(spark, data_dir).live_storms(texts=True)
    )
    return serving.get_active_storms_with_freshness(snapshot, as_of, max_age)


def storm_tracks_ordered(
    spark: SparkSession, data_dir: str, storm_id: str | None = None
) -> DataFrame:
    """Return the track points for all live storms, or only ``storm_id``, in the order they were recorded."""
    return serving.get_ordered_tracks(
        serving.as_track_points(Workspace(spark, data_dir).live_storms()), storm_id
    )


def latest_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest signal for each series, defaulting to WAIT, and flag the latest overall."""
    workspace = Workspace(spark, data_dir)
    return serving.get_latest_signal_per_series(
        workspace.table("signal_log"), workspace.table("price_series")
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active storm count, peak wind and latest regular-grade price per region."""
    workspace = Workspace(spark, data_dir)
    return serving.compute_dashboard_kpis(
        serving.build_storm_snapshot(workspace.live_storms(texts=True)),
        workspace.prices(),
    )


def weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid weather observation with its category, phase of day, label and temperature."""
    workspace = Workspace(spark, data_dir)
    return weather.describe_conditions(
        parse_weather_observations(workspace.documents("weather_polls")),
        workspace.table("cities"),
    )


def current_weather_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city with its latest weather conditions."""
    workspace = Workspace(spark, data_dir)
    return weather.get_current_conditions(
        parse_weather_observations(workspace.documents("weather_polls")),
        workspace.table("cities"),
    )


def cities_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the selectable cities by region, sorting both regions and cities."""
    return weather.group_cities_by_region(Workspace(spark, data_dir).table("cities"))
