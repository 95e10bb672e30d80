"""Queries for the gold table, the jobs that write it and its component features."""

from pyspark.sql import DataFrame, SparkSession

from surgecast.jobs.gold import refresh_gold
from surgecast.jobs.scheduled import backfill, rebuild_features, refresh_all
from surgecast.operators import features
from surgecast.plans.workspace import Workspace, now


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, and return each price with its trend, weekly storm features and spike label."""
    return Workspace(spark, data_dir).lakehouse_with_gold().gold_features.read()


def gold_features_live_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold without storm history or refineries, as on a new deployment."""
    lake = Workspace(spark, data_dir).lakehouse(
        bronze=("bronze_storms", "bronze_prices")
    )
    rebuild_features(lake)
    return lake.gold_features.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, merge the landed advisories and prices into it, and return the changed rows."""
    workspace = Workspace(spark, data_dir)
    return refresh_gold(
        workspace.lakehouse_with_gold(),
        workspace.landed_advisories(),
        workspace.landed_prices(),
        now(),
    )


def historical_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, overwrite the price history from the landed API responses, and return the rebuilt gold table."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    backfill(
        lake,
        workspace.table("archive_lines"),
        workspace.documents("price_responses"),
        workspace.table("price_series"),
    )
    return lake.gold_features.read()


def etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end refresh, from landed documents to the serving tables, and return the gold table."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    refresh_all(lake, workspace, now(), workspace.table("archive_lines"))
    return lake.gold_features.read()


def weekly_storm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak wind, storm count, mean position and share of capacity at risk for each week with a storm."""
    workspace = Workspace(spark, data_dir)
    return features.build_weekly_storm_features(
        workspace.storm_points(), workspace.refineries()
    )


def price_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price with its seven-week average, relative change and spike label."""
    return Workspace(spark, data_dir).price_trends()


def next_week_labels(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Label each dated price with whether the price ``horizon`` rows ahead is a spike."""
    prices = (
        Workspace(spark, data_dir)
        .prices()
        .select("series", "period", *features.MARKET_KEY, "price_usd")
    )
    return features.with_future_label(prices, horizon).drop("price_usd")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input: dated gold rows with all seven features."""
    return Workspace(spark, data_dir).model_rows()


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest features for each region and grade."""
    return features.get_latest_features(Workspace(spark, data_dir).gold())
