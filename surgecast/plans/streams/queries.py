"""Each query streams an input table into an empty lakehouse and returns the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from surgecast.plans.workspace import Workspace
from surgecast.streaming import prices, requests, storms


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed documents as a stream and return the bronze advisories without their raw XML."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse(bronze=())
    storms.ingest_feeds(lake, workspace.stream("feed_polls"))
    return lake.bronze_storms.read_or_empty().drop("raw_xml")


def stream_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest price responses as a stream and return the bronze prices."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse(bronze=())
    prices.ingest_responses(
        lake, workspace.stream("price_responses"), workspace.table("price_series")
    )
    return lake.bronze_prices.read_or_empty()


def stream_advisory_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the advisory stream, emitting each dated advisory once regardless of how late it arrives."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    storms.append_new_advisories(lake, workspace.stream("bronze_storms"))
    return lake.advisories.read_or_empty()


def stream_storm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each storm's latest advisory from the stream and return the storms serving table."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    storms.maintain_storms(lake, workspace.stream("bronze_storms"))
    return lake.storms.read_or_empty()


def stream_price_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first price seen for each series and period, and return the prices serving table."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    prices.insert_new_prices(lake, workspace.stream("bronze_prices"))
    return lake.prices.read_or_empty()


def stream_weekly_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly advisory and storm counts, peak wind and mean position, with corrections applied."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    storms.maintain_weekly_storms(lake, workspace.stream("bronze_storms"))
    return lake.weekly_storms.read_or_empty()


def stream_refinery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per storm and refinery where any advisory places the storm within 250 km."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    storms.maintain_refinery_alerts(
        lake, workspace.stream("bronze_storms"), workspace.refineries()
    )
    return lake.refinery_alerts.read_or_empty()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with a model trained on the inputs, and return one signal per valid request."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse_with_model()
    requests.score_new_requests(lake, workspace.stream("signal_requests"))
    return lake.signals.read_or_empty().select(
        "request_id", "received_at", "probability", "threshold", "signal"
    )
