"""Ingestion jobs over the landed inputs, and the checks that trigger them."""

from pyspark.sql import DataFrame, SparkSession

from surgecast.jobs import ingest
from surgecast.plans.workspace import Workspace, now
from surgecast.sources.price_service import build_poll_plan
from surgecast.sources.storm_feed import watch_slots
from surgecast.sources.track_archive import (
    get_latest_file_name,
    detect_release_changes,
    check_release_updates,
)


def ingest_storm_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append advisories from the landed feeds to an empty bronze table and return it without the raw XML."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse(bronze=())
    ingest.append_advisories(lake, workspace.documents("feed_polls"), now())
    return lake.bronze_storms.read().drop("raw_xml")


def ingest_track_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive's track lines, each tagged with its storm ID and name, and return the bronze table."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse(bronze=())
    ingest.load_archive(lake, workspace.table("archive_lines"))
    return lake.bronze_storm_history.read()


def ingest_price_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append prices from the landed API responses to an empty bronze table and return it."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse(bronze=())
    ingest.append_prices(
        lake,
        workspace.documents("price_responses"),
        workspace.table("price_series"),
        now(),
    )
    return lake.bronze_prices.read()


def storm_watch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide for each six-hour window of feed polls whether storms should trigger a refresh and retraining."""
    return watch_slots(Workspace(spark, data_dir).documents("feed_polls"))


def archive_release_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archive release on each fetched index page, flagging changes."""
    return detect_release_changes(Workspace(spark, data_dir).table("archive_listings"))


def archive_update_check(
    spark: SparkSession, data_dir: str, current_file: str | None = None
) -> DataFrame:
    """Check whether each mirror's archive release differs from ``current_file`` (default: the last file fetched)."""
    workspace = Workspace(spark, data_dir)
    return check_release_updates(
        workspace.table("archive_listings"),
        current_file or get_latest_file_name(workspace.table("archive_lines")),
    )


def price_poll_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each polled series needs a routine poll or a backfill next."""
    workspace = Workspace(spark, data_dir)
    return build_poll_plan(workspace.table("price_series"), workspace.prices())
