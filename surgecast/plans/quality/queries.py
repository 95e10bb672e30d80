"""Data quality reports on invalid records, gaps and mismatches in the inputs."""

from pyspark.sql import DataFrame, SparkSession

from surgecast.jobs.ingest import quarantine_documents
from surgecast.operators import quality
from surgecast.plans.workspace import Workspace
from surgecast.sources.signal_requests import validate_requests
from surgecast.sources.storm_feed import summarise_poll_outcomes
from surgecast.sources.track_archive import audit_blocks


def landed_document_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed and price documents that cannot be ingested, and return them with rejection reasons."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    quarantine_documents(lake, workspace)
    return lake.quarantine.read()


def archive_block_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the line count declared in each archive header with the actual count in its block."""
    return audit_blocks(Workspace(spark, data_dir).table("archive_lines"))


def validate_signal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal request with its typed features or the fields that failed validation."""
    return validate_requests(
        Workspace(spark, data_dir).documents("signal_requests")
    ).drop("received_at")


def serving_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that would violate each serving table constraint."""
    workspace = Workspace(spark, data_dir)
    return quality.build_integrity_report(
        workspace.table("bronze_storms"),
        workspace.storm_history(),
        workspace.table("bronze_prices"),
        workspace.table("signal_log"),
    )


def live_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between live advisories and the archive for storms present in both."""
    workspace = Workspace(spark, data_dir)
    return quality.reconcile_sources(workspace.live_storms(), workspace.storm_history())


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices revised between polls, which would remain stale in an insert-only table."""
    return quality.find_revised_prices(
        Workspace(spark, data_dir).table("bronze_prices")
    )


def price_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series where a price change spans missing weeks."""
    return quality.find_series_gaps(Workspace(spark, data_dir).prices())


def weekly_storm_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw advisory row count and approximate distinct storm and advisory counts per week."""
    return quality.summarise_weekly_ingestion(
        Workspace(spark, data_dir).table("bronze_storms")
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls that failed, were idle or reported storms, per storm feed and week."""
    return summarise_poll_outcomes(Workspace(spark, data_dir).documents("feed_polls"))


def advisory_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the delay between advisory publication and first ingestion, per week."""
    return quality.compute_arrival_delays(
        Workspace(spark, data_dir).table("bronze_storms")
    )
