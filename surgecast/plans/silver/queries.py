"""Queries that build the silver tables from the bronze inputs and return them without ``processed_at``."""

from pyspark.sql import DataFrame, SparkSession

from surgecast.jobs.ingest import load_archive
from surgecast.jobs.silver import rebuild_table, refresh_silver
from surgecast.plans.workspace import Workspace
from surgecast.session import create_local_df

_REFRESH_REPORT_SCHEMA = "table_name string, rows_read bigint, rows_rejected bigint, rows_superseded bigint, rows_written bigint"


def silver_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed advisories deduplicated by storm and advisory time, keeping the latest version."""
    lake = Workspace(spark, data_dir).lakehouse()
    rebuild_table(lake, "silver_storms")
    return lake.silver_storms.read().drop("processed_at")


def silver_storm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed archive rows deduplicated by storm and observation time, keeping the latest release."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    load_archive(lake, workspace.table("archive_lines"))
    rebuild_table(lake, "silver_storm_history")
    return lake.silver_storm_history.read().drop("processed_at")


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid price for each series and period."""
    lake = Workspace(spark, data_dir).lakehouse()
    rebuild_table(lake, "silver_prices")
    return lake.silver_prices.read().drop("processed_at")


def silver_refineries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record with a valid capacity for each refinery."""
    lake = Workspace(spark, data_dir).lakehouse()
    rebuild_table(lake, "silver_refineries")
    return lake.silver_refineries.read().drop("processed_at")


def silver_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver storms, prices and refineries, and report the rows read, rejected, superseded and written."""
    return create_local_df(
        spark,
        refresh_silver(Workspace(spark, data_dir).lakehouse()),
        _REFRESH_REPORT_SCHEMA,
    )


def storm_points_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge storm positions from live advisories and the archive, giving live rows precedence."""
    return Workspace(spark, data_dir).storm_points(texts=True)
