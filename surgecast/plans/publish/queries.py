"""Queries that publish to empty serving tables, and the JSON exports."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.jobs import publish
from surgecast.jobs.silver import rebuild_tables
from surgecast.lake.folders import create_scratch_folder
from surgecast.operators import serving
from surgecast.operators.cleaning import clean_prices, clean_storms
from surgecast.plans.workspace import Workspace, now
from surgecast.session import run_concurrently

FIRST_PRICE_RUN_AT = datetime(2026, 1, 1, tzinfo=UTC)

_RESPONSE_COLUMNS = (
    *("read_name", "region", "grade", "storm_id", "seq", "period", "price_usd"),
    *("recorded_at", "lat", "lon", "wind_speed_kt", "storm_name", "status"),
)


def publish_storm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ingested advisories, then the landed ones, and return the storms serving table."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    for storms in (
        workspace.live_storms(texts=True),
        clean_storms(workspace.landed_advisories(keep_xml=False)),
    ):
        publish.upsert_storms(lake, storms)
    return lake.storms.read()


def publish_storm_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ingested advisories, then the landed ones, and return the storm track serving table."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    for storms in (
        workspace.live_storms(),
        clean_storms(workspace.landed_advisories(keep_xml=False)),
    ):
        publish.extend_tracks(lake, storms)
    return lake.storm_track.read()


def publish_prices(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_PRICE_RUN_AT
) -> DataFrame:
    """Publish the prices ingested before ``first_run_at``, then all prices, and return the serving table."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    initial_prices = workspace.table("bronze_prices").filter(
        F.col("ingested_at") < F.lit(first_run_at)
    )
    publish.insert_prices(
        lake, clean_prices(initial_prices.drop("source_url")), first_run_at
    )
    publish.insert_prices(lake, workspace.prices(), now())
    return lake.prices.read()


def serving_reads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price histories, storm tracks and active storms, read only from the serving tables."""
    queries = {
        "price_history": lambda: serving.get_all_market_histories(
            publish_prices(spark, data_dir)
        ),
        "storm_track": lambda: serving.get_ordered_tracks(
            publish_storm_track(spark, data_dir)
        ),
        "active_storms": lambda: serving.list_active_storms(
            publish_storm_snapshot(spark, data_dir)
        ),
    }
    results = (
        df.withColumn("read_name", F.lit(name))
        for name, df in run_concurrently(spark, queries).items()
    )
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), results
    ).select(*_RESPONSE_COLUMNS)


def publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver tables once and summarise the serving tables in one row."""
    lake = Workspace(spark, data_dir).lakehouse()
    rebuild_tables(lake, ["silver_storms", "silver_prices"])
    publish.publish(lake, now())
    storms = lake.storms.read()
    prices = lake.prices.read()
    row_count = F.count("*")
    flags = lake.storm_flags.read().agg(
        row_count.alias("flag_rows"), F.max_by("active", "created_at").alias("active")
    )
    return flags.select(
        storms.agg(row_count).scalar().alias("storm_rows"),
        lake.storm_track.read().agg(row_count).scalar().alias("track_rows"),
        prices.agg(row_count).scalar().alias("price_rows"),
        "flag_rows",
        "active",
        storms.agg(F.max("recorded_at")).scalar().alias("newest_recorded_at"),
        prices.agg(F.max("period")).scalar().alias("newest_period"),
    )


def price_poll_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ingested prices, then return the new prices inserted from the landed responses."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    publish.insert_prices(lake, workspace.prices(), now())
    return publish.poll_prices(
        lake,
        workspace.documents("price_responses"),
        workspace.table("price_series"),
        now(),
    )
