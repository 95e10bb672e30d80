"""Publish silver data to the serving tables read by the dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast import schemas
from surgecast.jobs.signals import record_latest_signal
from surgecast.lake.lakehouse import Lakehouse, run_batch_name
from surgecast.operators.cleaning import ADVISORY_KEY, PRICE_KEY, first_prices
from surgecast.operators.serving import as_track_points, build_storm_snapshot
from surgecast.session import run_concurrently, create_local_df
from surgecast.sources.price_service import response_prices


def upsert_storms(lake: Lakehouse, storms: DataFrame) -> int:
    """Upsert each storm's latest advisory into the serving table. Returns the number of storms upserted."""
    return lake.storms.upsert(build_storm_snapshot(storms), ["storm_id"])


def extend_tracks(lake: Lakehouse, storms: DataFrame) -> int:
    """Insert new advisories into the append-only track table. Returns the number of rows inserted."""
    return lake.storm_track.insert_missing(
        as_track_points(storms), ADVISORY_KEY, nulls_equal=True
    )


def insert_prices(
    lake: Lakehouse, prices: DataFrame, run_at: datetime, *, rebalance: bool = True
) -> int:
    """Insert new periods into the price table, once per ``run_at``. Returns the number of rows inserted.

    As with a partial unique index, prices with a null period never conflict and are inserted by every run.
    """
    return lake.prices.insert_missing(
        prices,
        PRICE_KEY,
        batch=f"publish-{run_batch_name(run_at)}",
        rebalance=rebalance,
    )


def record_storm_activity(lake: Lakehouse, storms: DataFrame, run_at: datetime) -> int:
    """Append a flag indicating whether any storms exist, once per ``run_at``."""
    flag_df = create_local_df(
        lake.spark, [(not storms.isEmpty(), run_at)], schemas.STORM_FLAGS
    )
    return lake.storm_flags.append(flag_df, run_batch_name(run_at))


def publish_tables(lake: Lakehouse, run_at: datetime) -> dict[str, int]:
    """Publish storms, tracks, the activity flag and prices. Returns row counts by table.

    Idempotent for a given ``run_at``.
    """
    storms = lake.silver_storms.read()
    prices = lake.silver_prices.read()
    steps = {
        # Upsert storms first so that a track point is never served without its storm.
        "storms": lambda: {
            "storms": upsert_storms(lake, storms),
            "storm_track": extend_tracks(lake, storms),
        },
        "flag": lambda: {"storm_flags": record_storm_activity(lake, storms, run_at)},
        # Silver is already partitioned by year, so skip the rebalance.
        "prices": lambda: {
            "prices": insert_prices(lake, prices, run_at, rebalance=False)
        },
    }
    return {
        table: count
        for result in run_concurrently(lake.spark, steps).values()
        for table, count in result.items()
    }


def publish(lake: Lakehouse, run_at: datetime) -> dict[str, int]:
    """Publish the serving tables and then the latest signal, once per ``run_at``. Returns row counts by table."""
    return publish_tables(lake, run_at) | {
        "signals": record_latest_signal(lake, run_at)
    }


def poll_prices(
    lake: Lakehouse, responses: DataFrame, series: DataFrame, run_at: datetime
) -> DataFrame:
    """Load landed API responses directly into the price table and return the inserted rows.

    Only new periods are inserted, each with the price from the first response that contains it.
    """
    batch = f"poll-{run_batch_name(run_at)}"
    deduplicated_df = first_prices(
        response_prices(responses, series), F.col("response_id")
    )
    lake.prices.insert_missing(deduplicated_df, PRICE_KEY, batch=batch)
    return lake.prices.read_batch(batch)
