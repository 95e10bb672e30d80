"""Streaming jobs for storm feeds and advisories.

Advisories can arrive weeks late and must not be dropped, so these streams do not use watermarks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.lake.lakehouse import Lakehouse
from surgecast.lake.layout import collect_years_for_weeks
from surgecast.operators import cleaning
from surgecast.operators.exposure import refinery_alerts, with_week
from surgecast.operators.features import aggregate_weekly_activity
from surgecast.operators.keyed import deduplicate_by_key, semi_join
from surgecast.operators.proximity import RISK_RADIUS_KM
from surgecast.operators.serving import as_storm_state
from surgecast.sources.storm_feed import STORM_NAMESPACE, feed_advisories
from surgecast.streaming.runner import run_available_now, repartition_across_cores


def ingest_feeds(
    lake: Lakehouse, polls: DataFrame, namespace: str = STORM_NAMESPACE
) -> None:
    """Append advisories from new feed documents to bronze, exactly once per document."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        lake.bronze_storms.append(
            feed_advisories(repartition_across_cores(batch_df), namespace), batch_id
        )

    run_available_now(lake, "feed_ingest", polls, write_batch)


def append_new_advisories(lake: Lakehouse, bronze: DataFrame) -> None:
    """Append previously unseen advisories that have a publication date to the advisory table.

    Rows are deduplicated against the target table. Unlike streaming deduplication, this combines
    duplicates of a hot key before the shuffle and avoids a second copy of all keys in the state store.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        dated_advisories = cleaning.clean_storms(batch_df).filter(
            "pub_date IS NOT NULL"
        )
        lake.advisories.insert_missing(
            dated_advisories, cleaning.ADVISORY_KEY, batch=batch_id
        )

    run_available_now(
        lake,
        "advisories",
        bronze.drop("raw_xml", *cleaning.ADVISORY_TEXTS),
        write_batch,
    )


def maintain_storms(lake: Lakehouse, bronze: DataFrame) -> None:
    """Upsert each storm's highest-precedence advisory into the storms serving table.

    The streaming state holds that advisory for each storm, so a late row cannot overwrite a newer one.
    """
    recency, *tie_breakers = cleaning.ADVISORY_PRECEDENCE
    latest = deduplicate_by_key(
        cleaning.parse_advisory_times(bronze),
        ["storm_id"],
        [recency, "pub_date", *tie_breakers],
    )
    storms = as_storm_state(cleaning.parse_measurements(latest))
    run_available_now(
        lake,
        "storms",
        storms,
        lambda df, _: lake.storms.upsert(df, ["storm_id"]),
        "update",
    )


def maintain_weekly_storms(lake: Lakehouse, bronze: DataFrame) -> None:
    """Incrementally update the weekly storm table.

    A correction can lower a week's peak wind, which a running aggregate cannot retract. Each batch is
    therefore appended to a version log, and affected weeks are recomputed from the matching years of the log.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        lake.advisory_versions.append(
            cleaning.deduplicate_advisories(batch_df), batch_id
        )
        affected_weeks = (
            with_week(lake.advisory_versions.read_batch(batch_id))
            .select("week")
            .distinct()
        )
        versions = with_week(
            lake.advisory_versions.read_years(collect_years_for_weeks(affected_weeks))
        )
        # Safe to broadcast: there is at most one row per calendar week.
        affected_versions = semi_join(versions, F.broadcast(affected_weeks), ["week"])
        advisories = cleaning.parse_measurements(
            cleaning.deduplicate_advisories(affected_versions)
        )
        lake.weekly_storms.upsert(aggregate_weekly_activity(advisories), ["week"])

    run_available_now(
        lake,
        "weekly_storms",
        cleaning.parse_advisory_times(bronze).filter("pub_date IS NOT NULL"),
        write_batch,
    )


def maintain_refinery_alerts(
    lake: Lakehouse,
    bronze: DataFrame,
    refineries: DataFrame,
    radius_km: float = RISK_RADIUS_KM,
) -> None:
    """Upsert one alert per storm and refinery within ``radius_km``. Corrections never retract an alert."""
    advisories = cleaning.parse_measurements(bronze.filter(cleaning.has_storm_id()))
    alerts = refinery_alerts(advisories, refineries, radius_km)
    key = ["storm_id", "refinery_id"]
    run_available_now(
        lake,
        "refinery_alerts",
        alerts,
        lambda df, _: lake.refinery_alerts.upsert(df, key),
        "update",
    )
