"""Ingest landed documents into bronze. Bronze stores raw values, including duplicates and invalid records."""

import logging
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.lake.folders import materialize
from surgecast.lake.lakehouse import Lakehouse, run_batch_name
from surgecast.lake.table import Table
from surgecast.operators.keyed import semi_join, filter_by_key_range, anti_join
from surgecast.session import run_concurrently
from surgecast.sources.inputs import Inputs
from surgecast.sources.price_service import find_invalid_responses, response_prices
from surgecast.sources.storm_feed import STORM_NAMESPACE, feed_advisories, feed_faults
from surgecast.sources.track_archive import parse_archive_observations

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Rows appended per bronze table, and whether storm feed ingestion failed."""

    rows_appended: dict[str, int]
    storm_feed_failed: bool


def new_documents(
    documents_df: DataFrame, bronze_table: Table, id_column: str
) -> DataFrame:
    """Return the documents that have no rows in the bronze table yet, keyed by id and fetch time.

    Ingestion state is derived from bronze itself, so an interrupted run cannot leave the two out of sync.
    Only keys are compared; the new keys then prune the scan of the document bodies.
    A document that produces no rows is read again on the next run.
    """
    bronze_df = bronze_table.read_if_present()
    if bronze_df is None:
        return documents_df
    join_keys = [id_column, "fetched_at"]
    ingested_keys_df = bronze_df.filter(F.isnotnull(id_column)).select(
        id_column, F.col("ingested_at").alias("fetched_at")
    )
    new_keys_df = materialize(
        anti_join(
            documents_df.select(join_keys), ingested_keys_df.distinct(), join_keys
        ),
        "new-documents",
    )
    return semi_join(
        filter_by_key_range(documents_df, new_keys_df, join_keys),
        new_keys_df,
        join_keys,
        nulls_equal=True,
    )


def append_advisories(
    lake: Lakehouse,
    polls_df: DataFrame,
    run_at: datetime,
    namespace: str = STORM_NAMESPACE,
) -> int:
    """Append advisories from new feed polls to bronze and return the row count. Idempotent per ``run_at``."""
    advisories_df = feed_advisories(
        new_documents(polls_df, lake.bronze_storms, "poll_id"), namespace
    )
    return lake.bronze_storms.append(advisories_df, run_batch_name(run_at))


def append_prices(
    lake: Lakehouse, responses_df: DataFrame, series: DataFrame, run_at: datetime
) -> int:
    """Append prices from new responses to bronze and return the row count. Idempotent per ``run_at``."""
    prices_df = response_prices(
        new_documents(responses_df, lake.bronze_prices, "response_id"), series
    )
    return lake.bronze_prices.append(prices_df, run_batch_name(run_at))


def append_refineries(
    lake: Lakehouse, refineries_df: DataFrame, run_at: datetime, source: str = "seed"
) -> int:
    """Append a refinery snapshot stamped with the run time and return the row count. Idempotent per ``run_at``."""
    snapshot_df = refineries_df.withColumns(
        {"source": F.lit(source), "ingested_at": F.lit(run_at)}
    )
    return lake.bronze_refineries.append(snapshot_df, run_batch_name(run_at))


def load_archive(lake: Lakehouse, lines_df: DataFrame) -> int:
    """Overwrite the bronze storm history with the archive's track observations and return the row count."""
    return lake.bronze_storm_history.replace(parse_archive_observations(lines_df))


def quarantine_documents(lake: Lakehouse, inputs: Inputs) -> int:
    """Quarantine the landed documents that ingestion skips, with the reason, and return the number inserted."""

    def to_quarantine_records(
        errors_df: DataFrame, source: str, id_column: str
    ) -> DataFrame:
        key_columns = [
            F.lit(source).alias("source"),
            F.col(id_column).alias("document_id"),
        ]
        return errors_df.select(*key_columns, "fetched_at", "reason", "body")

    feed_errors_df = feed_faults(inputs.documents("feed_polls"))
    price_errors_df = find_invalid_responses(
        inputs.documents("price_responses"), inputs.table("price_series")
    )
    invalid_df = to_quarantine_records(feed_errors_df, "storm_feed", "poll_id").union(
        to_quarantine_records(price_errors_df, "price_service", "response_id")
    )
    return lake.quarantine.insert_missing(invalid_df, ["source", "document_id"])


def ingest_landed(
    lake: Lakehouse,
    inputs: Inputs,
    run_at: datetime,
    refineries_df: DataFrame | None = None,
    fetched_before: datetime | None = None,
) -> IngestReport:
    """Append new storm feeds, new price responses and the optional refinery list to their bronze tables.

    Prices are needed year-round, so an unreadable storm feed is reported instead of failing the job.
    Rerunning with the same ``run_at`` retries only the appends that have not succeeded yet.
    Documents fetched at or after ``fetched_before`` are deferred to a later run.
    """

    def read_landed(name: str) -> DataFrame:
        df = inputs.documents(name)
        return (
            df
            if fetched_before is None
            else df.filter(F.col("fetched_at") < F.lit(fetched_before))
        )

    def ingest_storms() -> int | None:
        try:
            return append_advisories(
                lake, read_landed("feed_polls"), run_at, inputs.feed_namespace
            )
        except (PySparkException, Py4JJavaError):
            logger.exception(
                "the storm feed could not be ingested; continuing without it"
            )
            if not lake.bronze_storms.exists():
                lake.bronze_storms.append(lake.bronze_storms.read_or_empty())
            return None

    def ingest_prices() -> int:
        return append_prices(
            lake, read_landed("price_responses"), inputs.table("price_series"), run_at
        )

    steps = {"bronze_storms": ingest_storms, "bronze_prices": ingest_prices}
    if refineries_df is not None:
        steps["bronze_refineries"] = lambda: append_refineries(
            lake, refineries_df, run_at
        )
    row_counts = run_concurrently(lake.spark, steps)
    return IngestReport(
        {table: count or 0 for table, count in row_counts.items()},
        row_counts["bronze_storms"] is None,
    )
