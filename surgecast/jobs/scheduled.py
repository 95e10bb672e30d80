"""Scheduled jobs: routine refresh, storm response, backfill and retraining."""

import math
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.jobs.gold import build_gold
from surgecast.jobs.ingest import ingest_landed, load_archive
from surgecast.jobs.publish import publish, publish_tables
from surgecast.jobs.signals import record_market_signals
from surgecast.jobs.silver import (
    rebuild_table,
    rebuild_tables,
    list_tables_with_bronze_data,
)
from surgecast.jobs.training import MIN_TRAINING_ROWS, train_model
from surgecast.lake.lakehouse import Lakehouse
from surgecast.model.classifier import PRODUCTION_CONFIG, BoostingConfig
from surgecast.model.splits import TEST_FRACTION
from surgecast.operators.features import filter_complete_rows
from surgecast.session import run_concurrently
from surgecast.sources.inputs import Inputs
from surgecast.sources.price_service import response_prices
from surgecast.sources.storm_feed import SLOT_HOURS, watch_slots

RETRAINING_HOUR_UTC = 2

_STORM_HISTORY_TABLE = "silver_storm_history"


class RefreshReport(NamedTuple):
    """Result of a refresh: row counts by table and whether the storm feed failed."""

    rows_written: dict[str, int]
    storm_feed_failed: bool


class RetrainingReport(NamedTuple):
    """Dataset statistics for a retraining run, plus model metrics if there was enough data to train."""

    run_at: datetime
    rows_used: int
    positives: int
    test_rows: int
    newest_period: date | None
    trained: bool = False
    auc: float | None = None
    f1: float | None = None


class StormResponseReport(NamedTuple):
    """Whether a slot triggered a run and, if so, the dataset size, model AUC and number of signals issued."""

    triggered: bool
    rows_used: int | None = None
    auc: float | None = None
    signals: int = 0


def rebuild_features(
    lake: Lakehouse,
    archive_lines: DataFrame | None = None,
    known_before: datetime | None = None,
) -> dict[str, int]:
    """Rebuild silver and gold from bronze, reloading the track archive if ``archive_lines`` is given.

    If ``known_before`` is set, only data fetched before that cutoff is used. Returns row counts by table.
    """

    def reload_history() -> dict[str, int]:
        lines = archive_lines
        if known_before is not None:
            lines = lines.filter(F.col("fetched_at") < F.lit(known_before))
        return {
            "bronze_storm_history": load_archive(lake, lines),
            _STORM_HISTORY_TABLE: rebuild_table(lake, _STORM_HISTORY_TABLE),
        }

    table_names = [
        name
        for name in list_tables_with_bronze_data(lake)
        if archive_lines is None or name != _STORM_HISTORY_TABLE
    ]
    steps = {"from_bronze": lambda: rebuild_tables(lake, table_names, known_before)}
    if archive_lines is not None:
        steps["from_archive"] = reload_history
    row_counts = {
        table: count
        for result in run_concurrently(lake.spark, steps).values()
        for table, count in result.items()
    }
    return row_counts | {"gold_features": build_gold(lake).rows_written}


def refresh_all(
    lake: Lakehouse,
    inputs: Inputs,
    run_at: datetime,
    archive_lines: DataFrame | None = None,
    refinery_list: DataFrame | None = None,
) -> RefreshReport:
    """Process landed documents through bronze, silver and gold into the serving tables.

    Every stage either overwrites its tables or appends once per ``run_at``, so an interrupted run is
    safe to retry.
    """
    ingest_report = ingest_landed(lake, inputs, run_at, refinery_list)
    rebuild_counts = rebuild_features(lake, archive_lines)
    return RefreshReport(
        ingest_report.rows_appended | rebuild_counts | publish(lake, run_at),
        ingest_report.storm_feed_failed,
    )


def respond_to_storm(
    lake: Lakehouse,
    inputs: Inputs,
    slot_start: datetime,
    archive_lines: DataFrame | None = None,
    boosting: BoostingConfig = PRODUCTION_CONFIG,
) -> StormResponseReport:
    """Refresh, retrain and issue a signal for every market if the feeds report a storm in a six-hour slot.

    The end of the slot is both the run time and the cutoff for fetched documents. An untriggered slot
    is a no-op, and rerunning a slot does not duplicate appends.
    """
    slot_duration = timedelta(hours=SLOT_HOURS)
    if slot_start.timestamp() % slot_duration.total_seconds():
        raise ValueError(
            f"slots start every {SLOT_HOURS} hours from midnight UTC, got {slot_start}"
        )
    run_at = slot_start + slot_duration
    fetched_at = F.col("fetched_at")
    polls = inputs.documents("feed_polls").filter(
        (fetched_at >= F.lit(slot_start)) & (fetched_at < F.lit(run_at))
    )
    if watch_slots(polls).filter("triggered").isEmpty():
        return StormResponseReport(triggered=False)
    ingest_landed(lake, inputs, run_at, fetched_before=run_at)
    rebuild_features(lake, archive_lines)
    # Run concurrently: boosting uses only a few cores, and publishing does not depend on it.
    steps = {
        "publish": lambda: publish_tables(lake, run_at),
        "train": lambda: train_model(lake, boosting),
    }
    report = run_concurrently(lake.spark, steps)["train"]
    return StormResponseReport(
        True, report.rows_used, report.auc, record_market_signals(lake, run_at)
    )


def backfill(
    lake: Lakehouse, archive_lines: DataFrame, responses: DataFrame, series: DataFrame
) -> dict[str, int]:
    """Load the track archive, overwrite the price history from ``responses``, and rebuild gold.

    Idempotent, since nothing is appended. Returns row counts by table.
    """
    price_count = lake.bronze_prices.replace(response_prices(responses, series))
    return {"bronze_prices": price_count} | rebuild_features(lake, archive_lines)


def get_retraining_times(until: datetime, count: int) -> list[datetime]:
    """Return the last ``count`` monthly run times at or before ``until``, oldest first."""
    run_times = []
    cursor = until.astimezone(UTC)
    while len(run_times) < count:
        scheduled_at = cursor.replace(
            day=1, hour=RETRAINING_HOUR_UTC, minute=0, second=0, microsecond=0
        )
        if scheduled_at <= until:
            run_times.insert(0, scheduled_at)
        cursor = scheduled_at - timedelta(days=1)
    return run_times


def retrain(
    lake: Lakehouse,
    run_at: datetime,
    archive_lines: DataFrame | None = None,
    boosting: BoostingConfig = PRODUCTION_CONFIG,
) -> RetrainingReport:
    """Rebuild silver and gold from data available before ``run_at``, then train and save a new model.

    The existing model is kept if there are too few rows to train on.
    """
    rebuild_features(lake, archive_lines, known_before=run_at)
    row_count, positive_count, latest_period = (
        filter_complete_rows(lake.gold_features.read())
        .agg(F.count("*"), F.count_if(F.col("label") == 1), F.max("period"))
        .first()
    )
    report = RetrainingReport(
        run_at,
        row_count,
        positive_count,
        math.ceil(row_count * TEST_FRACTION),
        latest_period,
    )
    if row_count < MIN_TRAINING_ROWS:
        return report
    training_report = train_model(lake, boosting)
    return report._replace(trained=True, auc=training_report.auc, f1=training_report.f1)
