"""Streaming job that scores signal requests."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from surgecast.jobs.signals import process_signal_requests
from surgecast.lake.lakehouse import Lakehouse
from surgecast.streaming.runner import run_available_now, repartition_across_cores


def score_new_requests(lake: Lakehouse, requests: DataFrame) -> None:
    """Score new requests with the saved model, skipping redelivered requests."""
    model = lake.model.load()

    def write_batch(batch_df: DataFrame, _batch_id: str) -> None:
        process_signal_requests(
            lake, repartition_across_cores(batch_df), model, datetime.now(UTC)
        )

    run_available_now(lake, "requests", requests, write_batch)
