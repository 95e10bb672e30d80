"""Streaming jobs for price responses and bronze prices."""

from pyspark.sql import DataFrame

from surgecast.lake.lakehouse import Lakehouse
from surgecast.lake.task_size import small_tasks
from surgecast.operators.cleaning import PRICE_KEY, first_prices
from surgecast.sources.price_service import response_prices
from surgecast.streaming.runner import run_available_now, repartition_across_cores


def ingest_responses(lake: Lakehouse, responses: DataFrame, series: DataFrame) -> None:
    """Append prices from new responses to bronze, exactly once per response."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        lake.bronze_prices.append(
            response_prices(repartition_across_cores(batch_df), series), batch_id
        )

    run_available_now(lake, "price_ingest", responses, write_batch)


def insert_new_prices(lake: Lakehouse, bronze: DataFrame) -> None:
    """Insert the first price received for each series and period into the serving table.

    Files are expected to arrive in ingestion order; order within a batch does not matter.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        # A micro-batch does not expose its input files, so size shuffles by its partition count.
        with small_tasks(batch_df.sparkSession, batch_df.rdd.getNumPartitions()):
            lake.prices.insert_missing(
                first_prices(batch_df), PRICE_KEY, batch=batch_id
            )

    run_available_now(lake, "first_prices", bronze.drop("source_url"), write_batch)
