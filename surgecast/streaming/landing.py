"""Ingest raw documents from a landing folder, one document per file.

    feeds/*.xml     feeds-log/*     {"file": "17.xml", "poll_id": 17, "fetched_at": "2026-08-04T12:00:00Z"}
    prices/*.json   prices-log/*    {"file": "5.json", "response_id": 5, "series": "REG", "source_url": ...}

The JSON Lines logs hold metadata that is not in the documents. A fetcher writes the log entry first, then
moves the complete file into place under a name that is never reused. Files may be retained indefinitely.
"""

import math
import uuid
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from surgecast.lake.folders import staged
from surgecast.lake.lakehouse import Lakehouse
from surgecast.lake.table import Table
from surgecast.operators.keyed import deduplicate_by_key, anti_join
from surgecast.session import run_concurrently
from surgecast.sources.plain_files import list_files, read_file_bodies
from surgecast.sources.price_service import response_prices
from surgecast.sources.storm_feed import STORM_NAMESPACE, feed_advisories

_FILES_PER_TASK = 10_000


class DocumentSource(NamedTuple):
    """A source's landing folder, file extension and log schema (excluding the ``file`` column)."""

    folder: str
    extension: str
    logged: str


FEED_SOURCE = DocumentSource("feeds", "xml", "poll_id bigint, fetched_at timestamp")
PRICE_SOURCE = DocumentSource(
    "prices",
    "json",
    "response_id bigint, series string, source_url string, fetched_at timestamp",
)


def _append_new_files(
    lake: Lakehouse,
    landing: str,
    kind: DocumentSource,
    bronze: Table,
    parse: Callable[[DataFrame], DataFrame],
) -> int:
    """Record new files as a batch in the manifest, then append pending batches to bronze, at most once per batch id."""
    spark = lake.spark
    folder = f"{landing.rstrip('/')}/{kind.folder}"
    manifest = Table(
        spark, f"{lake.stream_checkpoints}/landed_{kind.folder}/files", "file string"
    )
    with staged(list_files(spark, folder, kind.extension), "landed") as landed_files:
        new_files = anti_join(landed_files, manifest.read_or_empty(), ["file"])
        if not new_files.isEmpty():
            manifest.append(new_files, f"landed_{kind.folder}-{uuid.uuid4().hex}")

    def append_batch(batch_id: str) -> int:
        files = manifest.read_batch(batch_id)
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(files.count() / _FILES_PER_TASK),
        )
        fetch_log = spark.read.schema(f"file string, {kind.logged}").json(
            f"{folder}-log"
        )
        files_with_metadata = files.join(
            deduplicate_by_key(fetch_log, ["file"], ["fetched_at"]), "file", "left"
        )
        return bronze.append(
            parse(
                read_file_bodies(
                    files_with_metadata.repartition(num_partitions), folder
                )
            ),
            batch_id,
        )

    committed_batches = set(bronze.batches())
    return sum(
        append_batch(batch_id)
        for batch_id in manifest.batches()
        if batch_id not in committed_batches
    )


def ingest_landing_folder(
    lake: Lakehouse, landing: str, series: DataFrame, namespace: str = STORM_NAMESPACE
) -> dict[str, int]:
    """Append unprocessed files to bronze and return the number of rows written per table.

    New files are detected by name, regardless of fetch time. Empty and malformed files produce no
    rows. An interrupted run is completed by the next one without appending duplicates.
    """
    append = partial(_append_new_files, lake, landing)
    steps = {
        "bronze_storms": lambda: append(
            FEED_SOURCE,
            lake.bronze_storms,
            partial(feed_advisories, namespace=namespace),
        ),
        "bronze_prices": lambda: append(
            PRICE_SOURCE, lake.bronze_prices, partial(response_prices, series=series)
        ),
    }
    return run_concurrently(lake.spark, steps)
