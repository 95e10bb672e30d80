"""Tests that streaming output matches batch output across micro-batch splits and mid-batch failures."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from surgecast.lake.table import Table
from surgecast.plans.statements import inline_dependencies, build_statement
from surgecast.plans.streams.queries import stream_advisory_dedup
from surgecast.plans.workspace import Workspace
from surgecast.sources.inputs import Inputs
from surgecast.streaming import prices, storms
from tests.builders import (
    NOON,
    make_advisory,
    feed,
    item,
    append_input_file,
    to_sorted_tuples,
    utc,
)
from tests.comparison import assert_same_table


@pytest.fixture
def data(spark, data_dir):
    return Workspace(spark, data_dir)


@pytest.fixture
def run_with_stops(spark, data, tmp_path, monkeypatch):
    """Stream a table as three files; the first micro-batch fails after its write and is replayed."""

    def run(
        table_name: str, job, output_table: Table, in_ingestion_order: bool = False
    ) -> None:
        source_table = pq.read_table(data.location(table_name))
        if in_ingestion_order:
            ingestion_times = source_table["ingested_at"].cast("int64").to_numpy()
            file_index_by_row = np.digitize(
                ingestion_times, np.quantile(ingestion_times, [0.3, 0.7])
            )
        else:
            file_index_by_row = np.random.default_rng(11).integers(
                0, 3, source_table.num_rows
            )
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()

        def write_files_and_run(*file_indices: int) -> None:
            for file_index in file_indices:
                pq.write_table(
                    source_table.filter(file_index_by_row == file_index),
                    input_dir / f"{file_index}.parquet",
                )
                os.utime(
                    input_dir / f"{file_index}.parquet",
                    (NOON.timestamp() + file_index,) * 2,
                )
            job(Inputs(spark, tmp_path).stream(table_name, files_per_batch=1))

        def write_then_fail(*args):
            Table._write(output_table, *args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(output_table, "_write", write_then_fail)
            write_files_and_run(0)
        write_files_and_run(1, 2)

    return run


def test_feed_ingest_matches_batch(lake, data, run_with_stops):
    run_with_stops(
        "feed_polls",
        lambda polls_df: storms.ingest_feeds(lake, polls_df),
        lake.bronze_storms,
    )
    ingested_df = lake.bronze_storms.read()
    assert_same_table(ingested_df, data.landed_advisories().select(ingested_df.columns))


def test_price_ingest_matches_batch(lake, data, duck, run_with_stops):
    series_df = data.table("price_series")
    run_with_stops(
        "price_responses",
        lambda df: prices.ingest_responses(lake, df, series_df),
        lake.bronze_prices,
    )
    assert_same_table(
        lake.bronze_prices.read(),
        duck.sql(build_statement("ingest_price_responses")).to_arrow_table(),
    )


def test_price_insert_ignore_matches_batch(lake, duck, run_with_stops):
    run_with_stops(
        "bronze_prices",
        lambda df: prices.insert_new_prices(lake, df),
        lake.prices,
        True,
    )
    assert_same_table(
        lake.prices.read(),
        duck.sql(build_statement("stream_price_insert_ignore")).to_arrow_table(),
    )


def test_deduplication_emits_one_source_row_per_advisory(lake, duck, run_with_stops):
    run_with_stops(
        "bronze_storms",
        lambda df: storms.append_new_advisories(lake, df),
        lake.advisories,
    )
    output_rows = to_sorted_tuples(lake.advisories.read())
    columns = ", ".join(lake.advisories.read().columns)
    source_rows = duck.sql(
        inline_dependencies(
            f"SELECT {columns} FROM decoded_advisories WHERE pub_date IS NOT NULL"
        )
    ).fetchall()
    assert [row[:2] for row in output_rows] == sorted({row[:2] for row in source_rows})
    assert set(output_rows) <= set(source_rows)


def test_dedup_query_emits_each_dated_advisory_once(spark, data_dir, duck):
    sql = "SELECT DISTINCT storm_id, pub_date FROM decoded_advisories WHERE pub_date IS NOT NULL"
    deduplicated_df = stream_advisory_dedup(spark, data_dir).select(
        "storm_id", "pub_date"
    )
    assert_same_table(
        deduplicated_df, duck.sql(inline_dependencies(sql)).to_arrow_table()
    )


def test_storm_upsert_matches_batch(lake, duck, run_with_stops):
    run_with_stops(
        "bronze_storms", lambda df: storms.maintain_storms(lake, df), lake.storms
    )
    assert_same_table(
        lake.storms.read(),
        duck.sql(build_statement("stream_storm_upsert")).to_arrow_table(),
    )


def test_weekly_storms_match_batch(lake, duck, run_with_stops):
    run_with_stops(
        "bronze_storms",
        lambda df: storms.maintain_weekly_storms(lake, df),
        lake.advisory_versions,
    )
    assert_same_table(
        lake.weekly_storms.read(),
        duck.sql(build_statement("stream_weekly_storms")).to_arrow_table(),
    )


def test_refinery_alerts_match_batch(lake, data, duck, run_with_stops):
    def run_job(df):
        storms.maintain_refinery_alerts(lake, df, data.refineries())

    run_with_stops("bronze_storms", run_job, lake.refinery_alerts)
    assert_same_table(
        lake.refinery_alerts.read(),
        duck.sql(build_statement("stream_refinery_alerts")).to_arrow_table(),
    )


def test_correction_lowers_weekly_peak_and_stale_duplicate_is_ignored(
    spark, lake, tmp_path
):
    peaks = []
    for wind, ingested_at in [("150", NOON), ("50", utc("2027-08-04")), ("150", NOON)]:
        append_input_file(
            spark, tmp_path, "bronze_storms", [make_advisory(wind=wind, at=ingested_at)]
        )
        storms.maintain_weekly_storms(
            lake, Inputs(spark, tmp_path).stream("bronze_storms")
        )
        peaks += to_sorted_tuples(
            lake.weekly_storms.read(), "advisories", "max_wind_kt"
        )
    assert peaks == [(1, 150), (1, 50), (1, 50)]


def test_streams_chain_through_bronze_regardless_of_file_age(spark, tmp_path):
    append_input_file(spark, tmp_path, "bronze_storms", [make_advisory("earlier")])
    workspace = Workspace(spark, tmp_path)
    lake = workspace.lakehouse(bronze=["bronze_storms"])
    for poll_id, modified_at in enumerate([NOON, utc("2020-01-01")]):
        append_input_file(
            spark,
            tmp_path,
            "feed_polls",
            [(poll_id, "url", NOON, feed(item(f"landed {poll_id}")))],
        )
        os.utime(
            tmp_path / "feed_polls.parquet" / f"part-{poll_id}.parquet",
            (modified_at.timestamp(),) * 2,
        )
        storms.ingest_feeds(lake, workspace.stream("feed_polls"))
        storms.maintain_storms(lake, lake.bronze_storms.stream())
    assert to_sorted_tuples(lake.storms.read(), "storm_id") == [
        ("earlier",),
        ("landed 0",),
        ("landed 1",),
    ]
