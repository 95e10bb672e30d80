"""Tests for incremental reads of tables and folders across repeated runs. All documents are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from surgecast.cli import main
from surgecast.jobs.ingest import ingest_landed
from surgecast.jobs.scheduled import respond_to_storm
from surgecast.model.classifier import BoostingConfig
from surgecast.operators.features import get_latest_features
from surgecast.plans.workspace import Workspace
from surgecast.sources.inputs import Inputs
from surgecast.sources.price_service import find_invalid_responses
from surgecast.sources.storm_feed import STORM_NAMESPACE, watch_slots
from surgecast.streaming.prices import insert_new_prices
from tests.builders import (
    NOON,
    URL,
    answer,
    feed,
    create_input_df,
    item,
    append_input_file,
    price,
    to_sorted_tuples,
    utc,
)

SERIES = [("REG", "gulf-coast", "regular")]


def test_table_streams_only_current_committed_versions(spark, tmp_path):
    def make_bronze_df(period, usd):
        return create_input_df(spark, "bronze_prices", [price(period, usd)]).selectExpr(
            "1L AS response_id", "*"
        )

    def publish_and_read_prices():
        insert_new_prices(lake, lake.bronze_prices.stream())
        return to_sorted_tuples(lake.prices.read(), "price_usd")

    append_input_file(spark, tmp_path, "bronze_prices", [price("2026-07-27", 8.0)])
    lake = Workspace(spark, tmp_path).lakehouse(bronze=["bronze_prices"])
    lake.bronze_prices.append(make_bronze_df("2026-08-03", 9.0))
    lake.bronze_prices.replace(make_bronze_df("2026-08-03", 3.0))
    uncommitted_dir = (
        Path(lake.bronze_prices.location.removeprefix("file:")) / "0000000003-added"
    )
    writer = make_bronze_df("2026-08-10", 4.0).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(str(uncommitted_dir))
    assert (
        publish_and_read_prices()
        == to_sorted_tuples(lake.bronze_prices.read(), "price_usd")
        == [(3.0,)]
    )

    (uncommitted_dir / "_SUCCESS").touch()
    assert (
        publish_and_read_prices()
        == to_sorted_tuples(lake.bronze_prices.read(), "price_usd")
        == [(3.0,), (4.0,)]
    )


def test_scheduled_runs_ingest_each_document_once(spark, lake, tmp_path):
    def write_documents(document_id, fetched_at):
        append_input_file(
            spark,
            tmp_path,
            "feed_polls",
            [(document_id, URL, fetched_at, feed(item()))],
        )
        append_input_file(
            spark,
            tmp_path,
            "price_responses",
            [(document_id, "REG", 104, URL, fetched_at, answer(("2026-08-03", 3.0)))],
        )

    def run_ingest(run_date):
        return list(
            ingest_landed(
                lake, Inputs(spark, tmp_path), utc(run_date)
            ).rows_appended.values()
        )

    append_input_file(spark, tmp_path, "price_series", SERIES)
    write_documents(2, NOON)
    assert (run_ingest("2026-08-05"), run_ingest("2026-08-06")) == ([1, 1], [0, 0])
    write_documents(1, utc("2020-01-01"))
    assert run_ingest("2026-08-07") == [1, 1]
    assert to_sorted_tuples(lake.bronze_storms.read(), "poll_id") == [(1,), (2,)]


def test_raw_files_are_ingested_once_with_custom_xml_namespace(
    spark, lake, tmp_path, capsys
):
    def write_landing_file(folder, name, content, **log_fields):
        entry = json.dumps(
            {"file": name, "fetched_at": NOON.isoformat(), **log_fields}
        ).encode()
        for path, data in (
            (tmp_path / f"{folder}-log" / name, entry),
            (tmp_path / folder / name, content),
        ):
            path.parent.mkdir(exist_ok=True)
            path.write_bytes(data)

    def run_ingest():
        path_args = [
            "--landing",
            tmp_path,
            "--inputs",
            tmp_path,
            "--lakehouse",
            tmp_path / "lake",
        ]
        main(["files", *map(str, path_args), "--namespace", "urn:other"])
        return list(json.loads(capsys.readouterr().out).values())

    append_input_file(spark, tmp_path, "price_series", SERIES)
    write_landing_file(
        "feeds",
        "1.xml",
        feed(item()).replace(STORM_NAMESPACE, "urn:other").encode(),
        poll_id=1,
    )
    write_landing_file("feeds", "2.xml", b"", poll_id=2)
    write_landing_file("feeds", "3.xml", b"\xff\xfe<rss", poll_id=3)
    assert run_ingest() == [1, 0]
    write_landing_file(
        "prices",
        "1.json",
        answer(("2026-08-03", 3.0)).encode(),
        response_id=1,
        series="REG",
    )
    assert (run_ingest(), run_ingest()) == ([0, 1], [0, 0])
    assert to_sorted_tuples(
        lake.bronze_storms.read(), "poll_id", "lat", "ingested_at"
    ) == [(1, "28.5N", NOON)]


def test_json_nesting_depth_is_limited_to_1000(spark):
    bodies = [
        answer()[:-1] + ', "notes": ' + "[" * depth + "]" * depth + "}"
        for depth in (900, 1100)
    ]
    responses_df = create_input_df(
        spark,
        "price_responses",
        [(n, "REG", 104, URL, NOON, b) for n, b in enumerate(bodies)],
    )
    invalid_df = find_invalid_responses(
        responses_df, create_input_df(spark, "price_series", SERIES)
    )
    assert to_sorted_tuples(invalid_df, "response_id", "reason") == [(1, "malformed")]


def test_storm_response_records_one_signal_per_market_and_skips_untriggered_slots(
    spark, data_dir
):
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    assert not respond_to_storm(lake, workspace, utc("2026-12-10 06:00")).triggered
    assert not lake.gold_features.exists() and not lake.signals.exists()
    with pytest.raises(ValueError, match="slots start"):
        respond_to_storm(lake, workspace, utc("2026-12-10 07:00"))

    (slot,), *_ = to_sorted_tuples(
        watch_slots(workspace.table("feed_polls")).filter("triggered"), "slot_start"
    )
    first_run, rerun = (
        respond_to_storm(lake, workspace, slot, boosting=BoostingConfig(trees=2))
        for _ in range(2)
    )
    latest_df = get_latest_features(lake.gold_features.read()).filter(
        "price_pct_change IS NOT NULL"
    )
    key_columns = ("region", "grade", "series", "period")
    assert first_run == rerun and first_run.auc > 0.95
    assert to_sorted_tuples(lake.signals.read(), *key_columns) == to_sorted_tuples(
        latest_df, *key_columns
    )
    assert max(to_sorted_tuples(lake.bronze_prices.read(), "ingested_at"))[
        0
    ].date() < date(2026, 10, 1)
