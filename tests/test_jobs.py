"""Check that jobs handle missing inputs, failures and restarts. The landed documents are synthetic."""

from datetime import UTC, date, datetime, timedelta

import pytest

from surgecast.jobs import publish, scheduled
from surgecast.jobs.gold import build_gold, refresh_gold
from surgecast.jobs.ingest import ingest_landed, quarantine_documents
from surgecast.jobs.silver import RowReconciliation, rebuild_tables, refresh_silver
from surgecast.lake.table import Table
from surgecast.plans.workspace import Workspace
from surgecast.sources.refinery_list import read_refinery_list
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
from tests.comparison import assert_same_table

RUN_AT = utc("2026-12-20")
NEXT_RUN = RUN_AT + timedelta(hours=6)


@pytest.fixture
def inputs(spark, tmp_path) -> Workspace:
    landing_dir = tmp_path / "landed"
    response_body = answer(("2026-07-27", 3.0), ("2026-08-03", 3.3), ("unknown", 3.1))
    append_input_file(
        spark,
        landing_dir,
        "feed_polls",
        [(1, "url", NOON, feed(item(hour=3), item(hour=9))), (2, "url", NOON, "<rss")],
    )
    append_input_file(
        spark,
        landing_dir,
        "price_responses",
        [(1, "REG", 104, URL, NOON, response_body)],
    )
    append_input_file(
        spark, landing_dir, "price_series", [("REG", "gulf-coast", "regular")]
    )
    return Workspace(spark, landing_dir)


def table_row_counts(lake) -> dict[str, int]:
    tables = {
        name: table
        for name, table in vars(lake).items()
        if isinstance(table, Table) and table.exists()
    }
    return {name: table.read().count() for name, table in tables.items()}


def test_refresh_produces_same_tables_after_interruption_at_each_stage(
    spark, lake, inputs, monkeypatch
):
    def refresh():
        return scheduled.refresh_all(
            lake, inputs, RUN_AT, refinery_list=read_refinery_list(spark)
        )

    def interrupt_stage(*_):
        raise InterruptedError

    for module, stage in [
        (scheduled, "rebuild_tables"),
        (scheduled, "build_gold"),
        (publish, "extend_tracks"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(module, stage, interrupt_stage)
            refresh()

    expected_counts = {
        "bronze_storms": 2,
        "bronze_prices": 3,
        "bronze_refineries": 5,
        "silver_storms": 2,
        "silver_prices": 3,
        "silver_refineries": 5,
        "gold_features": 3,
        "storms": 1,
        "storm_track": 2,
        "storm_flags": 1,
        "prices": 3,
    }
    assert refresh() == scheduled.RefreshReport(
        expected_counts | {"signals": 0}, storm_feed_failed=False
    )
    assert table_row_counts(lake) == expected_counts
    spikes_df = lake.gold_features.read().filter("label = 1")
    (spike,) = to_sorted_tuples(
        spikes_df, "period", "max_wind_kt", "refinery_capacity_at_risk_pct"
    )
    assert spike == (date(2026, 8, 3), 45, 966 / 2079)

    republished_counts = publish.publish(lake, NEXT_RUN)
    assert republished_counts == {
        "storms": 1,
        "storm_track": 0,
        "storm_flags": 1,
        "prices": 1,
        "signals": 0,
    }


def test_ingest_tolerates_corrupt_storm_feed_and_backfills_on_retry(
    lake, inputs, tmp_path
):
    feed_path = tmp_path / "landed" / "feed_polls.parquet" / "part-0.parquet"
    original_bytes = feed_path.read_bytes()
    # Truncate the file to simulate corruption.
    feed_path.write_bytes(original_bytes[:100])
    report = ingest_landed(lake, inputs, RUN_AT)
    assert report.storm_feed_failed and report.rows_appended == table_row_counts(
        lake
    ) == {"bronze_storms": 0, "bronze_prices": 3}

    feed_path.write_bytes(original_bytes)
    assert not ingest_landed(lake, inputs, RUN_AT).storm_feed_failed
    assert table_row_counts(lake) == {"bronze_storms": 2, "bronze_prices": 3}


def test_quarantine_is_idempotent(lake, inputs):
    assert [quarantine_documents(lake, inputs) for _ in range(2)] == [1, 0]


def test_repeated_price_poll_adds_no_duplicates(lake, inputs):
    input_dfs = inputs.table("price_responses"), inputs.table("price_series")
    added_counts = [
        publish.poll_prices(lake, *input_dfs, run_at).count()
        for run_at in (RUN_AT, RUN_AT, NEXT_RUN)
    ]
    assert added_counts == [2, 2, 0] and table_row_counts(lake) == {"prices": 2}


def test_initial_load_without_storms_builds_gold_and_sets_storm_flag_false(spark, lake):
    lake.bronze_storms.append(lake.bronze_storms.read_or_empty())
    prices_df = create_input_df(
        spark, "bronze_prices", [price("2026-08-03", usd) for usd in (3.0, 3.0, None)]
    )
    lake.bronze_prices.append(prices_df.selectExpr("*", "1L AS response_id"))
    assert refresh_silver(lake, ["silver_storms", "silver_prices"]) == [
        RowReconciliation("silver_storms", 0, 0, 0, 0),
        RowReconciliation("silver_prices", 3, 1, 1, 1),
    ]
    report = build_gold(lake)
    assert (report.rows_written, report.absent_inputs) == (
        1,
        ("silver_storm_history", "silver_refineries"),
    )
    publish.publish(lake, RUN_AT)
    assert to_sorted_tuples(lake.storm_flags.read()) == [(False, RUN_AT)]


def test_incremental_merge_matches_full_rebuild_and_is_idempotent(spark, data_dir):
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse_with_gold()
    region_change_df = create_input_df(
        spark, "bronze_prices", [price("2026-08-04", 3.6, RUN_AT, "ODD", region="Zeta")]
    )
    midgrade_df = workspace.landed_prices().filter("grade = 'midgrade'")
    incoming_dfs = workspace.landed_advisories(), midgrade_df.unionByName(
        region_change_df, allowMissingColumns=True
    )

    changes_df = refresh_gold(lake, *incoming_dfs, RUN_AT)
    assert to_sorted_tuples(changes_df.select("change_type").distinct()) == [
        ("insert",),
        ("update",),
    ]
    merged_df = lake.gold_features.read()
    assert refresh_gold(lake, *incoming_dfs, NEXT_RUN).isEmpty()

    rebuild_tables(lake)
    build_gold(lake)
    assert_same_table(merged_df, lake.gold_features.read())


def test_retraining_is_scheduled_on_first_of_month():
    december, january, february = (
        datetime(*month, 1, 2, tzinfo=UTC)
        for month in [(2025, 12), (2026, 1), (2026, 2)]
    )
    assert scheduled.get_retraining_times(february, 2) == [january, february]
    assert scheduled.get_retraining_times(february - timedelta(seconds=1), 2) == [
        december,
        january,
    ]
