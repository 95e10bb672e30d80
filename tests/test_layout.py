"""Tests that tables partitioned by year read and rewrite only the partitions affected by new rows."""

import re
from datetime import date
from pathlib import Path

import pytest

from surgecast import schemas
from surgecast.jobs import gold as gold_jobs
from surgecast.jobs.gold import build_gold, refresh_gold
from surgecast.jobs.publish import publish_tables
from surgecast.jobs.silver import with_processed_at
from surgecast.lake import table as tables
from surgecast.lake.layout import PartitionLayout, collect_years_for_weeks
from surgecast.lake.table import Table
from surgecast.operators.cleaning import get_valid_prices
from surgecast.session import create_local_df
from tests.builders import NOON, to_sorted_tuples, utc

SCHEMA = "key string, day date, value int"
KEYS = ["key", "day"]
BY_DAY = PartitionLayout("day", "key")
EARLY, LATE = date(2001, 5, 7), date(2026, 8, 3)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, layout=BY_DAY)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, SCHEMA)


def files(table: Table) -> set[str]:
    return set(table.read().inputFiles())


def years(paths) -> set[int]:
    return {int(re.search(r"year=(\d+)", path)[1]) for path in paths}


def test_upsert_rewrites_only_affected_partitions(table, frame):
    table.replace(
        frame(("a", EARLY, 1), ("a", LATE, 2), ("b", LATE, 3), ("a", None, 4))
    )
    files_before = files(table)
    assert table.upsert(frame(("a", LATE, 5), ("a", None, 6)), KEYS) == 2
    assert to_sorted_tuples(table.read(), "value") == [(1,), (3,), (5,), (6,)]
    assert years(files(table) & files_before) == {2001} and table.read().columns == [
        "key",
        "day",
        "value",
    ]
    assert years(table.read_years([2026]).inputFiles()) == {2026}


def test_keys_without_time_column_match_across_partitions(table, frame):
    table.replace(frame(("a", EARLY, 1)))
    assert table.insert_missing(frame(("a", LATE, 2)), ["key"]) == 0
    table.upsert(frame(("a", LATE, 3)), ["key"])
    assert to_sorted_tuples(table.read()) == [("a", LATE, 3)]


@pytest.mark.parametrize(
    ("nulls_equal", "values"), [(False, [1, 2, 4, 5]), (True, [1, 2, 5])]
)
def test_large_insert_uses_single_sort_merge_join(
    table, frame, monkeypatch, capsys, nulls_equal, values
):
    table.replace(frame(("a", LATE, 1), ("a", None, 2)))
    original_append = table.append
    monkeypatch.setattr(tables, "_BROADCAST_KEYS", 2)
    monkeypatch.setattr(
        table, "append", lambda df, batch: df.explain() or original_append(df, batch)
    )
    table.insert_missing(
        frame(("a", LATE, 3), ("a", None, 4), ("b", LATE, 5)),
        KEYS,
        nulls_equal=nulls_equal,
    )
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["SortMergeJoin"]
    assert to_sorted_tuples(table.read(), "value") == [(value,) for value in values]


def test_partition_can_be_emptied_and_uncommitted_rewrite_is_ignored(table, frame):
    assert (
        table.append(frame(), batch="none") == 0
        and table.read().isEmpty()
        and table.read_batch("none").isEmpty()
    )
    table.append(frame(("a", EARLY, 1), ("a", LATE, 2)))
    table.replace_years(frame(), [2026])
    assert to_sorted_tuples(table.read(), "value") == [(1,)]
    max(Path(table.location).glob("*/_SUCCESS")).unlink()
    assert to_sorted_tuples(table.read(), "value") == [(1,), (2,)]


def test_first_rewrite_partitions_base_data(spark, tmp_path, frame):
    frame(("a", EARLY, 1), ("a", LATE, 2)).write.parquet(str(tmp_path / "base"))
    table = Table(
        spark, str(tmp_path / "table"), SCHEMA, str(tmp_path / "base"), BY_DAY
    )
    assert table.insert_missing(frame(("a", LATE, 3), ("b", LATE, 4)), KEYS) == 1
    table.upsert(frame(("a", LATE, 5)), KEYS)
    assert to_sorted_tuples(table.read(), "value") == [(1,), (4,), (5,)] and years(
        files(table)
    ) == {2001, 2026}


@pytest.mark.parametrize(
    ("name", "order"),
    [("silver_prices", "bca"), ("gold_features", "bca"), ("prices", "cab")],
)
def test_prices_are_sorted_within_partitions_only_for_key_lookups(
    spark, lake, name, order
):
    table = getattr(lake, name)
    keys = create_local_df(
        spark,
        [("b", LATE), ("c", date(2026, 1, 5)), ("a", LATE)],
        "series string, period date",
    )
    table.replace(keys.to(table.read_or_empty().schema).coalesce(1), rebalance=False)
    assert "".join(row.series for row in table.read_years([2026]).collect()) == order


def test_partition_years_use_utc_and_week_can_span_two_years(spark):
    weeks_df = create_local_df(
        spark,
        [(utc("2024-01-01 00:00"),), (utc("2025-12-29 00:00"),)],
        "week timestamp",
    )
    assert PartitionLayout("week", "week").years_of(weeks_df) == [2024, 2025]
    assert collect_years_for_weeks(weeks_df) == [2024, 2025, 2026]


def test_incremental_refresh_rewrites_only_affected_partitions_and_matches_rebuild(
    spark, lake
):
    def make_prices(periods: list[str], price: float):
        rows = [
            (1, period, "s", "coast", "regular", price, "url", NOON)
            for period in periods
        ]
        return create_local_df(spark, rows, schemas.BRONZE_PRICES)

    history = [
        f"{year}-{month:02d}-10" for year in range(2020, 2024) for month in range(1, 11)
    ]
    lake.silver_storms.replace(lake.silver_storms.read_or_empty())
    lake.silver_prices.replace(
        with_processed_at(get_valid_prices(make_prices(history, 2.0)))
    )
    build_gold(lake)
    silver_files = files(lake.silver_prices)
    gold_files = files(lake.gold_features)

    changes = refresh_gold(
        lake, lake.bronze_storms.read_or_empty(), make_prices(["2021-11-08"], 4.0), NOON
    )
    assert to_sorted_tuples(changes, "period", "change_type", "label") == [
        (date(2021, 11, 8), "insert", 1)
    ]
    assert years(silver_files - files(lake.silver_prices)) == {2021}
    # The new price also affects the next year's moving average.
    assert years(gold_files - files(lake.gold_features)) == {2021, 2022}
    incremental_rows = to_sorted_tuples(lake.gold_features.read())
    build_gold(lake)
    assert incremental_rows == to_sorted_tuples(lake.gold_features.read())


def test_gold_build_and_publish_do_not_reshuffle_prices_by_year(
    spark, lake, monkeypatch
):
    rows = [
        (1, str(day), "s", "coast", "regular", 2.0, "url", NOON)
        for day in (EARLY, LATE)
    ]
    lake.silver_storms.replace(lake.silver_storms.read_or_empty())
    lake.silver_prices.replace(
        with_processed_at(
            get_valid_prices(create_local_df(spark, rows, schemas.BRONZE_PRICES))
        )
    )
    shuffle_columns = []
    monkeypatch.setattr(
        PartitionLayout,
        "dealt",
        lambda layout, df: shuffle_columns.append(layout.time) or df,
    )
    build_gold(lake)
    publish_tables(lake, NOON)
    assert "period" not in shuffle_columns
    assert years(files(lake.gold_features)) == years(files(lake.prices)) == {2001, 2026}


def test_refresh_recomputes_only_trailing_rows_when_price_changes_market(
    spark, lake, monkeypatch
):
    def make_prices(rows: list[tuple], ts):
        bronze = [
            (1, f"2026-01-{day:02d}", name, region, "regular", usd, "url", ts)
            for name, region, day, usd in rows
        ]
        return create_local_df(spark, bronze, schemas.BRONZE_PRICES)

    history = [
        (name, name, day, float(day))
        for name in ("east", "west")
        for day in range(1, 31)
    ]
    lake.silver_storms.replace(lake.silver_storms.read_or_empty())
    lake.silver_prices.replace(
        with_processed_at(get_valid_prices(make_prices(history, utc("2026-02-01"))))
    )
    build_gold(lake)
    row_counts = []
    original_trends = gold_jobs.price_trends
    monkeypatch.setattr(
        gold_jobs,
        "price_trends",
        lambda df, **kwargs: row_counts.append(df.count())
        or original_trends(df, **kwargs),
    )

    changes = refresh_gold(
        lake,
        lake.bronze_storms.read_or_empty(),
        make_prices([("east", "west", 29, 64.0)], NOON),
        NOON,
    )
    assert row_counts == [2 * (6 + 2)]
    assert to_sorted_tuples(changes, "series", "price_usd", "label", "old_label") == [
        ("east", 64.0, 1, 1),
        ("west", 29.0, 0, 1),
    ]
    incremental_rows = to_sorted_tuples(lake.gold_features.read())
    build_gold(lake)
    assert incremental_rows == to_sorted_tuples(lake.gold_features.read())
