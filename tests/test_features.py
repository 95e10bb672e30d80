"""Tests for labels and dashboard query parameters, using small synthetic datasets."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from surgecast.lake.folders import materialize
from surgecast.operators import serving
from surgecast.operators.cleaning import clean_prices, clean_storms
from surgecast.operators.features import price_trends, with_future_label
from tests.builders import NOON, make_advisory, create_input_df, price, to_sorted_tuples
from tests.comparison import assert_same_table

FIRST_WEEK = date(2026, 1, 5)


def week(offset: int) -> date:
    return FIRST_WEEK + timedelta(weeks=offset)


def weekly_prices(spark, *values):
    return clean_prices(
        create_input_df(
            spark,
            "bronze_prices",
            [price(str(week(n)), v) for n, v in enumerate(values)],
        )
    )


def test_spike_label_requires_increase_above_three_percent(spark):
    prices_df = weekly_prices(
        spark, 100.0, 103.0, 100.0, 104.0, 104.0, 100.0, 101.0, 800.0
    )
    trends_df = price_trends(prices_df)
    rows = to_sorted_tuples(
        trends_df, "period", "label", "price_pct_change", "price_7d_avg"
    )
    assert [row[1] for row in rows] == [0, 0, 0, 1, 0, 0, 0, 1]
    assert (rows[0][2], rows[1][2]) == (None, 0.03)
    assert rows[-1][3] == pytest.approx((103 + 100 + 104 + 104 + 100 + 101 + 800) / 7)


def test_future_label_uses_configured_horizon(spark):
    prices_df = weekly_prices(spark, 1.0, 2.0, 4.0, 2.0)
    assert to_sorted_tuples(
        with_future_label(prices_df, horizon=2),
        "period",
        "next_period",
        "next_pct_change",
        "next_label",
    ) == [
        (week(0), week(2), 1.0, 1),
        (week(1), week(3), -0.5, 0),
        (week(2), None, None, None),
        (week(3), None, None, None),
    ]
    with pytest.raises(ValueError, match="horizon"):
        with_future_label(prices_df, horizon=0)


def test_skewed_market_is_split_across_partitions_without_changing_results(
    spark, settings
):
    rows = [
        price(str(week(n % 3)), 1.0 + n % 7, series=f"S{n // 3}") for n in range(600)
    ]
    rows += [
        price(None, 2.0, series="S0"),
        price(str(FIRST_WEEK), 2.0, series="T", region="other"),
    ]
    prices_df = clean_prices(create_input_df(spark, "bronze_prices", rows))
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    trends_df = price_trends(prices_df)
    labels_df = with_future_label(prices_df, horizon=2)
    assert (
        trends_df.filter("region = 'gulf-coast'")
        .groupBy(F.spark_partition_id())
        .agg(F.max("label"))
        .count()
        > 2
    )

    multi_partition_dfs = [materialize(df, "spread") for df in (trends_df, labels_df)]
    settings({"spark.sql.shuffle.partitions": "1"})
    assert_same_table(multi_partition_dfs[0], price_trends(prices_df))
    assert_same_table(multi_partition_dfs[1], with_future_label(prices_df, horizon=2))


def test_trends_and_labels_are_evaluated_lazily(spark):
    failing_df = weekly_prices(spark, 1.0).withColumn(
        "region", F.raise_error("read").cast("string")
    )
    assert (
        "label" in price_trends(failing_df).columns
        and "next_label" in with_future_label(failing_df).columns
    )


def test_market_history_includes_start_date_and_validates_days(spark):
    prices_df = weekly_prices(spark, 1.0, 2.0, 3.0)
    assert to_sorted_tuples(
        serving.get_market_history(prices_df, days=7), "seq", "period"
    ) == [(1, week(1)), (2, week(2))]
    assert to_sorted_tuples(
        serving.get_market_history(prices_df, days=7, as_of=week(3)), "period"
    ) == [(week(2),)]
    assert serving.get_market_history(
        prices_df, region="Gulf-Coast", days=730
    ).isEmpty()
    for days in (0, 731):
        with pytest.raises(ValueError, match="days"):
            serving.get_market_history(prices_df, days=days)


def test_latest_period_count_is_configurable(spark):
    latest_df = serving.get_latest_periods(
        weekly_prices(spark, 1.0, 2.0, 3.0), periods=2
    )
    assert to_sorted_tuples(latest_df, "recency", "price_usd") == [(1, 3.0), (2, 2.0)]


def test_storm_queries_accept_as_of_time_freshness_window_and_storm_id(spark):
    hour = timedelta(hours=1)
    bronze_rows = [
        make_advisory("A"),
        make_advisory("B", at=NOON - timedelta(microseconds=1)),
    ]
    storms_df = clean_storms(create_input_df(spark, "bronze_storms", bronze_rows))
    active_df = serving.get_active_storms_with_freshness(
        serving.build_storm_snapshot(storms_df), as_of=NOON + hour, within=hour
    )
    assert to_sorted_tuples(active_df, "storm_id", "reported_recently") == [
        ("A", True),
        ("B", False),
    ]

    track_df = serving.as_track_points(storms_df)
    assert to_sorted_tuples(
        serving.get_ordered_tracks(track_df, "B"), "storm_id", "seq"
    ) == [("B", 1)]
    assert serving.get_ordered_tracks(track_df, "unknown").isEmpty()
