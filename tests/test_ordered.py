"""Tests that sliced window computations match standard window functions regardless of slice boundaries."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from surgecast.operators import ordered
from surgecast.operators.keyed import deduplicate_by_key
from surgecast.operators.ordered import (
    Ordering,
    with_global_index,
    with_lookback,
    with_row_number,
    with_running_aggregate,
)
from surgecast.session import create_local_df
from tests.builders import NAN, to_sorted_tuples
from tests.comparison import assert_same_table

SLICE_WIDTHS = [1, 25, 10_000, None]


@pytest.fixture(autouse=True)
def several_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data with a hot key, a null key and rare keys, plus tied times, long gaps and null times."""
    rng = random.Random(7)
    keys = ["hot"] * 10 + [None] * 3 + list("abcdefgh")
    times = [None, *range(-40, 60), 500, 900]
    records = [
        (rng.choice(keys), rng.choice(times), n, rng.choice([None, rng.random()]))
        for n in range(600)
    ]
    return create_local_df(
        spark,
        [*records, ("single", 3, 600, 1.0)],
        "key string, time int, id int, value double",
    )


def unsliced_window():
    return Window.partitionBy("key").orderBy("time", "id")


def make_ordering(width: int | None) -> Ordering:
    return Ordering(
        ["key"], ["time", "id"], F.floor(F.col("time") / width) if width else None
    )


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_row_numbers(rows, width):
    expected = rows.withColumn("n", F.row_number().over(unsliced_window()))
    assert_same_table(with_row_number(rows, make_ordering(width), "n"), expected)


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_running_maximum(rows, width):
    expected = rows.withColumn(
        "top",
        F.max("value").over(
            unsliced_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert_same_table(
        with_running_aggregate(
            rows, make_ordering(width), "top", F.col("value"), F.max
        ),
        expected,
    )


@pytest.mark.parametrize("width", SLICE_WIDTHS)
@pytest.mark.parametrize("reach", [1, 6])
def test_lookback(rows, width, reach):
    def build_columns(window):
        return {
            "far": F.lag("id", reach).over(window),
            "mean": F.avg("value").over(window.rowsBetween(-reach, 0)),
        }

    assert_same_table(
        with_lookback(rows, make_ordering(width), reach, build_columns),
        rows.withColumns(build_columns(unsliced_window())),
    )


def test_single_key_with_tied_times_is_distributed_across_partitions(spark):
    tied_df = spark.range(4000).selectExpr(
        "string(id < 0) AS key", "int(id < 0) AS time", "id"
    )
    numbered_df = with_row_number(tied_df, make_ordering(None), "n")
    lagged_df = with_lookback(
        tied_df,
        make_ordering(None),
        1,
        lambda window: {"n": F.lag("id", default=-1).over(window) + 2},
    )
    for result in (numbered_df, lagged_df):
        partition_counts = (
            result.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.expr("n = id + 1")).alias("right"))
            .collect()
        )
        assert (
            sum(row.right for row in partition_counts) == 4000
            and max(row.right for row in partition_counts) < 2400
        )


def test_global_index(rows):
    expected = rows.withColumn(
        "n", F.row_number().over(Window.orderBy("key", "id")) - 1
    )
    assert_same_table(with_global_index(rows, ["key", "id"], "n"), expected)


def test_deduplicate_keeps_entire_max_row_with_null_lowest_and_nan_highest(spark):
    records = [(None, 1.0, "z"), (None, 2.0, None)]
    records += [("a", None, "z"), ("a", NAN, "b"), ("a", NAN, "é"), ("a", 9.0, "z")]
    deduplicated_df = deduplicate_by_key(
        create_local_df(spark, records, "key string, rank double, note string"),
        ["key"],
        ["rank"],
    )
    assert to_sorted_tuples(deduplicated_df, "key", "note") == [
        (None, None),
        ("a", "é"),
    ]


@pytest.mark.parametrize(
    ("whole_group_rows", "is_sliced"), [(50, True), (200, True), (1000, False)]
)
def test_stored_rows_are_sliced_only_for_large_groups(
    rows, monkeypatch, capsys, whole_group_rows, is_sliced
):
    def build_columns(window):
        return {"far": F.lag("id", 6).over(window)}

    monkeypatch.setattr(ordered, "_WHOLE_GROUP_ROWS", whole_group_rows)
    result = with_lookback(rows, make_ordering(None), 6, build_columns, stored=True)
    result.explain()
    assert (capsys.readouterr().out.count("Exchange") > 1) == is_sliced
    assert_same_table(result, rows.withColumns(build_columns(unsliced_window())))
