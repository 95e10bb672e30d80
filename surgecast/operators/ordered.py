"""Window computations that stay parallel on skewed data.

A standard window sorts each group in a single task. These operators split a group into contiguous
slices that are processed independently, combining only a few rows per slice to propagate results
across slice boundaries. The results match those of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from surgecast.lake.folders import materialize
from surgecast.operators.keyed import semi_join, anti_join

# Skew threshold: groups up to this size are small enough to sort in a single task.
_WHOLE_GROUP_ROWS = 250_000


@dataclass(frozen=True)
class Ordering:
    """A window specification with partition ``keys`` and a total ``order`` within each group.

    By default, slices come from Spark's sampled range partitioning, which balances any value distribution.
    If bucketing the leading sort column is known to bound slice sizes, pass that as ``slice`` to avoid the shuffle.
    """

    keys: Sequence[str]
    order: Sequence[str | Column]
    slice: Column | None = None


def _partition_by_range(rows: DataFrame, ordering: Ordering) -> DataFrame:
    if ordering.slice is not None:
        return rows.withColumn("_slice", ordering.slice)
    return rows.repartitionByRange(*ordering.keys, *ordering.order).withColumn(
        "_slice", F.spark_partition_id()
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregate(
    rows: DataFrame,
    ordering: Ordering,
    name: str,
    value: Column,
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Add column ``name`` by applying ``agg_fn`` (sum or max) to ``value`` over all preceding rows in the group.

    The aggregate of earlier slices is computed from per-slice totals and prepended to each slice as
    an extra row. This avoids a join and needs no special handling for null keys.
    """
    keys = list(ordering.keys)
    sliced = _partition_by_range(rows, ordering)
    if ordering.slice is None:
        # Materialize so that totals and rows use the same range boundaries; resampling could change them.
        sliced = materialize(sliced, "ranges")
    sliced = sliced.withColumns({"_value": value, "_is_data": F.lit(True)})
    slice_totals = sliced.groupBy(*keys, "_slice").agg(agg_fn("_value").alias("_value"))
    preceding_slices = _preceding_rows_frame(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    prefix_totals = slice_totals.withColumns(
        {"_value": agg_fn("_value").over(preceding_slices), "_is_data": F.lit(False)}
    )
    preceding_rows = _preceding_rows_frame(
        Window.partitionBy(*keys, "_slice").orderBy("_is_data", *ordering.order)
    )
    return (
        sliced.unionByName(prefix_totals, allowMissingColumns=True)
        .withColumn(name, agg_fn("_value").over(preceding_rows))
        .filter("_is_data")
        .drop("_slice", "_value", "_is_data")
    )


def with_row_number(rows: DataFrame, ordering: Ordering, name: str) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group."""
    running_counts = with_running_aggregate(rows, ordering, name, F.lit(1), F.sum)
    return running_counts.withColumn(name, F.zeroifnull(name) + 1)


def with_lookback(
    rows: DataFrame,
    ordering: Ordering,
    reach: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    stored: bool = False,
) -> DataFrame:
    """Add the window expressions from ``build_columns(window)``, which may look back at most ``reach`` rows.

    Only the first ``reach`` rows of a slice depend on earlier slices, and only on their last ``reach``
    rows. A second window groups these boundary rows together per key, while all other rows remain
    partitioned by slice.

    This takes three shuffles. If the input is ``stored``, and therefore cheap to rescan, group sizes are
    counted first: only skewed groups are sliced, and the rest use a standard window with one shuffle.
    """
    if stored:
        keys = ordering.keys
        unsliced_cols = build_columns(
            Window.partitionBy(*keys).orderBy(*ordering.order)
        )
        skewed_keys = materialize(
            rows.groupBy(*keys).count().filter(F.col("count") > _WHOLE_GROUP_ROWS),
            "crowded",
        )
        if skewed_keys.isEmpty():
            return rows.withColumns(unsliced_cols)
        skewed_rows = semi_join(rows, F.broadcast(skewed_keys), keys, nulls_equal=True)
        non_skewed_rows = anti_join(
            rows, F.broadcast(skewed_keys), keys, nulls_equal=True
        )
        return non_skewed_rows.withColumns(unsliced_cols).unionByName(
            with_lookback(skewed_rows, ordering, reach, build_columns)
        )
    slice_window = Window.partitionBy(*ordering.keys, "_slice").orderBy(*ordering.order)
    is_slice_head = F.row_number().over(slice_window) <= reach
    is_slice_tail = F.lead(F.lit(False), reach, True).over(slice_window)
    sliced = _partition_by_range(rows, ordering).withColumns(
        {
            "_opens": is_slice_head,
            "_inner_slice": F.when(
                ~(is_slice_head | is_slice_tail), F.struct("_slice")
            ),
            **build_columns(slice_window),
        }
    )
    cross_slice_cols = build_columns(
        Window.partitionBy(*ordering.keys, "_inner_slice").orderBy(*ordering.order)
    )
    corrected_cols = {
        name: F.when(F.col("_opens"), value).otherwise(F.col(name))
        for name, value in cross_slice_cols.items()
    }
    return sliced.withColumns(corrected_cols).drop("_slice", "_opens", "_inner_slice")


def with_global_index(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add column ``name`` with a 0-based global row index following the total ``order``, regardless of skew.

    Spark's range sort balances the partitions. They are materialized so that row positions stay stable
    even if executors are lost, and each position is then offset by the row count of preceding partitions.
    """
    position_cols = {
        "_part": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed_rows = materialize(
        rows.orderBy(*order).withColumns(position_cols), "sorted"
    )
    # Safe to broadcast: one row per sort partition.
    offsets = F.broadcast(compute_partition_offsets(indexed_rows, keys=[]))
    return (
        indexed_rows.join(offsets, "_part")
        .withColumn(name, F.col("_place") + F.col("_shift"))
        .drop("_part", "_place", "_shift")
    )


def compute_partition_offsets(
    indexed_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``_shift`` per key and ``_part`` that turns consecutive ``_place`` values into a 0-based index per key."""
    partition_stats = indexed_rows.groupBy(*keys, "_part").agg(
        F.count("*").alias("rows"), F.min("_place").alias("start")
    )
    preceding_row_count = F.sum("rows").over(
        Window.partitionBy(*keys).orderBy("_part")
    ) - F.col("rows")
    return partition_stats.select(
        *keys, "_part", (preceding_row_count - F.col("start")).alias("_shift")
    )
