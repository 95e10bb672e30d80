"""Sharding by proportional stratified interleaving: every shard preserves the stratum distribution of the corpus."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.operators.ordered import Ordering, with_row_number
from surgecast.session import get_shuffle_partitions

# Slices are hash-partitioned, so using several per partition reduces skew.
_SLICES_PER_PARTITION = 8


def _seeded_uniform(seed: int, value: Column) -> Column:
    """Hash the seed and value to a deterministic, uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), value), 11) / float(2**53)


def _with_fractional_rank(df: DataFrame, seed: int, num_slices: int) -> DataFrame:
    """Add ``rank``, ordered by ``draw`` within each stratum, and ``fraction``, which spreads ranks evenly over [0, 1).

    Each stratum is ranked in slices of the ``draw`` range, so a large stratum is never sorted by a single task.
    Each also gets its own random offset; otherwise rows from tiny strata would all cluster around the midpoint.
    """
    sliced = df.withColumn("slice", F.floor(F.col("draw") * num_slices))
    stratum = Window.partitionBy("stratum")
    slice_counts = sliced.groupBy("stratum", "slice").count()
    slice_counts = slice_counts.select(
        "stratum",
        "slice",
        (F.sum("count").over(stratum.orderBy("slice")) - F.col("count")).alias(
            "before"
        ),
        F.sum("count").over(stratum).alias("total"),
    )
    slice_window = Window.partitionBy("stratum", "slice").orderBy("draw", "identity")
    ranked = sliced.join(slice_counts, ["stratum", "slice"]).withColumn(
        "rank", F.col("before") + F.row_number().over(slice_window) - 1
    )
    fraction = (F.col("rank") + _seeded_uniform(seed, F.col("stratum"))) / F.col(
        "total"
    )
    return ranked.select("row", "stratum", "rank", fraction.alias("fraction"))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    stratum: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's position within its shard), both zero-based.

    Rows are ranked within each stratum in a seeded random order. All rows are then sorted by fractional
    rank and split into shards whose row counts differ by at most one. Any contiguous range of that order,
    and so every shard, represents each stratum proportionally. The result is independent of partitioning.

    Null is treated as a separate stratum. Rows with null or duplicate ids all get a slot, but their relative
    order is nondeterministic. Texts are not inspected, so they may be null, empty or long. With fewer rows
    than shards, some shards are empty; empty input gives empty output. Other columns are preserved,
    except that existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df)
    total_rows = max(df.count(), 1)
    randomized = df.select(
        F.struct("*").alias("row"),
        F.struct(stratum).alias("stratum"),
        F.col(id_column).alias("identity"),
        _seeded_uniform(seed, F.col(id_column)).alias("draw"),
    )
    interleaved_order = Ordering(
        [],
        ["fraction", "stratum", "rank"],
        slice=F.floor(F.col("fraction") * num_slices),
    )
    numbered = with_row_number(
        _with_fractional_rank(randomized, seed, num_slices), interleaved_order, "number"
    )
    sharded = numbered.withColumn(
        "shard", F.expr(f"int((number - 1) * {num_shards} div {total_rows})")
    )
    slot = F.expr(
        f"number - 1 - (shard * {total_rows}L + {num_shards - 1}) div {num_shards}"
    )
    passthrough_columns = (
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    )
    return sharded.select(*passthrough_columns, "shard", slot.alias("slot"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet partitioned into ``shard=N`` folders. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
