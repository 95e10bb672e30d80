"""Skew-resistant group operations that avoid shuffling a whole group into a single partition."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.session import get_shuffle_partitions


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregates: Mapping[str, tuple[Callable, Column | str]],
    having: Column | None = None,
) -> DataFrame:
    """Add aggregate columns to each row, computed over all rows with the same ``key``.

    ``aggregates`` maps each output column to a function (sum, min or max) and its argument. Rows are
    salted on ``salt_by`` and pre-aggregated per salt, which spreads a hot key across all tasks. If
    ``having`` is given, only groups whose aggregates satisfy it are returned. The key must not be
    null, and the input is scanned twice.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(F.xxhash64(salt_by)), F.lit(get_shuffle_partitions(df)))
    )
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggregates.items())
    )
    window = Window.partitionBy(key)
    group_aggs = partial_aggs.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()}
    )
    return salted.join(
        group_aggs if having is None else group_aggs.filter(having), [key, "_salt"]
    ).drop("_salt")


def deduplicate_by_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one arbitrary row for each key listed in the single-column ``keys_df``.

    Rows are partially deduplicated before the shuffle.
    """
    keyed = df.select(F.struct("*").alias("row"), key.alias("key"))
    deduped = keyed.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ).filter("copy = 1")
    return deduped.join(keys_df.toDF("key"), "key", "left_semi").select("row.*")
