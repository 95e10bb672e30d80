"""Key-based deduplication, joins and filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key, comparing the ``order_by`` columns first and then the remaining columns.

    Null keys form a group and null values sort lowest. Using an aggregate instead of a ranking window
    lets each task reduce duplicates of a hot key to one row before the shuffle, and also works on
    streaming DataFrames.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in {*keys, *order_by}),
    ]
    deduplicated = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_best"))
    return deduplicated.select(
        [name if name in keys else f"_best.{name}" for name in df.columns]
    )


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], *, nulls_equal: bool = False
) -> DataFrame:
    """Return the rows of ``df`` that have a matching key in ``other``."""
    return _join_on_keys(df, other, keys, nulls_equal, "left_semi")


def anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], *, nulls_equal: bool = False
) -> DataFrame:
    """Return the rows of ``df`` that have no matching key in ``other``."""
    return _join_on_keys(df, other, keys, nulls_equal, "left_anti")


def filter_by_key_range(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys are null or within the min/max range of ``other``, enabling Parquet row group skipping."""
    (key_ranges,) = (
        other.agg(*(F.array(F.min(key), F.max(key)).alias(key) for key in keys))
        .toArrow()
        .to_pylist()
    )
    for key, (min_value, max_value) in key_ranges.items():
        df = df.filter(
            F.col(key).between(F.lit(min_value), F.lit(max_value)) | F.isnull(key)
        )
    return df


def _join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], nulls_equal: bool, how: str
) -> DataFrame:
    other_keys = other.select([F.col(key).alias(f"_other_{key}") for key in keys])
    key_pairs = [(F.col(key), F.col(f"_other_{key}")) for key in keys]
    return df.join(
        other_keys,
        [a.eqNullSafe(b) if nulls_equal else a == b for a, b in key_pairs],
        how,
    )
