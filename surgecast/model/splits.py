"""Deterministic train/test splits: a random holdout set and time-ordered folds."""

import math
from bisect import bisect_right
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.lake.folders import staged
from surgecast.operators.ordered import with_global_index

SEED = 42
TEST_FRACTION = Fraction(1, 5)
FOLDS = 5
TIME_ORDER = ("week", "region", "grade", "period", "series")

_MIN_WEEK_SENTINEL = -(2**63)

# The holdout cutoff search counts rows by digest prefix, adding three hex digits per pass
# (at most 4,096 groups) until few enough rows remain to sort.
_DIGEST_DIGITS = 32
_DIGITS_PER_PASS = 3
_SORTABLE_ROWS = 100_000
# Digests are uniform, so with millions of rows the cutoff falls within this many prefixes of the expected one.
_CANDIDATE_PREFIX_COUNT = 4


@dataclass(frozen=True)
class HoldoutSplit:
    """The total and test row counts of a split, and the ``is_test`` predicate that selects the test set."""

    rows: int
    test_rows: int
    is_test: Column


def split_holdout(
    rows: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> HoldoutSplit:
    """Hold out exactly ``test_fraction`` of the rows, rounded up, selecting those with the smallest key digests.

    Only the cutoff digest is searched for, so the rows are neither sorted nor shuffled.
    The counting pass also stages the few digests near the expected cutoff. If the cutoff falls elsewhere,
    the keys are rescanned, so ``rows`` should be a materialized table.
    """
    digest = F.md5(
        F.concat_ws("|", "series", F.col("period").cast("string"), F.lit(str(seed)))
    )
    digests_df = rows.select(digest.alias("digest"), F.lit(1).alias("count"))
    expected_prefix = math.floor(test_fraction * 16**_DIGITS_PER_PASS)
    candidate_prefixes = [
        f"{expected_prefix + offset:0{_DIGITS_PER_PASS}x}"
        for offset in range(-_CANDIDATE_PREFIX_COUNT, _CANDIDATE_PREFIX_COUNT + 1)
    ]
    prefix = F.substring("digest", 1, _DIGITS_PER_PASS)
    digest_or_prefix = F.when(
        prefix.isin(candidate_prefixes), F.col("digest")
    ).otherwise(prefix)
    with staged(
        digests_df.groupBy(digest_or_prefix.alias("digest")).count(), "digests"
    ) as summary_df:
        counts = _count_by_prefix(summary_df, "")
        total_rows = sum(count for _, count in counts)
        test_rows = math.ceil(total_rows * test_fraction)
        if test_rows == 0:
            return HoldoutSplit(total_rows, 0, F.lit(False))
        exploded_count = F.explode(
            F.array_repeat(F.lit(1), F.col("count").cast("int"))
        ).alias("count")
        staged_by_prefix = dict.fromkeys(
            candidate_prefixes, summary_df.select("digest", exploded_count)
        )
        return HoldoutSplit(
            total_rows,
            test_rows,
            digest <= _find_nth_digest(digests_df, counts, test_rows, staged_by_prefix),
        )


def _count_by_prefix(digests_df: DataFrame, prefix: str) -> list[tuple[str, int]]:
    extended_prefix = F.substring("digest", 1, len(prefix) + _DIGITS_PER_PASS)
    return sorted(
        digests_df.filter(F.col("digest").startswith(prefix))
        .groupBy(extended_prefix)
        .sum("count")
        .collect()
    )


def _find_nth_digest(
    digests_df: DataFrame,
    counts: list[tuple[str, int]],
    rank: int,
    staged_by_prefix: dict[str, DataFrame],
) -> str:
    """Return the digest at 1-based ``rank``, reading the smaller source in ``staged_by_prefix`` when available."""
    for prefix, count in counts:
        source_df = staged_by_prefix.get(prefix, digests_df)
        if rank > count:
            rank -= count
        elif count > _SORTABLE_ROWS and len(prefix) < _DIGEST_DIGITS:
            return _find_nth_digest(
                source_df, _count_by_prefix(source_df, prefix), rank, {}
            )
        else:
            smallest_df = (
                source_df.filter(F.col("digest").startswith(prefix))
                .orderBy("digest")
                .limit(rank)
            )
            return smallest_df.agg(F.max("digest")).first()[0]
    raise ValueError("the share to hold out exceeds the rows")


def assign_time_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Index rows in time order and add each row's ``test_fold`` and that fold's ``train_rows`` count.

    Rows are split into ``folds + 1`` equal blocks; each fold tests on one block and trains on all earlier ones.
    The first block and the trailing remainder are never tested, and a week may span two blocks.
    """
    indexed_df = with_global_index(rows, TIME_ORDER, "row_index")
    size = _block_size(indexed_df.agg(F.count("*")).scalar(), folds)
    fold = _test_fold_index(F.col("row_index"), size, folds)
    return indexed_df.withColumn("test_fold", fold).withColumn(
        "train_rows", size * (F.col("test_fold") + 1)
    )


def assign_time_blocks(rows: DataFrame, folds: int = FOLDS) -> tuple[DataFrame, int]:
    """Return the rows with their ``block``, as defined by :func:`assign_time_folds`, and the block size.

    Fold ``n`` tests on block ``n + 1``; the trailing remainder is block ``folds + 1``. Only weeks that contain
    a block boundary are sorted. The input is scanned more than once, so it should be materialized.
    """
    _validate_folds(folds)
    week = F.coalesce(F.unix_micros("week"), F.lit(_MIN_WEEK_SENTINEL))
    # Safe to collect because there is only one row per week.
    week_counts = sorted(rows.groupBy(week).count().collect())
    *week_offsets, total_rows = accumulate(
        (count for _, count in week_counts), initial=0
    )
    size = total_rows // (folds + 1)
    if size == 0:
        return rows.withColumn("block", F.lit(folds + 1)), 0
    block_starts = range(size, total_rows, size)[: folds + 1]
    boundary_week_indices = [
        bisect_right(week_offsets, start) - 1 for start in block_starts
    ]
    is_boundary_week = week.isin([week_counts[i][0] for i in boundary_week_indices])

    def get_offset_in_boundary_weeks(start: int, week_index: int) -> int:
        return (
            start
            - week_offsets[week_index]
            + sum(
                week_counts[i][1] for i in set(boundary_week_indices) if i < week_index
            )
        )

    block_by_week = sum(
        (week > week_counts[i][0]).cast("int") for i in boundary_week_indices
    )
    block_by_index = sum(
        (F.col("_index") >= offset).cast("int")
        for offset in map(
            get_offset_in_boundary_weeks, block_starts, boundary_week_indices
        )
    )
    boundary_df = (
        with_global_index(rows.filter(is_boundary_week), TIME_ORDER, "_index")
        .withColumn("block", block_by_index)
        .drop("_index")
    )
    return (
        rows.filter(~is_boundary_week)
        .withColumn("block", block_by_week)
        .unionByName(boundary_df),
        size,
    )


def summarise_week_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Return each fold's size and time range, assigning every week entirely to the block in which it starts."""
    weekly_df = rows.groupBy("week").agg(
        F.count("*").alias("rows"), F.sum("label").alias("positives")
    )
    # The unpartitioned window is safe because there is only one row per week.
    week_window = Window.orderBy("week")
    unbounded_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        weekly_df.withColumns(
            {
                "rows_before": F.sum("rows").over(week_window) - F.col("rows"),
                "week_before": F.lag("week").over(week_window),
                "size": _block_size(F.sum("rows").over(unbounded_window), folds),
            }
        )
        .groupBy(
            _test_fold_index(F.col("rows_before"), F.col("size"), folds).alias("fold")
        )
        .agg(
            F.min("rows_before").alias("train_rows"),
            F.sum("rows").alias("test_rows"),
            F.sum("positives").alias("test_positives"),
            F.min("week_before").alias("last_train_week"),
            F.min("week").alias("first_test_week"),
            F.max("week").alias("last_test_week"),
        )
        .filter("fold IS NOT NULL")
    )


def _validate_folds(folds: int) -> None:
    if folds < 1:
        raise ValueError(f"there must be at least one fold, got {folds}")


def _block_size(total_rows: Column, folds: int) -> Column:
    _validate_folds(folds)
    return F.floor(total_rows / (folds + 1))


def _test_fold_index(row_index: Column, size: Column, folds: int) -> Column:
    block = F.floor(F.try_divide(row_index, size))
    return F.when(block.between(1, folds), block - 1).cast("int")
