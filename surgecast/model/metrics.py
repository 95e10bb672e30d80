"""Exact classification metrics over rows with a ``probability`` and a 0/1 ``label``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Probabilities at or above BUY_THRESHOLD produce a BUY signal; F1 uses the standard 0.5 threshold.
BUY_THRESHOLD = 0.65
F1_THRESHOLD = 0.5

_PROBABILITY_BINS = 2**16


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))


def classification_metrics(
    scored_df: DataFrame, keys: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Compute ``rows``, ``positives``, ``buys``, ``hits``, ``auc``, ``precision``, ``recall`` and ``f1`` per key.

    AUC is the fraction of (positive, negative) pairs ranked correctly, with ties counting as half, and is
    null if only one class is present. Pairs are counted using cumulative sums, first within narrow
    probability bins and then across bins, so no task sorts an entire group. ``weight`` is the number
    of observations each row represents.
    """
    weight = F.lit(1) if weight is None else weight
    probability = F.col("probability")
    row_count = F.col("rows")
    positives = F.col("positives")
    negatives = (row_count - positives).cast("double")

    def count_negatives_below(partition_cols: Sequence[str], order_col: str) -> Column:
        return (
            F.sum(negatives).over(
                Window.partitionBy(*partition_cols).orderBy(order_col)
            )
            - negatives
        )

    def count_at_or_above(threshold: float, count: Column) -> Column:
        return F.when(probability >= threshold, count).otherwise(0)

    counts = {
        "buys": count_at_or_above(BUY_THRESHOLD, row_count),
        "hits": count_at_or_above(BUY_THRESHOLD, positives),
        "likely": count_at_or_above(F1_THRESHOLD, row_count),
        "likely_hits": count_at_or_above(F1_THRESHOLD, positives),
        "wins": positives
        * (count_negatives_below([*keys, "band"], "probability") + negatives / 2),
    }
    totals = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("rows", "positives", *counts)
    ]
    return (
        scored_df.groupBy(*keys, probability)
        .agg(
            F.sum(weight).alias("rows"),
            F.sum(weight * F.col("label")).alias("positives"),
        )
        .withColumn("band", F.floor(probability * _PROBABILITY_BINS))
        .withColumns(counts)
        .groupBy(*keys, "band")
        .agg(*totals)
        .withColumn(
            "wins", F.col("wins") + positives * count_negatives_below(keys, "band")
        )
        .groupBy(*keys)
        .agg(*totals)
        .select(
            *keys,
            row_count,
            positives,
            "buys",
            "hits",
            F.try_divide("wins", positives * negatives).alias("auc"),
            _safe_divide(F.col("hits"), F.col("buys")).alias("precision"),
            _safe_divide(F.col("hits"), positives).alias("recall"),
            _safe_divide(2 * F.col("likely_hits"), F.col("likely") + positives).alias(
                "f1"
            ),
        )
    )


def sweep_thresholds(
    scored_df: DataFrame, threshold_pcts: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute precision and recall for each candidate BUY threshold in a single pass."""
    is_spike = F.col("label") == 1

    def count_outcomes(threshold_pct: int) -> Column:
        is_buy = F.col("probability") >= threshold_pct / 100
        return F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            F.count_if(is_buy).alias("buys"),
            F.count_if(is_buy & is_spike).alias("hits"),
        )

    true_positives = F.col("hits")
    spikes = F.col("spikes")
    return (
        scored_df.agg(
            F.array(*map(count_outcomes, threshold_pcts)).alias("outcomes"),
            F.count_if(is_spike).alias("spikes"),
        )
        .select(F.inline("outcomes"), spikes)
        .withColumns(
            {
                "misses": spikes - true_positives,
                "precision": _safe_divide(true_positives, F.col("buys")),
                "recall": _safe_divide(true_positives, spikes),
            }
        )
        .drop("spikes")
    )


def compute_calibration(scored_df: DataFrame, bin_width_pct: int = 10) -> DataFrame:
    """Compute the mean predicted probability and observed spike rate for each probability bin."""
    bin_index = F.least(
        F.floor(F.col("probability") * 100 / bin_width_pct), F.lit(99 // bin_width_pct)
    )
    return scored_df.groupBy(
        (bin_index * bin_width_pct).cast("int").alias("from_pct")
    ).agg(
        F.count("*").alias("signals"),
        F.sum("label").alias("spikes"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("spike_rate"),
    )
