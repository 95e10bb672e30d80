"""Walk-forward backtest: each fold is evaluated with a model trained only on earlier data."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.model.classifier import (
    BACKTEST_CONFIG,
    BoostingConfig,
    fit_classifier,
    with_probability,
)
from surgecast.model.metrics import classification_metrics
from surgecast.model.splits import FOLDS, assign_time_blocks
from surgecast.operators.features import filter_complete_rows, with_future_label
from surgecast.session import run_concurrently, create_local_df


def build_labelled_rows(gold_df: DataFrame, horizon: int = 0) -> DataFrame:
    """Build the model's dataset, labelling each row from the price ``horizon`` observations ahead.

    At horizon 0 the label is derived from the ``price_pct_change`` feature, so the model detects
    spikes instead of predicting them. A horizon of 1 or more makes it a true forecast.
    """
    if horizon:
        gold_df = with_future_label(gold_df, horizon, stored=True).withColumn(
            "label", F.col("next_label")
        )
    return filter_complete_rows(gold_df)


def walk_forward(
    df: DataFrame, folds: int = FOLDS, boosting: BoostingConfig = BACKTEST_CONFIG
) -> DataFrame:
    """Return one row of counts and metrics per fold, skipping folds whose test set is missing a class.

    Folds are independent and are trained concurrently. Each fold rescans the input,
    so it should be a materialized table.
    """
    spark = df.sparkSession
    blocks_df, block_size = assign_time_blocks(df, folds)
    block = F.col("block")
    valid_blocks = (
        blocks_df.filter(block.between(1, folds))
        .groupBy("block")
        .agg((F.min("label") < F.max("label")).alias("has_both_classes"))
        .filter("has_both_classes")
        .collect()
    )

    def score_fold(test_block: int) -> DataFrame:
        model = fit_classifier(blocks_df.filter(block < test_block), boosting)
        scored_df = with_probability(
            blocks_df.filter(block == test_block), model, stored=True
        )
        return scored_df.select(
            block - 1,
            F.lit(test_block * block_size).cast("bigint"),
            "label",
            "probability",
        )

    scores_by_block = run_concurrently(
        spark, {row.block: partial(score_fold, row.block) for row in valid_blocks}
    )
    empty_df = create_local_df(
        spark, [], "fold int, train_rows bigint, label int, probability double"
    )
    metrics_df = classification_metrics(
        reduce(DataFrame.union, scores_by_block.values(), empty_df),
        ["fold", "train_rows"],
    )
    return metrics_df.withColumnsRenamed(
        {"rows": "test_rows", "positives": "test_positives"}
    ).drop("f1")


def average_fold_metrics(fold_metrics_df: DataFrame) -> DataFrame:
    """Return the fold count and unweighted mean metrics, or an empty DataFrame if there are no folds."""
    means = [
        F.round(F.avg(name), 4).alias(f"mean_{name}")
        for name in ("auc", "precision", "recall")
    ]
    return fold_metrics_df.agg(
        F.count("*").cast("int").alias("n_folds"), *means
    ).filter("n_folds > 0")
