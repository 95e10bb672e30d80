"""Train the production model on gold features and backtest the signal."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.lake.folders import materialize
from surgecast.lake.lakehouse import Lakehouse, run_batch_name
from surgecast.lake.task_size import estimate_input_splits, small_tasks
from surgecast.model.backtest import (
    build_labelled_rows,
    average_fold_metrics,
    walk_forward,
)
from surgecast.model.classifier import (
    BACKTEST_CONFIG,
    PRODUCTION_CONFIG,
    BoostingConfig,
    fit_classifier,
    metrics_by_tree_count,
    with_probability,
)
from surgecast.model.metrics import classification_metrics
from surgecast.model.splits import FOLDS, HoldoutSplit, split_holdout
from surgecast.operators.features import filter_complete_rows

logger = logging.getLogger(__name__)

MIN_TRAINING_ROWS = 10


class TooFewRowsError(ValueError):
    """Raised when the gold table has too few complete rows to train on."""


@dataclass(frozen=True)
class TrainingReport:
    """Dataset size and holdout metrics; ``auc`` is None if the holdout set has only one class."""

    rows_used: int
    test_rows: int
    auc: float | None
    f1: float


def _split_train_test(rows: DataFrame) -> HoldoutSplit:
    split = split_holdout(rows)
    if split.rows < MIN_TRAINING_ROWS:
        raise TooFewRowsError(
            f"training needs {MIN_TRAINING_ROWS} complete gold rows, found {split.rows}"
        )
    return split


def train_model(
    lake: Lakehouse, boosting: BoostingConfig = PRODUCTION_CONFIG
) -> TrainingReport:
    """Fit the classifier on 80% of gold, evaluate it on the rest and save it as the current model.

    Holdout scores are written to a table. The model is saved last, so a failure leaves the previous one in place.
    """
    rows = filter_complete_rows(lake.gold_features.read())
    split = _split_train_test(rows)
    model = fit_classifier(rows.filter(~split.is_test), boosting)
    # Listing the feature bins of all rows is cheaper than rehashing every key to list only the holdout bins.
    lake.holdout_scores.replace(
        with_probability(rows, model, stored=True).filter(split.is_test)
    )
    metrics = classification_metrics(lake.holdout_scores.read())
    auc, f1 = metrics.select(F.round("auc", 4), F.round("f1", 4)).first()
    lake.model.save(model)
    report = TrainingReport(split.rows, split.test_rows, auc, f1)
    logger.info("saved a new model: %s", report)
    return report


def _materialize_labelled_rows(lake: Lakehouse, horizon: int) -> DataFrame:
    """Return labelled rows, materialized if ``horizon`` is nonzero so split, fit and test don't repeat the shuffle."""
    rows = build_labelled_rows(lake.gold_features.read(), horizon)
    if not horizon:
        return rows
    with small_tasks(lake.spark, estimate_input_splits(rows)):
        return materialize(rows, "labelled")


def compute_learning_curve(
    lake: Lakehouse, boosting: BoostingConfig = PRODUCTION_CONFIG, horizon: int = 0
) -> DataFrame:
    """Return holdout metrics by tree count for spikes ``horizon`` periods ahead. The saved model is unchanged."""
    rows = _materialize_labelled_rows(lake, horizon)
    split = _split_train_test(rows)
    model = fit_classifier(rows.filter(~split.is_test), boosting)
    return metrics_by_tree_count(rows.filter(split.is_test), model)


def backtest(
    lake: Lakehouse,
    folds: int = FOLDS,
    horizon: int = 0,
    boosting: BoostingConfig = BACKTEST_CONFIG,
) -> DataFrame:
    """Run a walk-forward backtest on gold and return per-fold metrics. The saved model is unchanged."""
    return walk_forward(_materialize_labelled_rows(lake, horizon), folds, boosting)


def record_backtest(
    lake: Lakehouse, fold_metrics: DataFrame, run_at: datetime, run_id: str = "backtest"
) -> int:
    """Append mean fold metrics to the metrics table, once per ``run_at``. Appends no rows if there are no folds."""
    mean_metrics = average_fold_metrics(fold_metrics).withColumns(
        {"run_id": F.lit(run_id), "created_at": F.lit(run_at)}
    )
    return lake.model_metrics.append(mean_metrics, f"{run_id}-{run_batch_name(run_at)}")
