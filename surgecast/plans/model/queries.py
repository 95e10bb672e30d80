"""Model lifecycle queries. Each query that needs a model trains and saves its own from the inputs."""

from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.jobs import training
from surgecast.jobs.scheduled import (
    StormResponseReport,
    respond_to_storm,
    retrain,
    get_retraining_times,
)
from surgecast.jobs.signals import process_signal_requests, record_latest_signal
from surgecast.lake.folders import materialize
from surgecast.model import splits
from surgecast.model.classifier import (
    BACKTEST_CONFIG,
    PRODUCTION_CONFIG,
    BoostingConfig,
    with_probability,
    with_signal,
)
from surgecast.operators.features import filter_complete_rows
from surgecast.operators.serving import get_latest_record
from surgecast.plans.workspace import Workspace, now
from surgecast.session import create_local_df
from surgecast.sources.storm_feed import watch_slots

_RETRAIN_REPORT_SCHEMA = (
    "run_at timestamp, rows_used bigint, positives bigint, test_rows bigint, newest_period date, "
    "trained boolean, auc double, f1 double"
)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model dataset with exactly 20% of its rows flagged as the test set."""
    model_df = materialize(
        Workspace(spark, data_dir).model_rows().select("series", "period", "label"),
        "model-rows",
    )
    return model_df.withColumn("is_test", splits.split_holdout(model_df).is_test)


def walk_forward_folds(
    spark: SparkSession, data_dir: str, folds: int = splits.FOLDS
) -> DataFrame:
    """Index the model dataset chronologically and assign each row its test fold."""
    folds_df = splits.assign_time_folds(
        Workspace(spark, data_dir).model_rows().select(*splits.TIME_ORDER), folds
    )
    return folds_df.select(
        "series", "period", "week", "row_index", "test_fold", "train_rows"
    )


def walk_forward_week_folds(
    spark: SparkSession, data_dir: str, folds: int = splits.FOLDS
) -> DataFrame:
    """Summarise walk-forward folds split at week boundaries, so no week is in both the train and test sets."""
    return splits.summarise_week_folds(Workspace(spark, data_dir).model_rows(), folds)


def train_spike_model(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = PRODUCTION_CONFIG
) -> DataFrame:
    """Train and save the classifier, and return its holdout scores with the dataset size, AUC and F1."""
    lake = Workspace(spark, data_dir).lakehouse_with_gold()
    report = training.train_model(lake, boosting)
    return lake.holdout_scores.read().withColumns(
        {
            "rows_used": F.lit(report.rows_used).cast("bigint"),
            "auc": F.lit(report.auc).cast("double"),
            "f1": F.lit(report.f1),
        }
    )


def boosting_round_curve(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = PRODUCTION_CONFIG
) -> DataFrame:
    """Return the holdout AUC after each boosting round, for tuning the number of trees."""
    return _select_auc_curve(
        training.compute_learning_curve(
            Workspace(spark, data_dir).lakehouse_with_gold(), boosting
        )
    )


def next_week_round_curve(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = PRODUCTION_CONFIG
) -> DataFrame:
    """Return the holdout AUC per boosting round for next-period spikes, a target that no feature leaks."""
    return _select_auc_curve(
        training.compute_learning_curve(
            Workspace(spark, data_dir).lakehouse_with_gold(), boosting, horizon=1
        )
    )


def _select_auc_curve(curve: DataFrame) -> DataFrame:
    return curve.select(
        "trees",
        F.col("rows").alias("test_rows"),
        F.col("positives").alias("test_positives"),
        "auc",
    )


def storm_response_job(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = PRODUCTION_CONFIG
) -> DataFrame:
    """Run the storm response for the latest slot with a reported storm, and return each market's signal."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    triggered_slots = watch_slots(workspace.documents("feed_polls")).filter("triggered")
    latest_slot_epoch = triggered_slots.agg(
        F.unix_seconds(F.max("slot_start"))
    ).first()[0]
    slot_start = None
    report = StormResponseReport(triggered=False)
    if latest_slot_epoch is not None:
        slot_start = datetime.fromtimestamp(latest_slot_epoch, UTC)
        report = respond_to_storm(
            lake, workspace, slot_start, workspace.table("archive_lines"), boosting
        )
    return lake.signals.read_or_empty().select(
        *("region", "grade", "series", "period"),
        *("features.price_pct_change", "features.refinery_capacity_at_risk_pct"),
        *("probability", "threshold", "signal"),
        F.lit(slot_start).cast("timestamp").alias("slot_start"),
        F.lit(report.rows_used).cast("bigint").alias("rows_used"),
        F.lit(report.auc).cast("double").alias("auc"),
    )


def monthly_retrain_job(
    spark: SparkSession,
    data_dir: str,
    months: int = 2,
    boosting: BoostingConfig = PRODUCTION_CONFIG,
) -> DataFrame:
    """Replay the latest monthly retraining runs due by the last price ingestion, and return one row per run."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse()
    latest_epoch = (
        workspace.table("bronze_prices")
        .agg(F.unix_seconds(F.max("ingested_at")))
        .first()[0]
    )
    run_times = (
        []
        if latest_epoch is None
        else get_retraining_times(datetime.fromtimestamp(latest_epoch, UTC), months)
    )
    reports = [
        retrain(lake, run_at, workspace.table("archive_lines"), boosting)
        for run_at in run_times
    ]
    return create_local_df(spark, reports, _RETRAIN_REPORT_SCHEMA)


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    folds: int = splits.FOLDS,
    boosting: BoostingConfig = BACKTEST_CONFIG,
) -> DataFrame:
    """Return the AUC, precision and recall of the BUY signal for each expanding-window fold."""
    return training.backtest(
        Workspace(spark, data_dir).lakehouse_with_gold(), folds, boosting=boosting
    )


def next_week_backtest(
    spark: SparkSession,
    data_dir: str,
    folds: int = splits.FOLDS,
    boosting: BoostingConfig = BACKTEST_CONFIG,
) -> DataFrame:
    """Run the walk-forward backtest with next-period spikes as the target."""
    return training.backtest(
        Workspace(spark, data_dir).lakehouse_with_gold(),
        folds,
        horizon=1,
        boosting=boosting,
    )


def backtest_summary(
    spark: SparkSession,
    data_dir: str,
    folds: int = splits.FOLDS,
    boosting: BoostingConfig = BACKTEST_CONFIG,
) -> DataFrame:
    """Write the mean backtest metrics and return the latest record in the metrics table."""
    lake = Workspace(spark, data_dir).lakehouse_with_gold()
    training.record_backtest(
        lake, training.backtest(lake, folds, boosting=boosting), now()
    )
    return get_latest_record(lake.model_metrics.read()).drop("created_at")


def score_gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete gold row with the saved model and return the signals."""
    lake = Workspace(spark, data_dir).lakehouse_with_model()
    signals = with_signal(
        with_probability(
            filter_complete_rows(lake.gold_features.read()),
            lake.model.load(),
            stored=True,
        )
    )
    return signals.select(
        "series", "period", "label", "probability", "threshold", "signal"
    )


def write_latest_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the signal for the latest gold row; the result is empty if no model can be trained."""
    lake = Workspace(spark, data_dir).lakehouse_with_gold()
    with suppress(training.TooFewRowsError):
        training.train_model(lake)
    record_latest_signal(lake, now())
    return lake.signals.read_or_empty().select(
        "series", "period", "features.*", "threshold", "probability", "signal"
    )


def score_signal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid signal requests with the saved model and return the recorded signals."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lakehouse_with_model()
    process_signal_requests(
        lake, workspace.documents("signal_requests"), lake.model.load(), now()
    )
    return lake.signals.read().select(
        "request_id", "features.price_pct_change", "probability", "threshold", "signal"
    )
