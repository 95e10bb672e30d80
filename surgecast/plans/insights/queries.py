"""Analyses of historical signal performance and the price impact of storms."""

from pyspark.sql import DataFrame, SparkSession

from surgecast.model.metrics import (
    compute_calibration,
    classification_metrics,
    sweep_thresholds,
)
from surgecast.operators import signal_history, storm_effects
from surgecast.plans.workspace import Workspace


def _load_labelled_signals(workspace: Workspace) -> DataFrame:
    return signal_history.label_signals(
        workspace.table("signal_log"), workspace.price_trends()
    )


def logged_signal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly classification metrics for logged probabilities against the following week's spikes."""
    metrics = classification_metrics(
        _load_labelled_signals(Workspace(spark, data_dir)), ["quarter_start"]
    )
    return metrics.withColumnRenamed("rows", "signals").drop("buys", "hits")


def signal_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall on past signals for BUY thresholds from 5% to 95%."""
    return sweep_thresholds(_load_labelled_signals(Workspace(spark, data_dir)))


def signal_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted probabilities of past signals with the observed spike rates."""
    return compute_calibration(_load_labelled_signals(Workspace(spark, data_dir)))


def buy_signal_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price movements in the week after BUY and WAIT signals, by month."""
    workspace = Workspace(spark, data_dir)
    return signal_history.compute_price_moves_after_signals(
        workspace.table("signal_log"), workspace.prices()
    )


def buy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each transition of a series' signal to BUY."""
    return signal_history.find_buy_transitions(
        Workspace(spark, data_dir).table("signal_log")
    )


def spike_rate_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spike rate per grade for calm weeks, storm weeks and weeks with refineries at risk."""
    return storm_effects.compute_spike_rates(Workspace(spark, data_dir).model_rows())


def storm_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak price ratio per grade in the four weeks from each storm's first approach to a refinery."""
    workspace = Workspace(spark, data_dir)
    return storm_effects.compute_price_impact(
        workspace.storm_points(), workspace.refineries(), workspace.prices()
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the seven features for spike and non-spike rows."""
    return storm_effects.compute_feature_quantiles(
        Workspace(spark, data_dir).model_rows()
    )
