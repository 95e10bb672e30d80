"""Generate BUY and WAIT signals with the saved model."""

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surgecast.lake.folders import staged
from surgecast.lake.lakehouse import Lakehouse, run_batch_name
from surgecast.model.classifier import with_probability, with_signal
from surgecast.operators.features import (
    MARKET_KEY,
    filter_complete_rows,
    get_latest_features,
)
from surgecast.schemas import FEATURES, SIGNALS
from surgecast.sources.signal_requests import validate_requests

logger = logging.getLogger(__name__)


def build_signal_records(
    df: DataFrame, model: PipelineModel, created_at: datetime
) -> DataFrame:
    """Score ``df`` and return signal table records, each referencing its source price or request."""
    signals = with_signal(with_probability(df, model))
    records = signals.withColumns(
        {"features": F.struct(*FEATURES), "created_at": F.lit(created_at)}
    )
    return records.to(StructType.fromDDL(SIGNALS))


def record_latest_signal(lake: Lakehouse, run_at: datetime) -> int:
    """Score the latest complete gold row and record its signal, once per ``run_at``.

    Returns the number of signals: 0 if there is no complete row or no model, otherwise 1.
    """
    gold_df = lake.gold_features.read_if_present()
    model = None if gold_df is None else lake.model.load_if_present()
    if model is None:
        logger.info("no signal is issued before gold is built and a model is trained")
        return 0
    latest_df = (
        filter_complete_rows(gold_df)
        .orderBy(F.desc("period"), *MARKET_KEY, "series")
        .limit(1)
    )
    return lake.signals.append(
        build_signal_records(latest_df, model, run_at),
        f"latest-{run_batch_name(run_at)}",
    )


def record_market_signals(lake: Lakehouse, run_at: datetime) -> int:
    """Record the saved model's signal for each market's latest price, once per ``run_at``. Returns the signal count.

    A market with no previous price is skipped because it has no price change to score.
    """
    latest_df = get_latest_features(lake.gold_features.read()).dropna(
        subset=list(FEATURES)
    )
    return lake.signals.append(
        build_signal_records(latest_df, lake.model.load(), run_at),
        f"markets-{run_batch_name(run_at)}",
    )


def process_signal_requests(
    lake: Lakehouse, requests: DataFrame, model: PipelineModel, run_at: datetime
) -> dict[str, int]:
    """Record a signal for each valid request and store the rest as rejected. Returns inserted row counts by table.

    Requests already processed in this or an earlier run are skipped.
    """
    with staged(validate_requests(requests), "requests") as validated_df:
        signals = build_signal_records(validated_df.filter("valid"), model, run_at)
        return {
            "rejected_requests": lake.rejected_requests.insert_missing(
                validated_df.filter("NOT valid"), ["request_id"]
            ),
            "signals": lake.signals.insert_missing(signals, ["request_id"]),
        }
