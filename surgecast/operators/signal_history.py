"""Evaluation of logged signals against subsequent price movements."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from surgecast.functions.times import (
    add_weeks,
    to_utc_date,
    date_to_week_start,
    week_of_instant,
)
from surgecast.operators.ordered import Ordering, with_lookback


def _is_valid_probability() -> Column:
    return F.col("probability").between(0, 1)


def label_signals(signal_log: DataFrame, trends: DataFrame) -> DataFrame:
    """Join each signal to its series' ``label`` for the following week and add ``quarter_start``.

    Signals with no known outcome, or with a null or out-of-range probability, are dropped.
    """
    created_at = F.col("created_at")
    outcomes = trends.groupBy("series", "week").agg(F.max("label").alias("label"))
    signals = signal_log.filter(_is_valid_probability()).select(
        "series",
        add_weeks(week_of_instant(created_at), 1).alias("week"),
        F.trunc(to_utc_date(created_at), "quarter").alias("quarter_start"),
        "probability",
    )
    return signals.join(outcomes, ["series", "week"])


def compute_price_moves_after_signals(
    signal_log: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute the mean price in the signal week and the following week, by month and signal type."""
    weekly_prices = (
        prices.filter("period IS NOT NULL")
        .groupBy("series", date_to_week_start(F.col("period")).alias("week"))
        .agg(F.max_by("price_usd", "period").alias("price_now"))
    )
    # Each series has one row per week, which bounds the window partition size.
    series_window = Window.partitionBy("series").orderBy("week")
    has_next_week = F.lead("week").over(series_window) == add_weeks(F.col("week"), 1)
    price_moves = weekly_prices.withColumn(
        "price_next", F.when(has_next_week, F.lead("price_now").over(series_window))
    )

    created_at = F.col("created_at")
    month_start = F.trunc(to_utc_date(created_at), "month").alias("month_start")
    signal_counts = signal_log.groupBy(
        "series", week_of_instant(created_at).alias("week"), month_start, "signal"
    ).count()

    def weighted_sum(value: Column) -> Column:
        return F.sum(value * F.col("count"))

    return (
        signal_counts.join(
            price_moves.filter("price_next IS NOT NULL"), ["series", "week"]
        )
        .groupBy("month_start", "signal")
        .agg(
            F.sum("count").alias("signals"),
            weighted_sum((F.col("price_next") > F.col("price_now")).cast("int")).alias(
                "rises"
            ),
            (weighted_sum(F.col("price_now")) / F.sum("count")).alias(
                "mean_price_now_usd"
            ),
            (weighted_sum(F.col("price_next")) / F.sum("count")).alias(
                "mean_price_next_usd"
            ),
        )
    )


def find_buy_transitions(signal_log: DataFrame) -> DataFrame:
    """Return the first signal of each run of consecutive BUY signals per series, with its confidence in percent."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"was_buy": F.lag("is_buy", default=False).over(window)}

    order = ["created_at", "signal_id"]
    signals = signal_log.select(
        "series", *order, "probability", (F.col("signal") == "BUY").alias("is_buy")
    )
    confidence = F.when(
        _is_valid_probability(), F.floor(F.col("probability") * 100 + 0.5)
    ).cast("int")
    return (
        with_lookback(signals, Ordering(["series"], order), 1, build_lag_columns)
        .filter("is_buy AND NOT was_buy")
        .select("signal_id", "series", "created_at", confidence.alias("confidence_pct"))
    )
