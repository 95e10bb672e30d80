"""Silver to gold: price trends, weekly storm activity, and the feature table that joins them."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surgecast.functions.times import date_to_week_start
from surgecast.operators.exposure import (
    RISK_SHARE_COLUMN,
    compute_capacity_at_risk,
    with_week,
)
from surgecast.operators.keyed import deduplicate_by_key
from surgecast.operators.ordered import Ordering, with_lookback
from surgecast.operators.proximity import RISK_RADIUS_KM
from surgecast.schemas import FEATURES, GOLD_FEATURES

# A spike is an increase of more than this fraction of the previous price.
SPIKE_THRESHOLD = 0.03
MOVING_AVERAGE_ROWS = 7

# Prices form one sequence per market, even when a new series replaces an old one.
MARKET_KEY = ("region", "grade")
TREND_COLUMNS = (
    "series",
    "period",
    "week",
    *MARKET_KEY,
    "price_usd",
    "price_7d_avg",
    "price_pct_change",
    "label",
)
STORM_COLUMNS = (
    "max_wind_kt",
    "active_storm_count",
    "storm_centroid_lat",
    "storm_centroid_lon",
    RISK_SHARE_COLUMN,
)


def _relative_change(price: Column, previous_price: Column) -> Column:
    return F.try_divide(price - previous_price, previous_price)


def _spike_label(change_col: str) -> Column:
    return (F.col(change_col) > SPIKE_THRESHOLD).cast("int")


def price_trends(prices: DataFrame, *, stored: bool = False) -> DataFrame:
    """Return each price with its week, moving average, change from the previous price and spike label.

    Despite its name, ``price_7d_avg`` spans seven weekly prices, not seven days; missing weeks are not filled.
    Prices are range-partitioned, so a market with many series is spread across tasks.
    If prices come from a ``stored`` table, only skewed markets are split.
    """

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "price_7d_avg": F.avg("price_usd").over(
                window.rowsBetween(1 - MOVING_AVERAGE_ROWS, 0)
            ),
            "previous": F.lag("price_usd").over(window),
        }

    trend_inputs = prices.select("series", "period", *MARKET_KEY, "price_usd")
    return (
        with_lookback(
            trend_inputs,
            Ordering(MARKET_KEY, ["period", "series"]),
            MOVING_AVERAGE_ROWS - 1,
            build_trend_columns,
            stored=stored,
        )
        .withColumn(
            "price_pct_change", _relative_change(F.col("price_usd"), F.col("previous"))
        )
        .withColumns(
            {
                "week": date_to_week_start(F.col("period")),
                "label": F.zeroifnull(_spike_label("price_pct_change")),
            }
        )
        .select(*TREND_COLUMNS)
    )


def with_future_label(
    prices: DataFrame, horizon: int = 1, *, stored: bool = False
) -> DataFrame:
    """Return each dated price with the period, change and label of the price ``horizon`` rows ahead.

    All three are null if the market has no such price yet, so unknown outcomes are not labelled as non-spikes.
    Prices from a ``stored`` table need only one shuffle, except in skewed markets.
    """
    if horizon < 1:
        raise ValueError(f"the horizon must be at least 1, got {horizon}")

    def build_future_columns(window: WindowSpec) -> dict[str, Column]:
        target_price, price_before_target = (
            F.lag("price_usd", offset).over(window) for offset in (horizon, horizon - 1)
        )
        return {
            "next_period": F.lag("period", horizon).over(window),
            "next_pct_change": _relative_change(target_price, price_before_target),
        }

    descending_order = [F.desc("period"), F.desc("series")]
    dated_prices = prices.filter("period IS NOT NULL")
    prices_with_future = with_lookback(
        dated_prices,
        Ordering(MARKET_KEY, descending_order),
        horizon,
        build_future_columns,
        stored=stored,
    )
    return prices_with_future.withColumn("next_label", _spike_label("next_pct_change"))


def aggregate_weekly_activity(points: DataFrame) -> DataFrame:
    """Return position count, storm count, peak wind and centroid for each week with a storm position."""
    return (
        with_week(points)
        .groupBy("week")
        .agg(
            F.count("*").alias("advisories"),
            F.max("wind_speed_kt").alias("max_wind_kt"),
            F.count_distinct("storm_id").alias("active_storm_count"),
            F.avg("lat").alias("storm_centroid_lat"),
            F.avg("lon").alias("storm_centroid_lon"),
        )
    )


def build_weekly_storm_features(
    points: DataFrame, refineries: DataFrame | None, radius_km: float = RISK_RADIUS_KM
) -> DataFrame:
    """Build the five storm features for each week with a storm position. Capacity at risk is 0 without refineries."""
    weekly_features = aggregate_weekly_activity(points)
    if refineries is None:
        weekly_features = weekly_features.withColumn(RISK_SHARE_COLUMN, F.lit(0.0))
    else:
        capacity_at_risk = compute_capacity_at_risk(points, refineries, radius_km)
        weekly_features = weekly_features.join(capacity_at_risk, "week", "left").fillna(
            0.0, [RISK_SHARE_COLUMN]
        )
    return weekly_features.select("week", *STORM_COLUMNS)


def join_storm_features(trends: DataFrame, weekly_features: DataFrame) -> DataFrame:
    """Left-join storm features onto price trends by week, filling missing storm features with 0."""
    # Safe to broadcast: one narrow row per week, and four-digit years cap that at 522,000 rows.
    joined = trends.join(F.broadcast(weekly_features), "week", "left")
    return joined.fillna(0, list(STORM_COLUMNS)).select(
        StructType.fromDDL(GOLD_FEATURES).names
    )


def _cast_features() -> list[Column]:
    return [F.col(name).cast("double") for name in FEATURES]


def filter_complete_rows(gold: DataFrame) -> DataFrame:
    """Return gold rows that have a period, a label and all seven features, with features cast to double."""
    features = gold.select(
        "series", "period", "week", *MARKET_KEY, *_cast_features(), "label"
    )
    return features.dropna(subset=["period", *FEATURES, "label"])


def get_latest_features(gold: DataFrame) -> DataFrame:
    """Return the latest feature row for each market, even if its price change is null."""
    dated_features = gold.filter("period IS NOT NULL").select(
        *MARKET_KEY, "series", "period", "week", *_cast_features()
    )
    return deduplicate_by_key(dated_features, MARKET_KEY, ["period", "series"])
