"""Effects of storms near refineries on prices and model features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgecast.functions.times import WEEK_SECONDS, add_weeks, date_to_week_start
from surgecast.operators.exposure import RISK_SHARE_COLUMN, with_week
from surgecast.operators.features import MARKET_KEY
from surgecast.operators.proximity import (
    RISK_RADIUS_KM,
    join_within_great_circle_radius,
)
from surgecast.schemas import FEATURES

HIGH_RISK_SHARE = 0.25
# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def compute_spike_rates(model_rows: DataFrame) -> DataFrame:
    """Compute the price spike rate per grade for calm weeks, storm weeks and weeks with capacity at risk."""
    exposure = (
        F.when(F.col("active_storm_count") == 0, "calm")
        .when(F.col(RISK_SHARE_COLUMN) == 0, "storm_only")
        .when(F.col(RISK_SHARE_COLUMN) < HIGH_RISK_SHARE, "low_risk")
        .otherwise("high_risk")
    )
    return model_rows.groupBy("grade", exposure.alias("exposure")).agg(
        F.count("*").alias("price_rows"),
        F.count_distinct("week").alias("weeks"),
        F.sum("label").alias("spikes"),
        F.avg("label").alias("spike_rate"),
        F.max("price_pct_change").alias("max_pct_change"),
    )


def compute_price_impact(
    points: DataFrame,
    refineries: DataFrame,
    prices: DataFrame,
    weeks: int = 4,
    radius_km: float = RISK_RADIUS_KM,
) -> DataFrame:
    """Compute the ratio of peak price to baseline price for each storm and grade.

    ``hit_week`` is the first week the storm came within ``radius_km`` of a refinery. The baseline is
    the previous week's price, and the peak is taken over ``weeks`` weeks starting at ``hit_week``.
    Ratios do not depend on the storm, so they are pre-aggregated by week to avoid joining storms to
    individual price rows.
    """
    pairs = join_within_great_circle_radius(with_week(points), refineries, radius_km)
    hit_weeks = pairs.groupBy("storm_id").agg(F.min("week").alias("hit_week"))

    weekly_prices = (
        prices.filter("period IS NOT NULL")
        .groupBy(*MARKET_KEY, date_to_week_start(F.col("period")).alias("week"))
        .agg(F.max("price_usd").alias("price"))
    )
    # Each market has one row per week, which bounds the window partition size.
    lookahead_window = (
        Window.partitionBy(*MARKET_KEY)
        .orderBy(F.unix_seconds("week"))
        .rangeBetween(1, weeks * WEEK_SECONDS)
    )
    peak_ratios = (
        weekly_prices.withColumn(
            "ratio", F.max("price").over(lookahead_window) / F.col("price")
        )
        .filter("ratio IS NOT NULL")
        .groupBy("grade", add_weeks(F.col("week"), 1).alias("hit_week"))
        .agg(
            F.count("*").alias("regions"),
            F.avg("ratio").alias("mean_peak_ratio"),
            F.max("ratio").alias("max_peak_ratio"),
        )
    )
    return hit_weeks.join(peak_ratios, "hit_week").select(
        "storm_id", *peak_ratios.columns
    )


def compute_feature_quantiles(
    model_rows: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles of every feature for spike and non-spike rows in a single pass."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = model_rows.groupBy("label").agg(
        F.count("*").alias("n_rows"),
        *(
            F.percentile_approx(name, fractions, QUANTILE_ACCURACY).alias(name)
            for name in FEATURES
        ),
    )
    percentile_values = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "values")
    ).alias("pct", "approx_value")
    return (
        quantiles.unpivot(["label", "n_rows"], list(FEATURES), "feature", "values")
        .select("*", percentile_values)
        .select("label", "feature", "pct", "n_rows", "approx_value")
    )
