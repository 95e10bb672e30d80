"""Data quality reports, including issues that cleaning and merging would otherwise mask."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.functions.times import DAY_SECONDS, HOUR_SECONDS, add_weeks
from surgecast.operators.cleaning import (
    ADVISORY_KEY,
    PRICE_KEY,
    has_storm_id,
    parse_advisory_times,
    get_valid_prices,
)
from surgecast.operators.exposure import with_week
from surgecast.operators.keyed import semi_join

ALLOWED_SIGNALS = ("BUY", "WAIT")
# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
SKETCH_BITS = 14


def _count_rule_violations(group_counts: DataFrame, **violations: Column) -> DataFrame:
    """Return one report row per rule, from pre-aggregated groups whose size is in ``rows``."""
    rows_checked = F.zeroifnull(F.sum("rows")).alias("rows_checked")
    rules = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            rows_checked,
            F.zeroifnull(F.sum(count)).alias("violations"),
        )
        for rule, count in violations.items()
    ]
    return group_counts.agg(F.array(*rules).alias("rules")).select(F.inline("rules"))


def build_integrity_report(
    bronze_storms: DataFrame,
    storm_history: DataFrame,
    bronze_prices: DataFrame,
    signal_log: DataFrame,
) -> DataFrame:
    """Count the rows that would violate each unique, not-null, foreign-key and check constraint of the serving tables."""
    rows = F.col("rows")
    row_count = F.count("*").alias("rows")
    storms = bronze_storms.groupBy("storm_id").agg(row_count)
    known_storms = storms.select("storm_id", F.lit(True).alias("is_known"))
    tracks = (
        storm_history.groupBy("storm_id")
        .agg(row_count)
        .join(known_storms, "storm_id", "left")
    )
    prices = bronze_prices.groupBy(*PRICE_KEY).agg(
        row_count, F.count("price_usd").alias("priced")
    )
    signals = signal_log.groupBy("signal").agg(row_count)
    reports = [
        _count_rule_violations(
            storms,
            storm_id_missing=F.when(has_storm_id(), 0).otherwise(rows),
            storm_id_repeated=F.when(has_storm_id(), rows - 1),
        ),
        _count_rule_violations(
            tracks, track_without_storm=F.when(F.isnull("is_known"), rows)
        ),
        _count_rule_violations(
            prices,
            price_missing=rows - F.col("priced"),
            price_key_repeated=F.when(F.isnotnull("period"), rows - 1),
        ),
        _count_rule_violations(
            signals,
            signal_not_allowed=F.when(
                F.col("signal").isin(*ALLOWED_SIGNALS), 0
            ).otherwise(rows),
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def reconcile_sources(live: DataFrame, history: DataFrame) -> DataFrame:
    """Count shared track points and their wind and position mismatches for each storm in both sources."""

    def prepare_source(points: DataFrame, source_name: str) -> DataFrame:
        values = F.struct(
            F.struct("lat", "lon").alias("place"),
            F.col("wind_speed_kt").cast("bigint").alias("wind"),
        )
        return points.filter("pub_date IS NOT NULL").select(
            *ADVISORY_KEY, values.alias(source_name)
        )

    def is_mismatch(field: str) -> Column:
        return is_shared & ~F.col(f"live.{field}").eqNullSafe(F.col(f"archive.{field}"))

    is_shared = F.isnotnull("live") & F.isnotnull("archive")
    return (
        prepare_source(live, "live")
        .join(prepare_source(history, "archive"), list(ADVISORY_KEY), "full")
        .groupBy("storm_id")
        .agg(
            F.count("live").alias("live_points"),
            F.count("archive").alias("archive_points"),
            F.count_if(is_shared).alias("shared_points"),
            F.count_if(is_mismatch("wind")).alias("wind_mismatches"),
            F.count_if(is_mismatch("place")).alias("position_mismatches"),
            F.max(F.abs(F.col("live.wind") - F.col("archive.wind"))).alias(
                "max_wind_gap_kt"
            ),
        )
        .filter("live_points > 0 AND archive_points > 0")
    )


def find_revised_prices(bronze_prices: DataFrame) -> DataFrame:
    """Find periods with multiple distinct prices, flagged ``stale`` if the first differs from the latest."""
    valid_prices = get_valid_prices(bronze_prices).filter("period IS NOT NULL")
    # Revisions are rare, so prefilter with a cheap min/max aggregation before the distinct counts.
    revised_keys = (
        valid_prices.groupBy(*PRICE_KEY)
        .agg((F.min("price_usd") < F.max("price_usd")).alias("varies"))
        .filter("varies")
    )
    polled_at = F.unix_micros("ingested_at")
    return (
        semi_join(valid_prices, revised_keys, PRICE_KEY)
        .groupBy(*PRICE_KEY)
        .agg(
            F.count_distinct("ingested_at").alias("polls"),
            F.count_distinct("price_usd").alias("versions"),
            F.max_by("price_usd", F.struct(-polled_at, "price_usd")).alias(
                "first_price_usd"
            ),
            F.max_by("price_usd", F.struct(polled_at, "price_usd")).alias(
                "latest_price_usd"
            ),
        )
        .withColumn("stale", F.col("first_price_usd") != F.col("latest_price_usd"))
    )


def find_series_gaps(prices: DataFrame) -> DataFrame:
    """Find consecutive prices in a series with at least one whole week missing between them."""
    # A cleaned series has at most one row per day, which bounds the window partition size.
    series_window = Window.partitionBy("series").orderBy("period")
    previous_period = F.lag("period").over(series_window)
    days_apart = F.datediff(F.trunc("period", "week"), F.trunc(previous_period, "week"))
    intervals = prices.filter("period IS NOT NULL").select(
        "series",
        previous_period.alias("period_before"),
        F.col("period").alias("period_after"),
        (days_apart / 7 - 1).cast("int").alias("missing_weeks"),
        (F.col("price_usd") / F.lag("price_usd").over(series_window)).alias(
            "price_ratio"
        ),
    )
    return intervals.filter("missing_weeks > 0")


def summarise_weekly_ingestion(bronze_storms: DataFrame) -> DataFrame:
    """Return weekly raw row counts and approximate distinct counts of storms and advisories.

    Uses fixed-size HyperLogLog sketches instead of deduplicating, so only a few kilobytes per week are shuffled.
    """

    def approx_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        )

    return (
        with_week(parse_advisory_times(bronze_storms))
        .groupBy("week")
        .agg(
            F.count("*").alias("raw_rows"),
            approx_distinct("storm_id").alias("approx_storms"),
            approx_distinct(*ADVISORY_KEY).alias("approx_advisories"),
        )
    )


def compute_arrival_delays(bronze_storms: DataFrame) -> DataFrame:
    """Compute the delay from advisory publication to first ingestion, by publication week.

    Advisories that arrive after their week has ended change features that a signal may already have used.
    """
    first_seen = (
        parse_advisory_times(bronze_storms)
        .groupBy(*ADVISORY_KEY)
        .agg(F.min("ingested_at").alias("seen_at"))
    )
    delay = F.unix_seconds("seen_at") - F.unix_seconds("pub_date")
    return (
        with_week(first_seen)
        .groupBy("week")
        .agg(
            F.count("*").alias("advisories"),
            F.count_if(delay > DAY_SECONDS).alias("over_a_day_late"),
            F.count_if(F.col("seen_at") >= add_weeks(F.col("week"), 1)).alias(
                "after_week_end"
            ),
            (F.avg(delay) / HOUR_SECONDS).alias("mean_delay_hours"),
            (F.max(delay) / HOUR_SECONDS).alias("max_delay_hours"),
        )
    )
