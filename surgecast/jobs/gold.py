"""Build gold from silver, as a full rebuild or an incremental refresh."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.functions.times import date_to_week_start
from surgecast.jobs.silver import with_processed_at
from surgecast.lake.folders import materialize, staged
from surgecast.lake.lakehouse import Lakehouse, run_batch_name
from surgecast.lake.layout import collect_years_for_weeks
from surgecast.lake.task_size import estimate_input_splits, small_tasks
from surgecast.operators import cleaning
from surgecast.operators.exposure import with_week
from surgecast.operators.features import (
    MOVING_AVERAGE_ROWS,
    MARKET_KEY,
    STORM_COLUMNS,
    TREND_COLUMNS,
    join_storm_features,
    price_trends,
    build_weekly_storm_features,
)
from surgecast.operators.keyed import deduplicate_by_key, semi_join, anti_join
from surgecast.session import run_concurrently

logger = logging.getLogger(__name__)

# A refresh reports a row as changed when any of these columns differs.
CHANGE_TRACKED_COLUMNS = ("price_usd", "max_wind_kt", "active_storm_count", "label")

# Sentinel that sorts prices with a null period before all others.
_NULL_EPOCH_DAY = -(2**31)
# Maximum number of series or market keys to broadcast; larger key sets use a shuffle join.
_BROADCAST_KEYS = 1_500_000


@dataclass(frozen=True)
class GoldReport:
    """Row count of a gold build and the optional silver tables that were missing."""

    rows_written: int
    absent_inputs: tuple[str, ...]


def _period_epoch_day() -> Column:
    return F.coalesce(F.unix_date("period"), F.lit(_NULL_EPOCH_DAY))


class _RecomputeRanges:
    """One open-ended date range per series or market, starting at its earliest period in the given prices."""

    def __init__(self, prices: DataFrame, keys: Sequence[str]):
        starts_df = materialize(
            prices.groupBy(*keys).agg(F.min(_period_epoch_day()).alias("first_day")),
            "tails",
        )
        self._starts = (
            F.broadcast(starts_df)
            if starts_df.count() <= _BROADCAST_KEYS
            else starts_df
        )
        self._keys = list(keys)

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add ``in_tail``: whether the row is in its key's recompute range, or null if the key has no range."""
        return rows.join(self._starts, self._keys, "left").select(
            *rows.columns, (_period_epoch_day() >= F.col("first_day")).alias("in_tail")
        )

    def within(self, rows: DataFrame) -> DataFrame:
        """Return the rows inside a recompute range."""
        return self.marked(rows).filter("in_tail").drop("in_tail")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows outside the recompute ranges, including those whose key has no range."""
        return self.marked(rows).filter("in_tail IS NOT TRUE").drop("in_tail")

    def just_before(self, rows: DataFrame, count: int) -> DataFrame:
        """Return the last ``count`` rows before each recompute range."""
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("period"), F.desc("series"))
        )
        preceding_df = self.marked(rows).filter("NOT in_tail").drop("in_tail")
        return (
            preceding_df.withColumn("place", row_number)
            .filter(F.col("place") <= count)
            .drop("place")
        )


def _load_storm_points(lake: Lakehouse) -> DataFrame:
    live_df = lake.silver_storms.read().drop(*cleaning.ADVISORY_TEXTS)
    return cleaning.merge_storm_points(
        live_df, lake.silver_storm_history.read_if_present()
    )


def build_gold(lake: Lakehouse) -> GoldReport:
    """Fully rebuild gold from silver. The storm history and refinery tables are optional."""
    optional_tables = {
        "silver_storm_history": lake.silver_storm_history,
        "silver_refineries": lake.silver_refineries,
    }
    missing_tables = tuple(
        name for name, table in optional_tables.items() if not table.exists()
    )
    if missing_tables:
        logger.warning("building gold without %s", " and ".join(missing_tables))
    storm_features_df = build_weekly_storm_features(
        _load_storm_points(lake), lake.silver_refineries.read_if_present()
    )
    gold_df = join_storm_features(
        price_trends(lake.silver_prices.read(), stored=True), storm_features_df
    )
    # Partitions are already balanced after computing trends, and gold rows are too wide to justify another shuffle.
    return GoldReport(
        lake.gold_features.replace(gold_df, rebalance=False), missing_tables
    )


def refresh_gold(
    lake: Lakehouse, advisories: DataFrame, prices: DataFrame, run_at: datetime
) -> DataFrame:
    """Propagate incoming bronze rows to gold and return the inserted and updated gold rows.

    Trends are recomputed only from each market's earliest incoming price onward, and storm features only for weeks
    that received an advisory or are new to gold. Only the affected year partitions are rewritten. The recompute scope
    depends only on the incoming rows, so a run interrupted at any point can be retried with the same ``run_at``.
    """
    old_df = lake.gold_features.read()
    steps = {
        "weeks": lambda: _ingest_advisory_batch(
            lake, advisories, run_batch_name(run_at)
        ),
        "prices": lambda: _ingest_price_batch(lake, prices, run_batch_name(run_at)),
    }
    with small_tasks(
        lake.spark, estimate_input_splits(lake.silver_prices.read_or_empty())
    ):
        advisory_weeks_df, (series_ranges, new_prices_df) = run_concurrently(
            lake.spark, steps
        ).values()
        return _merge_into_gold(
            lake, old_df, advisory_weeks_df, series_ranges, new_prices_df
        )


def _merge_into_gold(
    lake: Lakehouse,
    old_df: DataFrame,
    advisory_weeks_df: DataFrame,
    series: _RecomputeRanges,
    new_prices_df: DataFrame,
) -> DataFrame:
    # A revision can move a price to another market, in which case both markets must be recomputed.
    affected_df = series.within(old_df)
    market_ranges = _RecomputeRanges(
        new_prices_df.select(*MARKET_KEY, "period").union(
            affected_df.select(*MARKET_KEY, "period")
        ),
        MARKET_KEY,
    )
    new_trends_df = _compute_trends_in_ranges(market_ranges, lake.silver_prices.read())
    price_weeks_df = _distinct_price_weeks(new_prices_df)
    years = collect_years_for_weeks(advisory_weeks_df.union(price_weeks_df))
    # A price also affects the trends of subsequent periods, which can fall in any later year.
    other_year_dfs = (
        lake.gold_features.layout.outside(df, years)
        for df in (market_ranges.within(old_df), new_trends_df)
    )
    years = sorted(
        {
            *years,
            *collect_years_for_weeks(
                _distinct_price_weeks(_diff_trends(*other_year_dfs))
            ),
        }
    )

    existing_df = lake.gold_features.read_years(years)
    trends_df = (
        market_ranges.outside(existing_df)
        .select(*TREND_COLUMNS)
        .unionByName(new_trends_df)
    )
    old_storm_features_df = existing_df.select("week", *STORM_COLUMNS).dropDuplicates(
        ["week"]
    )
    stale_weeks_df = materialize(
        advisory_weeks_df.union(
            anti_join(price_weeks_df, old_storm_features_df, ["week"])
        ),
        "weeks",
    )
    storm_points_df = semi_join(
        with_week(_load_storm_points(lake)), stale_weeks_df, ["week"]
    )
    new_storm_features_df = build_weekly_storm_features(
        storm_points_df, lake.silver_refineries.read_if_present()
    )
    storm_features_df = anti_join(
        old_storm_features_df, stale_weeks_df, ["week"]
    ).unionByName(new_storm_features_df)

    def filter_recomputed(gold_df: DataFrame) -> DataFrame:
        flagged_df = market_ranges.marked(gold_df).join(
            stale_weeks_df.distinct().withColumn("is_stale", F.lit(True)),
            "week",
            "left",
        )
        return flagged_df.filter("in_tail OR is_stale")

    lake.gold_features.replace_years(
        join_storm_features(trends_df, storm_features_df), years, rebalance=False
    )
    return detect_gold_changes(
        filter_recomputed(existing_df),
        filter_recomputed(lake.gold_features.read_years(years)),
    )


def _compute_trends_in_ranges(
    market_ranges: _RecomputeRanges, silver_df: DataFrame
) -> DataFrame:
    """Compute trends for the recompute ranges, using only their prices and the moving-average lookback rows."""
    prices = silver_df.select(*cleaning.PRICE_KEY, *MARKET_KEY, "price_usd")
    with staged(
        market_ranges.within(prices).union(
            market_ranges.just_before(prices, MOVING_AVERAGE_ROWS - 1)
        ),
        "prices",
    ) as staged_df:
        return materialize(
            market_ranges.within(price_trends(staged_df, stored=True)), "trends"
        )


def _distinct_price_weeks(prices: DataFrame) -> DataFrame:
    return prices.select(date_to_week_start(F.col("period")).alias("week")).distinct()


def _diff_trends(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of the old and new trend rows."""
    return (
        old_df.select(*TREND_COLUMNS)
        .unionByName(new_df)
        .groupBy(*TREND_COLUMNS)
        .count()
        .filter("count = 1")
    )


def _ingest_advisory_batch(
    lake: Lakehouse, advisories: DataFrame, batch: str
) -> DataFrame:
    """Append advisories to bronze, upsert them into silver, and return their distinct weeks."""
    lake.bronze_storms.append(advisories, batch)
    batch_df = cleaning.parse_advisory_times(lake.bronze_storms.read_batch(batch))
    # Deduplication breaks ties on the raw text, which is only retained in bronze.
    candidates_df = semi_join(
        lake.bronze_storms.read(), batch_df.select("storm_id").distinct(), ["storm_id"]
    )
    lake.silver_storms.upsert(
        with_processed_at(cleaning.clean_storms(candidates_df)), cleaning.ADVISORY_KEY
    )
    return with_week(batch_df).select("week").distinct()


def _ingest_price_batch(
    lake: Lakehouse, prices: DataFrame, batch: str
) -> tuple[_RecomputeRanges, DataFrame]:
    """Append prices to bronze and upsert them into silver.

    Returns the per-series recompute ranges of the batch's valid prices, along with those prices.
    """
    lake.bronze_prices.append(prices, batch)
    valid_df = cleaning.get_valid_prices(lake.bronze_prices.read_batch(batch))
    series_ranges = _RecomputeRanges(valid_df, ["series"])
    layout = lake.silver_prices.layout
    years = layout.years_of(valid_df)
    silver_df = lake.silver_prices.read_years(years)
    candidates_df = series_ranges.within(silver_df).unionByName(
        with_processed_at(valid_df)
    )
    deduped_df = layout.dealt(
        deduplicate_by_key(candidates_df, cleaning.PRICE_KEY, cleaning.PRICE_PRECEDENCE)
    )
    lake.silver_prices.replace_years(
        deduped_df.unionByName(series_ranges.outside(silver_df)), years, rebalance=False
    )
    return series_ranges, valid_df


def detect_gold_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return rows of ``new_df`` that are missing from ``old_df`` or differ in a tracked column, with the old label."""
    tracked_values = F.struct(*CHANGE_TRACKED_COLUMNS)
    previous_df = old_df.select(
        F.col("series").alias("old_series"),
        F.col("period").alias("old_period"),
        tracked_values.alias("old"),
    )
    return (
        new_df.join(
            previous_df, F.expr("series = old_series AND period <=> old_period"), "left"
        )
        .filter(~tracked_values.eqNullSafe(F.col("old")))
        .select(
            *cleaning.PRICE_KEY,
            F.when(F.isnull("old"), "insert").otherwise("update").alias("change_type"),
            *CHANGE_TRACKED_COLUMNS,
            F.col("old.label").alias("old_label"),
        )
    )
