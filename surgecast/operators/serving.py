"""Queries for the dashboard and its API. Each function accepts either silver or serving tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.operators.features import MARKET_KEY
from surgecast.operators.keyed import deduplicate_by_key
from surgecast.operators.ordered import Ordering, with_global_index, with_row_number
from surgecast.sources.price_service import ROUTINE_POLL_WEEKS

GRADES = ("regular", "midgrade", "premium")
MAX_HISTORY_DAYS = 730

_STORM_STATE_COLUMNS = (
    "storm_id",
    "storm_name",
    "status",
    "lat",
    "lon",
    "wind_speed_kt",
)


def build_storm_snapshot(storms: DataFrame) -> DataFrame:
    """Return each storm's most recently ingested advisory in the serving storm schema."""
    return as_storm_state(
        deduplicate_by_key(storms, ["storm_id"], ["ingested_at", "pub_date"])
    )


def as_storm_state(advisories: DataFrame) -> DataFrame:
    """Convert advisories to the serving storm schema. Storms are never marked inactive."""
    return advisories.select(
        *_STORM_STATE_COLUMNS,
        F.lit(True).alias("active"),
        F.col("ingested_at").alias("recorded_at"),
    )


def as_track_points(storms: DataFrame) -> DataFrame:
    """Convert advisories to the serving track schema, using the ingestion time as ``recorded_at``."""
    recorded_at = F.col("ingested_at").alias("recorded_at")
    return storms.select(
        "storm_id", "pub_date", "lat", "lon", "wind_speed_kt", recorded_at
    )


def get_active_storms_with_freshness(
    snapshot: DataFrame,
    as_of: datetime | None = None,
    within: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return the active storms, flagging those whose report is no older than ``within`` at ``as_of``.

    ``as_of`` defaults to the latest report time across all storms.
    """
    reference_time = (
        snapshot.agg(F.max("recorded_at")).scalar() if as_of is None else F.lit(as_of)
    )
    age = F.unix_micros(reference_time) - F.unix_micros("recorded_at")
    is_recent = age <= within // timedelta(microseconds=1)
    return snapshot.filter("active").select(
        *_STORM_STATE_COLUMNS, "recorded_at", is_recent.alias("reported_recently")
    )


def list_active_storms(snapshot: DataFrame) -> DataFrame:
    """Return the active storms, numbered by ``seq`` in ``storm_id`` order."""
    indexed = with_global_index(snapshot.filter("active"), ["storm_id"], "index")
    return indexed.select(
        (F.col("index") + 1).cast("int").alias("seq"),
        *_STORM_STATE_COLUMNS,
        "recorded_at",
    )


def get_ordered_tracks(track: DataFrame, storm_id: str | None = None) -> DataFrame:
    """Return each storm's track points numbered by ``seq`` in recording order, optionally filtered by ``storm_id``."""
    if storm_id is not None:
        track = track.filter(F.col("storm_id") == storm_id)
    order = Ordering(["storm_id"], ["recorded_at", F.asc_nulls_last("pub_date")])
    return with_row_number(track, order, "seq").select(
        "storm_id",
        F.col("seq").cast("int"),
        "recorded_at",
        "pub_date",
        "lat",
        "lon",
        "wind_speed_kt",
    )


def _filter_dated_prices(prices: DataFrame) -> DataFrame:
    return prices.filter("period IS NOT NULL")


def _resolve_as_of_date(prices: DataFrame, as_of: date | None) -> Column:
    return prices.agg(F.max("period")).scalar() if as_of is None else F.lit(as_of)


def _validate_history_days(days: int) -> int:
    if not 1 <= days <= MAX_HISTORY_DAYS:
        raise ValueError(f"days must be between 1 and {MAX_HISTORY_DAYS}, got {days}")
    return days


def get_history_start(as_of: date, days: int) -> date:
    """Return the date ``days`` days before ``as_of``, clamped to ``date.min``."""
    return date.fromordinal(max(as_of.toordinal() - _validate_history_days(days), 1))


def _filter_recent_prices(
    prices: DataFrame, days: int, as_of: date | None
) -> DataFrame:
    return prices.filter(
        F.col("period")
        >= F.date_sub(_resolve_as_of_date(prices, as_of), _validate_history_days(days))
    )


def get_all_market_histories(
    prices: DataFrame, days: int = MAX_HISTORY_DAYS, as_of: date | None = None
) -> DataFrame:
    """Return the result of :func:`get_market_history` for all markets in one DataFrame."""
    recent = (
        _filter_recent_prices(prices, days, as_of)
        .dropna(subset=list(MARKET_KEY))
        .select(*MARKET_KEY, "period", "series", "price_usd")
    )
    numbered = with_row_number(
        recent, Ordering(MARKET_KEY, ["period", "series"]), "seq"
    )
    return numbered.select(
        F.col("seq").cast("int"), "period", "price_usd", "grade", "region"
    )


def get_market_history(
    prices: DataFrame,
    region: str = "gulf-coast",
    grade: str = "regular",
    days: int = 90,
    as_of: date | None = None,
) -> DataFrame:
    """Return one market's prices from ``days`` days before ``as_of`` onwards.

    ``as_of`` defaults to the latest period across all markets.
    """
    recent = _filter_recent_prices(prices, days, as_of).filter(
        (F.col("region") == region) & (F.col("grade") == grade)
    )
    indexed = with_global_index(recent, ["period", "series"], "index")
    return indexed.select(
        (F.col("index") + 1).cast("int").alias("seq"),
        "period",
        "price_usd",
        "grade",
        "region",
    )


def get_latest_prices(prices: DataFrame, limit: int = 9) -> DataFrame:
    """Return the ``limit`` most recent prices, numbered by ``seq``."""
    order = [F.desc("period"), F.asc("series")]
    latest = _filter_dated_prices(prices).orderBy(*order).limit(limit)
    seq = F.row_number().over(Window.orderBy(*order))
    return latest.select(
        seq.alias("seq"), "period", "price_usd", "grade", "region", "series"
    )


def get_latest_price_per_market(
    prices: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each market's latest price and its lag in days behind ``as_of`` (default: the latest period overall)."""
    dated_prices = _filter_dated_prices(prices).select(
        *MARKET_KEY, "series", "period", "price_usd"
    )
    latest = deduplicate_by_key(dated_prices, MARKET_KEY, ["period", "series"])
    return latest.withColumn(
        "days_behind", F.datediff(_resolve_as_of_date(latest, as_of), "period")
    )


def get_latest_periods(
    prices: DataFrame, periods: int = ROUTINE_POLL_WEEKS
) -> DataFrame:
    """Return the ``periods`` most recent prices of each series, ranked by ``recency``."""
    # A cleaned series has at most one row per day, which bounds the window partition size.
    recency = F.row_number().over(
        Window.partitionBy("series").orderBy(F.desc("period"))
    )
    ranked = _filter_dated_prices(prices).select(
        "series", recency.alias("recency"), "period", "price_usd"
    )
    return ranked.filter(F.col("recency") <= periods)


def pivot_prices_by_grade(
    prices: DataFrame, days: int = MAX_HISTORY_DAYS, as_of: date | None = None
) -> DataFrame:
    """Pivot recent prices to one column per grade for each region and period; missing prices stay null."""
    grade_columns = [
        F.max(F.when(F.col("grade") == grade, F.col("price_usd"))).alias(grade)
        for grade in GRADES
    ]
    return (
        _filter_recent_prices(prices, days, as_of)
        .filter(F.col("grade").isin(*GRADES))
        .groupBy("region", "period")
        .agg(*grade_columns)
    )


def compute_dashboard_kpis(snapshot: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each region's latest regular-grade price with the overall active storm count and peak wind."""
    storm_stats = F.struct(
        F.count("*").alias("active_storms"),
        F.max(F.zeroifnull("wind_speed_kt")).alias("max_wind_kt"),
    )
    regular_price = F.when(
        F.expr("grade = 'regular' AND period IS NOT NULL"),
        F.struct("period", "series", "price_usd"),
    )
    return (
        prices.groupBy("region")
        .agg(F.max(regular_price).alias("regular"))
        .withColumn("storms", snapshot.filter("active").agg(storm_stats).scalar())
        .select(
            "region",
            "storms.*",
            F.col("regular.price_usd").alias("regular_price_usd"),
            F.col("regular.period").alias("regular_period"),
        )
    )


def get_latest_signal_per_series(signal_log: DataFrame, series: DataFrame) -> DataFrame:
    """Return the latest signal for each series, defaulting to WAIT for series without one."""
    signal_columns = [
        "signal_id",
        "signal",
        "probability",
        "threshold",
        "created_at",
        "features.max_wind_kt",
    ]
    # Add a null placeholder row per polled series; deduplication prefers any real signal over it.
    candidates = signal_log.select("series", *signal_columns).unionByName(
        series.select("series"), allowMissingColumns=True
    )
    latest = deduplicate_by_key(candidates, ["series"], ["created_at", "signal_id"])
    newest_id = latest.agg(
        F.max_by("signal_id", F.struct("created_at", "signal_id"))
    ).scalar()
    is_newest = F.coalesce(F.col("signal_id") == newest_id, F.lit(False))
    return _fill_signal_defaults(latest).withColumn("newest_overall", is_newest)


def get_latest_record(records: DataFrame) -> DataFrame:
    """Return the most recently created row of a log table, such as model metrics, or no rows if it is empty."""
    return records.orderBy(F.desc("created_at")).limit(1)


def get_latest_signal(signals: DataFrame) -> DataFrame:
    """Return exactly one row: the latest signal overall, or WAIT with probability 0 if there are none."""
    latest = signals.agg(
        F.max_by(F.struct("*"), F.struct("created_at", "probability")).alias("newest")
    )
    return _fill_signal_defaults(latest.select("newest.*"))


def _fill_signal_defaults(signals: DataFrame) -> DataFrame:
    defaults = {
        "signal": F.coalesce("signal", F.lit("WAIT")),
        "probability": F.zeroifnull("probability"),
    }
    return signals.withColumns(defaults)
