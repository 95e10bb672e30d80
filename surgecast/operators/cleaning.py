"""Bronze to silver: drop invalid rows, deduplicate by key, and parse values into typed columns.

Validation runs before deduplication, so a newer invalid record never replaces an older valid one.
The latest record is kept and ties are broken deterministically, so row order never affects the result.

Deduplication compares whole rows, so Spark cannot prune columns that only act as final tie-breakers.
Callers that do not need an advisory's ``ADVISORY_TEXTS`` or a price's ``source_url`` can drop them
first, which keeps the widest columns out of the shuffle without affecting any other value.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.functions.once import with_columns_no_pushdown
from surgecast.functions.text import parse_compass_degrees, to_int
from surgecast.functions.times import parse_compact_time, parse_day, parse_rss_time
from surgecast.lake.folders import materialize
from surgecast.operators.keyed import deduplicate_by_key, semi_join

ADVISORY_KEY = ("storm_id", "pub_date")
ADVISORY_TEXTS = ("storm_name", "status")
ADVISORY_COLUMNS = (
    *ADVISORY_KEY,
    *ADVISORY_TEXTS,
    "lat",
    "lon",
    "wind_speed_kt",
    "ingested_at",
)
ADVISORY_PRECEDENCE = (
    "ingested_at",
    "wind_speed_kt",
    "lat",
    "lon",
    "status",
    "storm_name",
)
ARCHIVE_PRECEDENCE = ("ingested_at", "file_name", "line_no")

PRICE_KEY = ("series", "period")
PRICE_COLUMNS = (
    *PRICE_KEY,
    "region",
    "grade",
    "price_usd",
    "source_url",
    "ingested_at",
)
PRICE_PRECEDENCE = ("ingested_at", "price_usd", "region", "grade")

REFINERY_PRECEDENCE = (
    "ingested_at",
    "capacity_bpd",
    "lat",
    "lon",
    "name",
    "state",
    "source",
)


def has_storm_id() -> Column:
    """Return the validity predicate for advisories: a non-empty storm ID."""
    return F.col("storm_id") != ""


def has_price() -> Column:
    """Return the validity predicate for prices: a positive, finite price."""
    return _is_positive_finite("price_usd")


def has_capacity() -> Column:
    """Return the validity predicate for refineries: a positive, finite capacity."""
    return _is_positive_finite("capacity_bpd")


def _is_positive_finite(col_name: str) -> Column:
    # Both comparisons can be pushed down to the Parquet reader; the second also excludes NaN.
    return (F.col(col_name) > 0) & (F.col(col_name) < float("inf"))


def _existing_columns(col_names: tuple[str, ...], df: DataFrame) -> list[str]:
    return [name for name in col_names if name in df.columns]


def parse_advisory_times(bronze: DataFrame) -> DataFrame:
    """Parse the timestamps of advisories with a storm ID, keeping duplicates and leaving measurements as strings."""
    parsed = with_columns_no_pushdown(
        bronze.filter(has_storm_id()), pub_date=parse_rss_time(F.col("pub_date"))
    )
    return parsed.select(_existing_columns(ADVISORY_COLUMNS, bronze))


def parse_measurements(advisories: DataFrame) -> DataFrame:
    """Parse coordinate and wind speed strings into signed degrees and knots."""
    return advisories.withColumns(
        {
            "lat": parse_compass_degrees(F.col("lat"), "S"),
            "lon": parse_compass_degrees(F.col("lon"), "W"),
            "wind_speed_kt": to_int(F.col("wind_speed_kt")),
        }
    )


def deduplicate_advisories(advisories: DataFrame) -> DataFrame:
    """Deduplicate advisories by storm and timestamp. Expects measurements to still be strings."""
    return deduplicate_by_key(
        advisories, ADVISORY_KEY, _existing_columns(ADVISORY_PRECEDENCE, advisories)
    )


def clean_storms(bronze: DataFrame) -> DataFrame:
    """Return one typed row per storm and advisory time, treating null timestamps as equal."""
    return parse_measurements(deduplicate_advisories(parse_advisory_times(bronze)))


def clean_storm_history(bronze: DataFrame) -> DataFrame:
    """Return one typed archive row per storm and observation time, keeping the latest release."""
    parsed = with_columns_no_pushdown(
        bronze, pub_date=parse_compact_time(F.col("pub_date"))
    )
    latest_records = deduplicate_by_key(parsed, ADVISORY_KEY, ARCHIVE_PRECEDENCE)
    return parse_measurements(
        latest_records.select(_existing_columns(ADVISORY_COLUMNS, bronze))
    )


def _parse_prices(bronze: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        bronze.filter(has_price()), period=parse_day(F.col("period"))
    )


def get_valid_prices(bronze: DataFrame) -> DataFrame:
    """Return all valid prices, including duplicates, with ``period`` as a date (null if unparseable)."""
    return _parse_prices(bronze).select(_existing_columns(PRICE_COLUMNS, bronze))


def clean_prices(bronze: DataFrame) -> DataFrame:
    """Return one valid price per series and period, treating null periods as equal."""
    return deduplicate_by_key(get_valid_prices(bronze), PRICE_KEY, PRICE_PRECEDENCE)


def clean_prices_since(
    bronze: DataFrame, start_date: date, **market_filters: str
) -> DataFrame:
    """Return cleaned prices from ``start_date`` onward, for series with a record matching ``market_filters``.

    Valid period strings sort chronologically, so the date filter is pushed down to the scan. A revision
    can move a price to another market, so deduplication covers a series' records from all markets.
    """
    recent_prices = bronze.filter(F.col("period") >= start_date.isoformat())
    if market_filters:
        market_prices = recent_prices
        for name, value in market_filters.items():
            market_prices = market_prices.filter(F.col(name) == value)
        recent_prices = semi_join(
            recent_prices,
            materialize(market_prices.select("series").distinct(), "series"),
            ["series"],
        )
    return clean_prices(recent_prices).filter("period IS NOT NULL")


def recent_period(bronze: DataFrame, rank: int = 1) -> date:
    """Return the earliest of the ``rank`` latest periods with a valid price, or ``date.max`` if there are none."""
    latest_periods = (
        _parse_prices(bronze)
        .select("period")
        .distinct()
        .orderBy(F.desc("period"))
        .limit(rank)
    )
    return latest_periods.agg(F.min("period")).first()[0] or date.max


def first_prices(bronze: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Return the earliest ingested valid price for each series and non-null period.

    Ties are broken by the integer ``tie_breakers`` ascending, then by price, region and grade descending.
    """
    priority = F.struct(
        *map(F.bitwise_not, [F.unix_micros("ingested_at"), *tie_breakers])
    )
    dated_prices = _parse_prices(bronze).filter("period IS NOT NULL")
    ranked = dated_prices.select(
        *PRICE_KEY, *PRICE_PRECEDENCE, priority.alias("earliness")
    )
    return deduplicate_by_key(ranked, PRICE_KEY, ["earliness", *PRICE_PRECEDENCE]).drop(
        "earliness"
    )


def clean_refineries(bronze: DataFrame) -> DataFrame:
    """Return the latest record with a valid capacity for each refinery, even if it has no coordinates."""
    return deduplicate_by_key(
        bronze.filter(has_capacity()), ["refinery_id"], REFINERY_PRECEDENCE
    )


def merge_storm_points(live: DataFrame, history: DataFrame | None) -> DataFrame:
    """Merge live advisories and archive observations, recording each row's source in ``origin``.

    If both contain the same storm and timestamp, the entire live row takes precedence.
    """
    columns = _existing_columns(ADVISORY_COLUMNS, live)
    points = live.select(*columns, F.lit(True).alias("is_live"))
    if history is not None:
        archived = history.select(*columns, F.lit(False).alias("is_live"))
        points = deduplicate_by_key(
            points.unionByName(archived), ADVISORY_KEY, ["is_live"]
        )
    return points.select(
        *columns, F.when(F.col("is_live"), "live").otherwise("archive").alias("origin")
    )
