"""Parse weekly fuel prices from the price service's JSON responses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.functions.text import is_blank, to_number
from surgecast.sources.json_documents import parse_json_body

# Number of weeks requested by a routine poll and by a backfill.
ROUTINE_POLL_WEEKS = 104
BACKFILL_WEEKS = 1600

# Values arrive as numbers or strings, so they are read as strings and converted afterwards.
RESPONSE_SCHEMA = (
    "struct<response: struct<data: array<struct<period: string, value: string>>>>"
)
_ENTRIES_PATH = "document.response.data"


def response_prices(responses: DataFrame, series: DataFrame) -> DataFrame:
    """Return one bronze row per entry with a non-null value, enriched with its series' region and grade.

    Invalid responses and unknown series yield no rows. Non-numeric values yield a null price.
    Responses are parsed before the join with ``series``, so their bodies are never shuffled.
    """
    parsed = (
        parse_json_body(responses, RESPONSE_SCHEMA)
        .withColumn("entries", F.col(_ENTRIES_PATH))
        .drop("body", "document")
    )
    return (
        parsed.join(series, "series")
        .select("*", F.inline("entries"))
        .filter("value IS NOT NULL")
        .select(
            "response_id",
            "period",
            "series",
            "region",
            "grade",
            to_number(F.col("value")).alias("price_usd"),
            "source_url",
            F.col("fetched_at").alias("ingested_at"),
        )
    )


def find_invalid_responses(responses: DataFrame, series: DataFrame) -> DataFrame:
    """Return the responses that cannot be ingested, with a rejection ``reason``."""
    polled_series = series.select("series", F.lit(True).alias("is_polled"))
    reason = (
        F.when(is_blank(F.col("body")), "empty")
        .when(~F.col("is_json"), "malformed")
        .when(F.col(_ENTRIES_PATH).isNull(), "no_payload")
        .when(F.col("is_polled").isNull(), "unknown_series")
    )
    return (
        parse_json_body(
            responses.join(polled_series, "series", "left"), RESPONSE_SCHEMA
        )
        .select(*responses.columns, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def build_poll_plan(
    series: DataFrame, prices: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the number of weeks to request for each series in the next poll.

    A series needs a backfill if it has no dated price, or if its latest price predates the routine poll
    window, which would leave a permanent gap. ``as_of`` defaults to the latest period across all series.
    """
    latest_periods = prices.groupBy("series").agg(
        F.max("period").alias("latest_period")
    )
    reference_date = (
        latest_periods.agg(F.max("latest_period")).scalar()
        if as_of is None
        else F.lit(as_of)
    )
    days_behind = F.datediff(
        F.trunc(reference_date, "week"), F.trunc("latest_period", "week")
    )
    is_within_poll_window = F.col("weeks_behind") <= ROUTINE_POLL_WEEKS
    return (
        series.join(latest_periods, "series", "left")
        .withColumn("weeks_behind", (days_behind / 7).cast("int"))
        .withColumn(
            "weeks_to_ask",
            F.when(is_within_poll_window, ROUTINE_POLL_WEEKS).otherwise(BACKFILL_WEEKS),
        )
    )
