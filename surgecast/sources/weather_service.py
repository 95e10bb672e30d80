"""Parse current city weather from the weather service's JSON responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.functions.text import to_number
from surgecast.functions.times import parse_local_minute
from surgecast.sources.json_documents import parse_json_body

SUN_TIME_ZONE = "America/New_York"
# Read fields as strings to distinguish values of the wrong type from missing or null ones.
RESPONSE_SCHEMA = (
    "struct<current: struct<weather_code: string, is_day: string, temperature_2m: string>, "
    "daily: struct<sunrise: array<string>, sunset: array<string>>>"
)


def parse_weather_observations(
    polls: DataFrame, time_zone: str = SUN_TIME_ZONE
) -> DataFrame:
    """Return one typed row per observation whose body is a JSON object, defaulting to clear sky and daytime.

    Defaults apply only to missing or null fields. An invalid code or temperature becomes null, and any
    ``is_day`` other than 1 means night.
    """
    current = F.col("document.current")
    weather_code = to_number(F.coalesce(current.weather_code, F.lit("0")))
    return (
        parse_json_body(polls, RESPONSE_SCHEMA)
        .filter("document IS NOT NULL")
        .select(
            "observation_id",
            "city",
            "fetched_at",
            F.when(weather_code % 1 == 0, weather_code.try_cast("int")).alias(
                "weather_code"
            ),
            (current.is_day.isNull() | to_number(current.is_day).eqNullSafe(1)).alias(
                "is_day"
            ),
            to_number(current.temperature_2m).alias("temp_c"),
            parse_local_minute(F.get("document.daily.sunrise", 0), time_zone).alias(
                "sunrise"
            ),
            parse_local_minute(F.get("document.daily.sunset", 0), time_zone).alias(
                "sunset"
            ),
        )
        .dropDuplicates(["observation_id"])
    )
