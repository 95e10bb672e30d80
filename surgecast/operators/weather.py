"""Weather conditions formatted for display on the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.operators.keyed import deduplicate_by_key
from surgecast.operators.ordered import with_global_index

# Dawn and dusk last this long on either side of sunrise and sunset.
TWILIGHT_MINUTES = 40

# Display labels, keyed by weather category or, for a clear sky, by phase of day.
CATEGORY_LABELS = {
    "partly_cloudy": "Partly Cloudy",
    "cloudy": "Overcast",
    "rain": "Rain",
    "storm": "Thunderstorm",
}
CLEAR_SKY_LABELS = {
    "dawn": "Sunrise",
    "day": "Clear",
    "dusk": "Sunset",
    "night": "Clear Night",
}


def _weather_category(code: Column) -> Column:
    # WMO weather code ranges; the snow shower codes between rain and thunderstorms map to cloudy.
    return (
        F.when(code == 0, "clear")
        .when(code <= 3, "partly_cloudy")
        .when(code.between(49, 82), "rain")
        .when(code >= 95, "storm")
        .otherwise("cloudy")
    )


def _day_phase() -> Column:
    def is_twilight(sun_time_column: str) -> Column:
        offset_minutes = (
            F.unix_seconds("fetched_at") - F.unix_seconds(sun_time_column)
        ) / 60
        has_sun_times = F.isnotnull("sunrise") & F.isnotnull("sunset")
        return (
            has_sun_times
            & (offset_minutes >= -TWILIGHT_MINUTES)
            & (offset_minutes < TWILIGHT_MINUTES)
        )

    return (
        F.when(is_twilight("sunrise"), "dawn")
        .when(is_twilight("sunset"), "dusk")
        .when(F.col("is_day"), "day")
        .otherwise("night")
    )


def _lookup_label(column: str, labels: dict[str, str]) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in labels.items() for part in entry)),
        column,
    )


def describe_conditions(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """Enrich observations with region, weather category, phase of day, display label and Fahrenheit temperature."""
    label = F.coalesce(
        _lookup_label("category", CATEGORY_LABELS),
        _lookup_label("phase", CLEAR_SKY_LABELS),
    )
    fahrenheit = F.floor(F.col("temp_c") * 9 / 5 + 32 + 0.5).try_cast("int")
    return (
        observations.withColumns(
            {
                "category": _weather_category(F.col("weather_code")),
                "phase": _day_phase(),
            }
        )
        .join(cities.select("city", "region"), "city", "left")
        .select(
            "observation_id",
            "city",
            "region",
            "fetched_at",
            "weather_code",
            "category",
            "phase",
            label.alias("condition_label"),
            "temp_c",
            fahrenheit.alias("temp_f"),
        )
    )


def get_current_conditions(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the latest observed conditions for each city, or nulls if it has no observations."""
    latest = deduplicate_by_key(
        observations, ["city"], ["fetched_at", "observation_id"]
    )
    conditions = describe_conditions(latest, cities).select(
        "city", "fetched_at", "category", "phase", "condition_label", "temp_f"
    )
    return cities.select("city", "region").join(conditions, "city", "left")


def group_cities_by_region(cities: DataFrame) -> DataFrame:
    """Return each region with a sorted list of its cities, numbered by ``seq`` in region order."""
    regions = cities.groupBy("region").agg(
        F.sort_array(F.collect_list("city")).alias("city_names")
    )
    return with_global_index(regions, ["region"], "index").select(
        "region",
        (F.col("index") + 1).cast("int").alias("seq"),
        F.size("city_names").alias("city_count"),
        "city_names",
    )
