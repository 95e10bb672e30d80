"""Tests for number parsing, time parsing and geodesy functions. The malformed values are synthetic."""

import math
import re
from contextlib import suppress
from datetime import date
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from surgecast.functions import geodesy, text, times
from surgecast.session import create_local_df
from tests.builders import NAN, to_sorted_tuples, utc


def assert_maps_cases(
    spark, column_fn, cases: dict, input_type: str = "string"
) -> None:
    df = create_local_df(spark, enumerate(cases), f"place int, value {input_type}")
    results = [
        result
        for _, result in to_sorted_tuples(
            df.select("place", column_fn(F.col("value")).alias("result"))
        )
    ]
    assert dict(zip(cases, results, strict=True)) == cases


def expect_nulls(*values) -> dict:
    return dict.fromkeys(values)


def test_to_int_accepts_only_plain_signed_32_bit_integers(spark):
    valid_cases = {"45": 45, " -99 ": -99, "+007": 7, "2147483647": 2**31 - 1}
    assert_maps_cases(
        spark,
        text.to_int,
        valid_cases
        | expect_nulls("2147483648", "4.0", "25 kt", "\t30", "30\n", "٣", "", None),
    )


def test_to_number_accepts_only_finite_decimals(spark):
    valid_cases = {"3.217": 3.217, " -1e-2 ": -0.01, ".5": 0.5, "0": 0.0}
    assert_maps_cases(
        spark,
        text.to_number,
        valid_cases
        | expect_nulls("NaN", "inf", "1e999", "1d", "0x1p2", "1,5", "", None),
    )


def test_parse_compass_degrees_negates_only_for_uppercase_direction(spark):
    valid_cases = {
        "85.0W": -85.0,
        "85.0E": 85.0,
        "85.0w": 85.0,
        "-22.5": 22.5,
        " 90.5°W ": -90.5,
    }
    cases = valid_cases | expect_nulls("27..3W", ".", "n/a", "9" * 400, "", None)
    assert_maps_cases(
        spark, lambda value: text.parse_compass_degrees(value, "W"), cases
    )


def test_parse_day_requires_strict_iso_date(spark):
    invalid_cases = expect_nulls(
        "2026-02-29",
        "2026-8-4",
        "2026-08-04 ",
        "2026-08-04\n",
        "2026-08-04T00",
        "0000-01-01",
        None,
    )
    assert_maps_cases(
        spark, times.parse_day, {"2024-02-29": date(2024, 2, 29)} | invalid_cases
    )


def test_parse_day_matches_reference_on_two_character_mutations(spark):
    def parse_strict_date(value):
        with suppress(ValueError):
            return (
                date.fromisoformat(value)
                if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value)
                else None
            )

    base_date = "2024-01-12"
    mutations = product(
        combinations(range(len(base_date)), 2), product("03-+ T\t:", repeat=2)
    )
    values = {
        f"{base_date[:i]}{a}{base_date[i + 1 : j]}{b}{base_date[j + 1 :]}"
        for (i, j), (a, b) in mutations
    }
    assert_maps_cases(
        spark, times.parse_day, {value: parse_strict_date(value) for value in values}
    )


def test_parse_rss_time_applies_timezone_and_ignores_weekday(spark):
    valid_cases = {
        "Wed, 03 Jun 2026 04:07:22 GMT": utc("2026-06-03 04:07:22"),
        "Sun, 3 Jun 2026 04:07:22 UTC": utc("2026-06-03 04:07:22"),
        "Thu, 31 Dec 2026 22:00:00 EDT": utc("2027-01-01 02:00"),
        "Wed, 01 Jul 2026 00:00:00 EST": utc("2026-07-01 05:00"),
        "Wed, 01 Jul 2026 00:00:00 CDT": utc("2026-07-01 05:00"),
        "Wed, 01 Jul 2026 00:00:00 CST": utc("2026-07-01 06:00"),
    }
    invalid_cases = expect_nulls(
        "Wed, 31 Jun 2026 04:07:22 GMT",
        "Wed, 03 Jun 2026 24:00:00 GMT",
        "Wed, 03 Jun 2026 04:07:60 GMT",
        "Wed, 03 Jun 2026 04:07:22 PST",
        "03 Jun 2026 04:07:22 GMT",
        "pending",
        "",
    )
    assert_maps_cases(spark, times.parse_rss_time, valid_cases | invalid_cases)


def test_parse_compact_time_supports_dates_before_1900(spark):
    invalid_cases = expect_nulls(
        "18510231 0600", "18510625 2400", "18510625 600", "18510625 00600", " "
    )
    assert_maps_cases(
        spark,
        times.parse_compact_time,
        {"18510625 0600": utc("1851-06-25 06:00")} | invalid_cases,
    )


def test_parse_local_minute_handles_daylight_saving_time(spark):
    cases = {
        "2026-01-15T07:00": utc("2026-01-15 12:00"),
        "2026-07-15T07:00": utc("2026-07-15 11:00"),
        "07:00": None,
    }
    assert_maps_cases(
        spark, lambda value: times.parse_local_minute(value, "America/New_York"), cases
    )


def test_weeks_start_on_monday_in_utc(spark):
    cases = {
        utc("2026-08-03 00:00"): utc("2026-08-03"),
        utc("2026-08-02 23:59:59.999999"): utc("2026-07-27"),
        utc("1851-06-29 23:59:59.5"): utc("1851-06-23"),
    }
    assert_maps_cases(spark, times.week_of_instant, cases, "timestamp")


def test_iso_instant_matches_python_isoformat(spark):
    timestamps = map(
        utc,
        ["2026-08-04 09:30", "2026-03-08 02:30:07.25", "1851-06-25 00:00:00.000001"],
    )
    assert_maps_cases(
        spark,
        times.iso_instant,
        {ts: ts.isoformat() for ts in timestamps} | {None: None},
        "timestamp",
    )


def test_great_circle_distances(spark):
    km_per_degree = math.radians(1) * geodesy.EARTH_RADIUS_KM
    cases = {
        (25.0, -88.0, 25.0, -88.0): 0.0,
        (0.0, 179.5, 0.0, -179.5): km_per_degree,
        (89.5, 0.0, 89.5, 180.0): km_per_degree,
        (12.3, 45.0, -12.3, -135.0): 180 * km_per_degree,
        (None, 0.0, 0.0, 0.0): None,
        (0.0, 0.0, NAN, 0.0): None,
    }
    distances = [
        geodesy.great_circle_km(*(F.lit(value).cast("double") for value in case))
        for case in cases
    ]
    assert spark.range(1).select(F.array(*distances)).first()[0] == pytest.approx(
        list(cases.values())
    )


def test_mercator_round_trip(spark):
    df = create_local_df(spark, [(-85.0,), (0.0,), (28.5,), (89.9,)], "angle double")
    angle = F.col("angle")
    x = geodesy.mercator_x(angle)
    y = geodesy.mercator_y(angle)
    round_trip_df = df.select(angle, geodesy.mercator_lat(y), geodesy.mercator_lon(x))
    for degrees, lat, lon in round_trip_df.collect():
        assert (lat, lon) == pytest.approx((degrees, degrees), rel=1e-12, abs=0)
