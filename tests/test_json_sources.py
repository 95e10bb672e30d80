"""Tests for parsing price responses, signal requests and weather responses. All documents are synthetic."""

import json
from datetime import timedelta

from surgecast.operators.weather import describe_conditions
from surgecast.schemas import FEATURES
from surgecast.sources.price_service import find_invalid_responses, response_prices
from surgecast.sources.signal_requests import validate_requests
from surgecast.sources.weather_service import parse_weather_observations
from tests.builders import (
    NAN,
    NOON,
    URL,
    answer,
    create_input_df,
    make_request_body,
    to_sorted_tuples,
    utc,
)


def make_response_frames(spark, *bodies, series="REG"):
    rows = [
        (response_id, series, 104, URL, NOON, body)
        for response_id, body in enumerate(bodies)
    ]
    series_df = create_input_df(
        spark, "price_series", [("REG", "gulf-coast", "regular")]
    )
    return create_input_df(spark, "price_responses", rows), series_df


def test_response_entry_is_parsed_into_price_with_series_metadata(spark):
    prices_df = response_prices(
        *make_response_frames(spark, answer(("2026-05-25", "3.456")))
    )
    assert to_sorted_tuples(prices_df) == [
        (0, "2026-05-25", "REG", "gulf-coast", "regular", 3.456, URL, NOON)
    ]


def test_null_values_are_skipped_and_unparseable_values_yield_null_price(spark):
    values = {
        "gap": None,
        "number": 0.1 + 0.2,
        "word": "withheld",
        "empty": "",
        "negative": "-1",
        "list": [3],
    }
    mixed_body = '{"response": {"data": [1, null, {"period": "absent"}, {"value": 1, "value": 2}]}}'
    prices_df = response_prices(
        *make_response_frames(spark, answer(*values.items()), mixed_body)
    )
    assert dict(to_sorted_tuples(prices_df, "period", "price_usd")) == {
        "number": 0.1 + 0.2,
        "word": None,
        "empty": None,
        "negative": -1.0,
        "list": None,
        None: 2.0,
    }


def test_invalid_responses_yield_rejection_reason_and_no_rows(spark):
    valid_body = answer(("2026-05-25", 3.0))
    reasons_by_body = {
        None: "empty",
        "\n": "empty",
        valid_body[:-1]: "malformed",
        valid_body + " x": "malformed",
        valid_body + "]": "malformed",
        f"{valid_body},{valid_body}": "malformed",
        valid_body.replace('"', "'"): "malformed",
        answer(("2026-05-25", NAN)): "malformed",
        "null": "no_payload",
        f"[{valid_body}]": "no_payload",
        valid_body.replace("data", "Data"): "no_payload",
        '{"response": {"data": "[]"}}': "no_payload",
    }
    input_dfs = make_response_frames(spark, *reasons_by_body, answer())
    assert (
        dict(to_sorted_tuples(find_invalid_responses(*input_dfs), "body", "reason"))
        == reasons_by_body
    )
    assert response_prices(*input_dfs).isEmpty()

    unknown_series_dfs = make_response_frames(spark, valid_body, "{}", series="reg")
    assert to_sorted_tuples(
        find_invalid_responses(*unknown_series_dfs), "response_id", "reason"
    ) == [(0, "unknown_series"), (1, "no_payload")]
    assert response_prices(*unknown_series_dfs).isEmpty()


def test_request_validation_lists_invalid_fields_in_feature_order(spark):
    bad_fields_by_body = {
        make_request_body(note="ignored", active_storm_count=2.0, max_wind_kt="90"): "",
        make_request_body(without=["refinery_capacity_at_risk_pct"]): "",
        make_request_body(
            refinery_capacity_at_risk_pct=None
        ): "refinery_capacity_at_risk_pct",
        make_request_body(
            without=["max_wind_kt"], MAX_WIND_KT=1, price_7d_avg=[3.5]
        ): "max_wind_kt,price_7d_avg",
        make_request_body(
            active_storm_count=1.5, price_pct_change="Infinity"
        ): "active_storm_count,price_pct_change",
        make_request_body(storm_centroid_lat=True).replace(
            "-88.0", "1e999"
        ): "storm_centroid_lat,storm_centroid_lon",
        "{}": ",".join(FEATURES[:-1]),
        make_request_body(max_wind_kt=NAN): "body",
        json.dumps(make_request_body()): "body",
        "[]": "body",
        None: "body",
    }
    duplicated_requests = [
        (request_id, NOON, body) for request_id, body in enumerate(bad_fields_by_body)
    ] * 2
    validated_df = validate_requests(
        create_input_df(spark, "signal_requests", duplicated_requests)
    )
    rows = to_sorted_tuples(
        validated_df, "request_id", "valid", "bad_fields", *FEATURES
    )
    assert [row[1:3] for row in rows] == [
        (bad_fields == "", bad_fields) for bad_fields in bad_fields_by_body.values()
    ]
    assert [row[3:] for row in rows[:3]] == [
        (90.0, 2.0, 25.0, -88.0, 3.5, 0.04, 0.45),
        (90.0, 1.0, 25.0, -88.0, 3.5, 0.04, 0.0),
        (None,) * 7,
    ]


def conditions(spark, observations, *columns):
    rows = [
        (observation_id, "Aville", ts, json.dumps(body))
        for observation_id, (ts, body) in enumerate(observations)
    ]
    cities_df = create_input_df(spark, "cities", [("Aville", 27.0, -81.0, "Central")])
    conditions_df = describe_conditions(
        parse_weather_observations(create_input_df(spark, "weather_polls", rows)),
        cities_df,
    )
    return [
        row[1:] for row in to_sorted_tuples(conditions_df, "observation_id", *columns)
    ]


def test_weather_category_boundaries(spark):
    codes = (0, 1, 3, 4, 48, 49, 82, 83, 94, 95, None)
    categories = "clear partly_cloudy partly_cloudy cloudy cloudy rain rain cloudy cloudy storm clear".split()
    observations = [(NOON, {"current": {"weather_code": code}}) for code in codes]
    assert conditions(spark, observations, "category") == [
        (category,) for category in categories
    ]


def test_twilight_window_is_start_inclusive_and_requires_sunrise_and_sunset(spark):
    body = {
        "current": {"is_day": 0},
        "daily": {"sunrise": ["2026-08-04T07:00"], "sunset": ["2026-08-04T20:00"]},
    }
    sunrise = utc("2026-08-04 11:00")
    twilight = timedelta(minutes=40)
    epsilon = timedelta(microseconds=1)
    boundary_times = [
        sunrise - twilight - epsilon,
        sunrise - twilight,
        sunrise + twilight - epsilon,
        sunrise + twilight,
    ]
    observations = [(ts, body) for ts in [*boundary_times, utc("2026-08-05 00:00")]]
    observations.append(
        (sunrise, {"daily": {"sunrise": ["2026-08-04T07:00"], "sunset": []}})
    )
    night = ("night", "Clear Night")
    dawn = ("dawn", "Sunrise")
    expected = [night, dawn, dawn, night, ("dusk", "Sunset"), ("day", "Clear")]
    assert conditions(spark, observations, "phase", "condition_label") == expected


def test_fahrenheit_rounds_halves_up(spark):
    celsius_to_fahrenheit = {2.5: 37, -22.5: -8, 1e300: None, None: None}
    observations = [
        (NOON, {"current": {"temperature_2m": celsius}})
        for celsius in celsius_to_fahrenheit
    ]
    assert (
        dict(conditions(spark, observations, "temp_c", "temp_f"))
        == celsius_to_fahrenheit
    )


def test_only_missing_and_null_weather_fields_get_defaults(spark):
    cases = [
        ({}, (0, "clear", "day", None)),
        (
            {"weather_code": None, "is_day": None, "temperature_2m": None},
            (0, "clear", "day", None),
        ),
        (
            {"weather_code": "fog", "is_day": "no", "temperature_2m": True},
            (None, "cloudy", "night", None),
        ),
        (
            {"weather_code": 0.5, "is_day": [1], "temperature_2m": {}},
            (None, "cloudy", "night", None),
        ),
        (
            {"weather_code": 99999999999, "is_day": 2, "temperature_2m": -3},
            (None, "cloudy", "night", -3.0),
        ),
        (
            {"weather_code": 61.0, "is_day": 1.0, "temperature_2m": 2.5e1},
            (61, "rain", "day", 25.0),
        ),
    ]
    observations = [(NOON, {"current": current}) for current, _ in cases]
    actual = conditions(
        spark, observations, "weather_code", "category", "phase", "temp_c"
    )
    assert actual == [expected for _, expected in cases]
