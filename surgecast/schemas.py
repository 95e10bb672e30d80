"""Explicit schemas for the input tables and job output tables."""

# Classifier input features, in the order the model expects.
FEATURES = (
    "max_wind_kt",
    "active_storm_count",
    "storm_centroid_lat",
    "storm_centroid_lon",
    "price_7d_avg",
    "price_pct_change",
    "refinery_capacity_at_risk_pct",
)
FEATURE_STRUCT = f"struct<{', '.join(f'{name}: double' for name in FEATURES)}>"

_RAW_ADVISORY_FIELDS = (
    "storm_id string, storm_name string, status string, pub_date string, "
    "lat string, lon string, wind_speed_kt string"
)
REFINERY_LIST = "refinery_id string, name string, state string, lat double, lon double, capacity_bpd double"

INPUT_SCHEMAS = {
    "feed_polls": "poll_id bigint, feed_url string, fetched_at timestamp, body string",
    "archive_lines": "file_name string, line_no bigint, line_text string, fetched_at timestamp",
    "archive_listings": "listing_id bigint, page_url string, fetched_at timestamp, html string",
    "price_responses": (
        "response_id bigint, series string, weeks_asked int, source_url string, "
        "fetched_at timestamp, body string"
    ),
    "price_series": "series string, region string, grade string",
    "bronze_storms": f"{_RAW_ADVISORY_FIELDS}, raw_xml string, ingested_at timestamp",
    "bronze_prices": (
        "period string, series string, region string, grade string, price_usd double, "
        "source_url string, ingested_at timestamp"
    ),
    "bronze_refineries": f"{REFINERY_LIST}, source string, ingested_at timestamp",
    "signal_requests": "request_id bigint, received_at timestamp, body string",
    "signal_log": (
        "signal_id bigint, series string, signal string, probability double, threshold double, "
        f"features {FEATURE_STRUCT}, created_at timestamp"
    ),
    "weather_polls": "observation_id bigint, city string, fetched_at timestamp, body string",
    "cities": "city string, lat double, lon double, region string",
}

BRONZE_STORMS = f"poll_id bigint, {INPUT_SCHEMAS['bronze_storms']}"
BRONZE_STORM_HISTORY = (
    f"file_name string, line_no bigint, {_RAW_ADVISORY_FIELDS}, ingested_at timestamp"
)
BRONZE_PRICES = f"response_id bigint, {INPUT_SCHEMAS['bronze_prices']}"
BRONZE_REFINERIES = INPUT_SCHEMAS["bronze_refineries"]
QUARANTINE = "source string, document_id bigint, fetched_at timestamp, reason string, body string"

SILVER_STORMS = (
    "storm_id string, pub_date timestamp, storm_name string, status string, lat double, lon double, "
    "wind_speed_kt int, ingested_at timestamp, processed_at timestamp"
)
SILVER_PRICES = (
    "series string, period date, region string, grade string, price_usd double, source_url string, "
    "ingested_at timestamp, processed_at timestamp"
)
SILVER_REFINERIES = f"{BRONZE_REFINERIES}, processed_at timestamp"

GOLD_FEATURES = (
    "series string, period date, week timestamp, region string, grade string, price_usd double, "
    "max_wind_kt int, active_storm_count bigint, storm_centroid_lat double, storm_centroid_lon double, "
    "price_7d_avg double, price_pct_change double, refinery_capacity_at_risk_pct double, label int"
)
HOLDOUT_SCORES = "series string, period date, label int, probability double"

STORMS = (
    "storm_id string, storm_name string, status string, lat double, lon double, wind_speed_kt int, "
    "active boolean, recorded_at timestamp"
)
STORM_TRACK = "storm_id string, pub_date timestamp, lat double, lon double, wind_speed_kt int, recorded_at timestamp"
STORM_FLAGS = "active boolean, created_at timestamp"
PRICES = "series string, period date, region string, grade string, price_usd double, ingested_at timestamp"
SIGNALS = (
    "series string, period date, region string, grade string, request_id bigint, received_at timestamp, "
    f"signal string, probability double, threshold double, features {FEATURE_STRUCT}, created_at timestamp"
)
REJECTED_REQUESTS = "request_id bigint, received_at timestamp, bad_fields string"
MODEL_METRICS = (
    "run_id string, n_folds int, mean_auc double, mean_precision double, mean_recall double, "
    "created_at timestamp"
)

ADVISORIES = "storm_id string, pub_date timestamp, lat double, lon double, wind_speed_kt int, ingested_at timestamp"
ADVISORY_VERSIONS = (
    "storm_id string, pub_date timestamp, storm_name string, status string, "
    "lat string, lon string, wind_speed_kt string, ingested_at timestamp"
)
WEEKLY_STORMS = (
    "week timestamp, advisories bigint, active_storm_count bigint, max_wind_kt int, "
    "storm_centroid_lat double, storm_centroid_lon double"
)
REFINERY_ALERTS = "storm_id string, refinery_id string, first_seen_at timestamp, closest_km double, max_wind_kt int"
