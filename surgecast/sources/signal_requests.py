"""Parse and validate signal requests, which are JSON objects containing the model's features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.functions.text import to_number
from surgecast.schemas import FEATURES
from surgecast.sources.json_documents import parse_json_body

FEATURE_DEFAULTS = {"refinery_capacity_at_risk_pct": 0.0}
INTEGER_FEATURES = ("active_storm_count",)

# The variant type distinguishes a missing field (SQL null) from an explicit JSON null.
REQUEST_SCHEMA = f"struct<{', '.join(f'{name}: variant' for name in FEATURES)}>"


def _feature_as_string(name: str) -> Column:
    variant = F.col(f"document.{name}")
    text = F.try_variant_get(variant, "$", "string")
    return (
        F.when(variant.isNull(), str(FEATURE_DEFAULTS[name])).otherwise(text)
        if name in FEATURE_DEFAULTS
        else text
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with a ``valid`` flag, ``bad_fields`` and, if valid, the parsed features.

    Each feature must be a finite number or numeric string. If the body is not a JSON object, ``bad_fields`` is "body".
    """
    # Each check references its input several times, so a single expression would decode the field once per reference.
    parsed = (
        parse_json_body(requests, REQUEST_SCHEMA)
        .withColumns({name: _feature_as_string(name) for name in FEATURES})
        .withColumns({name: to_number(F.col(name)) for name in FEATURES})
        .withColumns(
            {
                name: F.when(F.col(name) % 1 == 0, F.col(name))
                for name in INTEGER_FEATURES
            }
        )
        .select(
            "request_id",
            "received_at",
            F.isnotnull("document").alias("is_object"),
            *FEATURES,
        )
        .dropDuplicates(["request_id"])
    )
    invalid_fields = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in FEATURES)
    )
    is_valid = F.col("bad_fields") == ""
    return parsed.withColumn(
        "bad_fields", F.when(F.col("is_object"), invalid_fields).otherwise("body")
    ).select(
        "request_id",
        "received_at",
        is_valid.alias("valid"),
        "bad_fields",
        *(F.when(is_valid, F.col(name)).alias(name) for name in FEATURES),
    )
