"""Strict, fault-tolerant parsing of JSON string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.functions.once import with_columns_no_pushdown


def parse_json_body(df: DataFrame, schema: str) -> DataFrame:
    """Parse ``body`` into a ``document`` struct of type ``schema`` and add an ``is_json`` flag.

    ``document`` is null unless the body is a JSON object. A field that cannot be cast to its declared
    type becomes null without affecting the other fields. Spark's parser stops at 1,000 levels of
    nesting, so a body that deep is treated as invalid JSON.
    """
    # JSON objects may contain duplicate keys; the last value is kept.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark ignores trailing content after the first JSON value. Parse "[body, checksum]" to detect
    # it: the checksum is the array's second element only if the body has no trailing content.
    checksum = F.xxhash64("body")
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(","), checksum.cast("string"), F.lit("]")
    )
    is_json = F.try_variant_get("_parsed", "$[1]", "bigint").eqNullSafe(checksum)
    document = F.when(is_json, F.try_variant_get("_parsed", "$[0]", schema))
    return (
        with_columns_no_pushdown(df, _parsed=F.try_parse_json(wrapped_body))
        .withColumns({"is_json": is_json, "document": document})
        .drop("_parsed")
    )
