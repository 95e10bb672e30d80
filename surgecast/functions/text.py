"""Parse numbers from untrusted text. Malformed values become null, even in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_WHITESPACE_CHAR = "\N{IDEOGRAPHIC SPACE}"
WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord(_MAX_WHITESPACE_CHAR) + 1)))
)

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*+\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or whitespace-only."""
    return text.isNull() | (strip(text) == "")


def finite_or_null(number: Column) -> Column:
    """Replace infinities and NaN with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.when(F.abs(number) < math.inf, number)


def to_int(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer, allowing surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``NaN``, ``1d`` and hexadecimal."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_compass_degrees(text: Column, negative_hemisphere: str) -> Column:
    """Parse text like ``87.3W`` into signed degrees. The hemisphere letter sets the sign; a minus is ignored."""
    degrees = F.nullif(
        F.regexp_extract(text, "[0-9.]+", 0).try_cast("double"), F.lit(math.inf)
    )
    return degrees * F.when(text.contains(negative_hemisphere), -1.0).otherwise(1.0)
