"""Strict date parsing and UTC calendar arithmetic.

No expression here depends on the session time zone, so week and quarter boundaries are the same on
every cluster. Text that does not match the exact expected format, or is not a valid date or time, becomes null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS

# Month and time zone abbreviations in RSS dates. Only the zones used by advisories are listed.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
ZONE_OFFSETS = {
    "GMT": "+00:00",
    "UTC": "+00:00",
    "EDT": "-04:00",
    "EST": "-05:00",
    "CDT": "-05:00",
    "CST": "-06:00",
}

_YEAR_PATTERN = r"(?!0000)\d{4}"
_LOCAL_MINUTE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d\z"
_RSS_TIME_PATTERN = rf"\A[A-Za-z]{{3}}, \d\d? ({'|'.join(MONTHS)}) {_YEAR_PATTERN} \d\d:\d\d:\d\d ({'|'.join(ZONE_OFFSETS)})\z"
_COMPACT_TIME_PATTERN = rf"\A({_YEAR_PATTERN})(\d\d)(\d\d) (\d\d)(\d\d)\z"


def parse_day(text: Column) -> Column:
    """Parse a date like ``2026-08-04``."""
    # This runs on every raw price, so it avoids a regex. The cast validates the digits and the calendar date,
    # and the format check rejects the other forms the cast accepts: padding, signs, short fields, times.
    has_valid_format = (
        (F.octet_length(text) == len("yyyy-MM-dd"))
        & (F.substring(text, 5, 1) == "-")
        & (F.substring(text, 8, 1) == "-")
        & F.substring(text, 10, 1).between("0", "9")
        & (text >= "0001")
    )
    return F.when(has_valid_format, text.try_cast("date"))


def parse_rss_time(text: Column) -> Column:
    """Parse an RSS timestamp like ``Tue, 04 Aug 2026 09:30:00 EDT``. The weekday is not validated."""
    # Only the day varies in width, so every field is at a fixed offset from the end.
    day, month, year, time_of_day, zone = (
        F.substring(text, start, width)
        for start, width in ((-24, 2), (-21, 3), (-17, 4), (-12, 8), (-3, 3))
    )
    month_number = F.array_position(F.split(F.lit(" ".join(MONTHS)), " "), month).cast(
        "string"
    )
    offsets = F.create_map(
        *(F.lit(part) for entry in ZONE_OFFSETS.items() for part in entry)
    )
    iso_date = F.concat_ws("-", year, month_number, F.trim(day))
    iso_timestamp = F.concat(
        iso_date, F.lit("T"), time_of_day, F.try_element_at(offsets, zone)
    )
    return F.when(
        text.rlike(_RSS_TIME_PATTERN), iso_timestamp.try_cast("timestamp_ltz")
    )


def parse_compact_time(text: Column) -> Column:
    """The instant of UTC text like ``18510625 0600``."""
    iso_timestamp = F.regexp_replace(text, _COMPACT_TIME_PATTERN, "$1-$2-$3T$4:$5:00Z")
    return F.when(
        text.rlike(_COMPACT_TIME_PATTERN), iso_timestamp.try_cast("timestamp_ltz")
    )


def parse_local_minute(text: Column, time_zone: str) -> Column:
    """Parse a timestamp like ``2026-08-04T06:42`` as local time in ``time_zone``."""
    text_with_zone = F.concat(text, F.lit(f":00 {time_zone}"))
    return F.when(
        text.rlike(_LOCAL_MINUTE_PATTERN), text_with_zone.try_cast("timestamp_ltz")
    )


def periods_since_epoch(instant: Column, period_seconds: int) -> Column:
    """Return the number of whole periods of the given length between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def to_utc_date(instant: Column) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(periods_since_epoch(instant, DAY_SECONDS).cast("int"))


def date_to_week_start(date_col: Column) -> Column:
    """Return midnight UTC of the Monday on or before a date."""
    return F.timestamp_seconds(
        F.unix_date(F.trunc(date_col, "week")).cast("bigint") * DAY_SECONDS
    )


def week_of_instant(instant: Column) -> Column:
    """Return midnight UTC of the Monday on or before a timestamp."""
    return date_to_week_start(to_utc_date(instant))


def add_weeks(week_start: Column, num_weeks: int) -> Column:
    """Shift a week start by whole weeks, unaffected by daylight saving time."""
    return F.timestamp_seconds(F.unix_seconds(week_start) + num_weeks * WEEK_SECONDS)


def iso_instant(instant: Column) -> Column:
    """Format a timestamp as ISO-8601 with offset ``+00:00``, including microseconds only when nonzero."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    text = F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T"))
    padded = F.when(
        text.contains("."), F.rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)
    return F.concat(padded, F.lit("+00:00"))
