"""PII format definitions: how each format is matched, validated, encoded as symbols and rendered back to text."""

import datetime
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from surgecast.llm.columns import let

_DIGIT_PATTERN = "[0-9]"
_NUMBER_PATTERN = "[0-9]+"
_LOCAL_PART_CHAR_PATTERN = "[0-9A-Za-z](?=.*@)"

# Dates from 1900 to 2099 are permuted; that range has 17 * 4297 days.
_MIN_DATE = datetime.date(1900, 1, 1)
_DAY_RADICES = (17, 4297)


@dataclass(frozen=True)
class PiiFormat:
    """One text format of a kind of PII. Formats with the same ``kind`` map equal values to the same pseudonym.

    A match of ``pattern`` that passes ``is_valid`` is encoded as ``symbols``, each less than its entry in
    ``radices``. ``render(match, symbols)`` formats any such symbols as a valid value with the same layout.
    """

    kind: str
    pattern: str
    symbols: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    render: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda _: F.lit(True)


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` with the n-th element of ``replacements``."""
    strings = replacements.cast("array<string>")
    return F.array_join(
        F.zip_with(
            F.split(text, pattern),
            strings,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )


def _extract_integers(value: Column, pattern: str) -> Column:
    return extract_matches(value, pattern).cast("array<long>")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return F.aggregate(
        F.transform(F.reverse(digits), weight_digit),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )


def _card_format() -> PiiFormat:
    """Build the card number format, which preserves the first (network) digit and recomputes the Luhn check digit."""

    def extract_account(value: Column) -> Column:
        return let(
            _extract_integers(value, _DIGIT_PATTERN),
            lambda digits: F.slice(digits, 2, F.size(digits) - 2),
        )

    def render(value: Column, symbols: Column) -> Column:
        payload = F.concat(
            F.slice(_extract_integers(value, _DIGIT_PATTERN), 1, 1), symbols
        )
        check_digit = F.pmod(
            -_luhn_sum(F.concat(payload, F.array(F.lit(0)))), F.lit(10)
        )
        return replace_matches(
            value, _DIGIT_PATTERN, F.concat(payload, F.array(check_digit))
        )

    return PiiFormat(
        "card",
        "(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![A-Za-z])",
        extract_account,
        lambda value: F.array_repeat(F.lit(10), F.size(extract_account(value))),
        render,
        lambda value: _luhn_sum(_extract_integers(value, _DIGIT_PATTERN)) % 10 == 0,
    )


def _phone_format(pattern: str, prefix_length: Callable[[Column], Column]) -> PiiFormat:
    """Build a phone number format that preserves the first ``prefix_length(digits)`` digits, which identify the region."""

    def extract_subscriber(value: Column) -> Column:
        return let(
            _extract_integers(value, _DIGIT_PATTERN),
            lambda digits: F.slice(digits, prefix_length(digits) + 1, F.size(digits)),
        )

    def render(value: Column, symbols: Column) -> Column:
        prefix = let(
            _extract_integers(value, _DIGIT_PATTERN),
            lambda digits: F.slice(digits, 1, prefix_length(digits)),
        )
        return replace_matches(value, _DIGIT_PATTERN, F.concat(prefix, symbols))

    return PiiFormat(
        "phone",
        pattern,
        extract_subscriber,
        lambda value: F.array_repeat(F.lit(10), F.size(extract_subscriber(value))),
        render,
    )


def _ssn_format() -> PiiFormat:
    """Build the SSN format, excluding numbers that are never issued: all-zero parts and areas 666 and 900-999."""

    def to_symbols(value: Column) -> Column:
        area, group, serial = (
            _extract_integers(value, _NUMBER_PATTERN)[index] for index in range(3)
        )
        return F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def render(_: Column, symbols: Column) -> Column:
        area = symbols[0] + F.when(symbols[0] >= 665, 2).otherwise(1)
        return F.format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)

    return PiiFormat(
        "ssn",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        to_symbols,
        lambda _: F.lit([898, 99, 9999]),
        render,
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    )


def _ip_address_format() -> PiiFormat:
    """Build the IPv4 format. Each octet keeps its number of digits, staying within 0-9, 10-99 or 100-255."""

    def select_by_width(value: Column, choices: list[int]) -> Column:
        return F.transform(
            extract_matches(value, _NUMBER_PATTERN),
            lambda octet: F.element_at(F.lit(choices), F.length(octet)),
        )

    def render(value: Column, symbols: Column) -> Column:
        return replace_matches(
            value,
            _NUMBER_PATTERN,
            F.zip_with(
                symbols, select_by_width(value, [0, 10, 100]), lambda a, b: a + b
            ),
        )

    return PiiFormat(
        "ip",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
        lambda value: F.zip_with(
            _extract_integers(value, _NUMBER_PATTERN),
            select_by_width(value, [0, 10, 100]),
            lambda a, b: a - b,
        ),
        lambda value: select_by_width(value, [10, 90, 156]),
        render,
        lambda value: (F.array_max(_extract_integers(value, _NUMBER_PATTERN)) <= 255)
        & ~value.rlike(r"\b0[0-9]"),
    )


def _date_format(pattern: str, field_order: str) -> PiiFormat:
    """Build a date format. ``field_order`` gives the order of year, month and day, e.g. ``"dmy"``."""
    num_blocks, days_per_block = _DAY_RADICES

    def to_day_offset(value: Column) -> Column:
        iso_date = F.concat_ws(
            "-",
            *(
                extract_matches(value, _NUMBER_PATTERN)[field_order.index(part)]
                for part in "ymd"
            )
        )
        return F.datediff(iso_date.try_cast("date"), F.lit(_MIN_DATE))

    def to_symbols(value: Column) -> Column:
        return let(
            to_day_offset(value),
            lambda offset: F.array(
                F.floor(offset / days_per_block), offset % days_per_block
            ),
        )

    def render(value: Column, symbols: Column) -> Column:
        date = F.date_add(
            F.lit(_MIN_DATE), (symbols[0] * days_per_block + symbols[1]).cast("int")
        )
        fields = F.split(date.cast("string"), "-")
        return replace_matches(
            value,
            _NUMBER_PATTERN,
            F.array(*(fields["ymd".index(part)] for part in field_order)),
        )

    def is_valid(value: Column) -> Column:
        return to_day_offset(value).between(0, num_blocks * days_per_block - 1)

    return PiiFormat(
        "date",
        pattern,
        to_symbols,
        lambda _: F.lit(list(_DAY_RADICES)),
        render,
        is_valid,
    )


def _email_format() -> PiiFormat:
    """Build the email format. ASCII letters and digits in the local part are permuted; case and domain are preserved."""

    def get_alphabet(char: Column) -> Column:
        letters = F.when(char <= "Z", string.ascii_uppercase).otherwise(
            string.ascii_lowercase
        )
        return F.when(char <= "9", string.digits).otherwise(letters)

    def render(value: Column, symbols: Column) -> Column:
        def decode_symbol(char: Column, symbol: Column) -> Column:
            return F.substr(get_alphabet(char), (symbol + 1).cast("int"), F.lit(1))

        chars = F.zip_with(
            extract_matches(value, _LOCAL_PART_CHAR_PATTERN), symbols, decode_symbol
        )
        return replace_matches(value, _LOCAL_PART_CHAR_PATTERN, chars)

    return PiiFormat(
        "email",
        r"[\p{L}0-9][\p{L}0-9._%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        lambda value: F.transform(
            extract_matches(value, _LOCAL_PART_CHAR_PATTERN),
            lambda char: F.position(char, get_alphabet(char)) - 1,
        ),
        lambda value: F.transform(
            extract_matches(value, _LOCAL_PART_CHAR_PATTERN),
            lambda char: F.length(get_alphabet(char)),
        ),
        render,
    )


# If several patterns match at the same position, the first one listed takes precedence.
FORMATS = (
    _email_format(),
    _phone_format(
        r"\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
        r"|(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[.-][0-9]{3}[.-])[0-9]{4}",
        lambda digits: F.size(digits) - 10,
    ),
    _phone_format(r"\+[2-9](?:[ .-]?\(?[0-9]\)?){6,13}[ .-]?[0-9]", lambda _: F.lit(2)),
    _card_format(),
    _ssn_format(),
    _ip_address_format(),
    _date_format("[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}", "ymd"),
    _date_format("[0-9]{2}/[0-9]{2}/[0-9]{4}", "mdy"),
    _date_format(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", "dmy"),
)
