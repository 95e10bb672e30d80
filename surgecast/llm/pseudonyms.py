"""Format-preserving pseudonyms for personal data, computed within each row by built-in functions.

A value's pseudonym depends on the key alone. Equal values therefore stay linked across documents and
runs, and different values never merge, without any lookup table or shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.llm.columns import let
from surgecast.llm.feistel import permute
from surgecast.llm.pii_formats import (
    FORMATS,
    PiiFormat,
    extract_matches,
    replace_matches,
)

# A value is not the tail of a word, nor part of a longer number, a decimal or a version.
_PII_PATTERN = rf"(?<![0-9A-Za-z])(?<![0-9]\.)(?:{'|'.join(form.pattern for form in FORMATS)})(?!\.?[0-9])"
# Every format needs one of these characters, and they are much cheaper to look for.
_PII_PREFILTER_PATTERN = "[0-9@]"


def _classify_match(value: Column) -> Column:
    """The match with the number of its format, which is null if it fails that format's validation."""
    case = F.when(F.lit(False), F.lit(None).cast("int"))
    for number, form in enumerate(FORMATS):
        case = case.when(
            value.rlike(f"^(?:{form.pattern})$"), F.when(form.is_valid(value), number)
        )
    return F.struct(value.alias("value"), case.alias("format"))


def _dispatch_by_format(found: Column, choose: Callable[[PiiFormat], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(found.format == number, choose(form))
            for number, form in enumerate(FORMATS)
        )
    )


def _pii_kind(found: Column) -> Column:
    return F.get(F.lit([form.kind for form in FORMATS]), found.format)


def _build_replacement(found: Column, key: str, inverse: bool) -> Column:
    symbols = _dispatch_by_format(found, lambda form: form.symbols(found.value))
    radices = _dispatch_by_format(found, lambda form: form.radices(found.value))
    permuted = let(
        radices,
        lambda bound: permute(symbols, bound, key, _pii_kind(found), inverse=inverse),
    )
    rendered = let(
        permuted,
        lambda new: _dispatch_by_format(
            found, lambda form: form.render(found.value, new)
        ),
    )
    return F.when(found.format.isNull(), found.value).otherwise(rendered)


def pseudonymize_text(text: Column, key: str, *, inverse: bool = False) -> Column:
    """A struct of the new ``text`` and the ``kinds`` of the values replaced in it, in order.

    Card numbers that pass the Luhn check, phone and social security numbers, IPv4 addresses, calendar
    dates and e-mail mailboxes become other valid values of the same shape. Look-alikes that fail
    validation stay, as does all other text. With ``inverse``, the same key restores the originals.

    The key is part of the query plan, so plans and event logs need the same protection as the key.
    """
    if not key:
        raise ValueError("pseudonyms need a key")

    def rewritten(values: Column) -> Column:
        replacements = F.transform(
            values, lambda found: _build_replacement(found, key, inverse)
        )
        changed = F.when(
            F.size(values) > 0, replace_matches(text, _PII_PATTERN, replacements)
        ).otherwise(text)
        return F.struct(
            changed.alias("text"),
            F.array_compact(F.transform(values, _pii_kind)).alias("kinds"),
        )

    candidates = F.when(
        text.rlike(_PII_PREFILTER_PATTERN), extract_matches(text, _PII_PATTERN)
    ).otherwise(F.array())
    return let(F.transform(candidates, _classify_match), rewritten)


def pseudonymize(docs: DataFrame, key: str, *, inverse: bool = False) -> DataFrame:
    """Replace the personal data in ``text``, as :func:`pseudonymized` describes. Lengths do not change.

    Null and empty texts stay as they are, and long ones are searched whole. Each row is rewritten on
    its own, so null ids, repeated rows, empty tables and all other columns pass through.
    """
    return docs.withColumn(
        "text", pseudonymize_text(F.col("text"), key, inverse=inverse).text
    )
